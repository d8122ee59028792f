"""License rules, their keywords, and suppression of contained detections."""

from __future__ import annotations

import random
import re

from linkfuse.llm import licenses


def labels(text: str) -> set[str]:
    found = licenses.detect(text.encode().lower().decode())
    return {licenses.rules()[at].label for at, _, _, suppressed in found if not suppressed}


def test_more_specific_mentions_suppress_contained_ones():
    assert labels("Licensed under the Apache License, Version 2.0.") == {"Apache-2.0"}
    assert labels("the GNU Lesser General Public License, version 2.1") == {"LGPL-2.1"}
    assert labels("the GNU General Public License, version 3.") == {"GPL-3.0"}
    assert labels("some general public license") == {"gpl"}
    assert labels("SPDX-License-Identifier: MIT\nMIT License") == {"MIT"}
    assert labels("Licensed under CC BY-NC 4.0.") == {"CC-BY-NC-4.0"}
    assert labels("MIT License and Apache License") == {"MIT", "apache"}
    assert labels("see https://www.gnu.org/licenses/gpl-3.0") == {"GPL-3.0"}
    assert labels("permit licenses, summit license") == set()


def test_keywords_never_hide_a_match():
    for rule in licenses.rules():
        assert rule.keywords and min(map(len, rule.keywords)) >= 2, rule
    text = " . ".join(line.split(" | ")[0].lower() for line in licenses.SIGNATURES.strip().splitlines())
    text = re.sub(r"(?<= )(?=[a-z0-9])", "spdx-license-identifier: ", text)
    text += " ".join(re.findall("[a-z0-9]+", re.sub(r"\\(([^()|]*)[^()]*\\)", r"\\1", licenses.SIGNATURES.lower())))
    by_keyword = {(at, s, e) for at, s, e, _ in licenses.detect(text)}
    without = {(at, *m.span()) for at, r in enumerate(licenses.rules()) for m in r.pattern.finditer(text)}
    assert by_keyword == without and len(without) > 300
    assert len(licenses.rules()) > 300


def test_base_phrases_match_a_word_by_word_search(spark):
    rng = random.Random(7)
    parts = ["MIT", "license", "Apache", "general", "public", "License,", "é", "mit-license", "版", "x\x7fy", "GNU", "version", "2", "İ", "\n", "--"]
    texts = [None, "", "--", *(" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, detections string")
    phrases = [(p.split(), label) for p, label in licenses.FAMILIES.items()]
    for row in licenses.scan(docs, "doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["id"]] or "").encode().lower().decode())
        expected = sorted((i, label) for i in range(len(words)) for p, label in phrases if words[i : i + len(p)] == p)
        assert row["n_words"] == len(words)
        assert sorted((d["word"], d["label"]) for d in row["detections"] if d["rank"] == licenses.FAMILY) == expected
    assert licenses.scan(docs.limit(0), "doc_id", "text").count() == 0
