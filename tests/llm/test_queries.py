"""Whole queries against plain Python, on small tables with odd rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

from linkfuse.llm import queries

# Texts made up for these tests.
WORDS = [f"w{i}" for i in range(60)]
TEXTS = [None, "", " \t", "One two", "Ünïcode  words\nHERE and there", " ".join(WORDS), " ".join(WORDS).upper(), " ".join([*WORDS, "end"]), "a b c " * 3000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, "web" if i % 3 else None, t) for i, t in enumerate(TEXTS * 3)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{path}/documents.parquet")
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(30, 6)), 5, 0) + rng.normal(scale=0.2, size=(150, 6))
    vectors = [(i, p.tolist(), i % 2) for i, p in enumerate(points)] + [(150, None, 1), (200, [1.0, None], 0), (250, [], 0)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def test_simhash_near_duplicates(spark, folder):
    prints = []
    for text in TEXTS * 3:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.simhash_near_duplicates(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}


def test_document_token_counts(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r["doc_id"]: tuple(r)[1:4] for r in queries.document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()}
    sizes = [(len((t or "").encode()), len(model.encode(t or ""))) for t in TEXTS * 3]
    assert got == {i: (size, n, n > 4096) for i, (size, n) in enumerate(sizes)}


def _points(spark, folder) -> dict[int, tuple[np.ndarray, int]]:
    rows = queries.embeddings(spark, folder).where("vec_id < 150").collect()
    return {r["vec_id"]: (np.array(r["embedding"]), r["label"]) for r in rows}


def test_nearest_embeddings(spark, folder):
    steps = {i: np.floor(256 * v).astype(int) for i, (v, _) in _points(spark, folder).items()}
    expected = set()
    for q in (0, 50, 100):
        scores = sorted((-int(steps[q] @ v), i) for i, v in steps.items() if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    found = queries.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == 15 and set(map(tuple, found)) == expected


def test_embedding_near_duplicates(spark, folder):
    points = _points(spark, folder)
    links = {i: {i} for i in [*points, 150, 200, 250]}
    for i, (a, label) in points.items():
        links[i] |= {j for j, (b, other) in points.items() if label == other and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.93}
    component = {i: i for i in links}
    for _ in links:
        component = {i: min(component[j] for j in near) for i, near in links.items()}
    found = queries.embedding_near_duplicates(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert set(map(tuple, found)) == {(i, len(near) - 1, component[i], component[i] == i) for i, near in links.items()}


def test_source_mixture(spark, folder):
    rows = [(i, "web" if i % 3 else None, t) for i, t in enumerate(TEXTS * 3)]
    amounts: Counter = Counter()
    for _, source, text in rows:
        amounts[source] += max(1, len(text or ""))
    roots = sum(map(math.sqrt, amounts.values()))
    expected = {}
    for i, source, text in rows:
        key = xxhash.xxh64_intdigest(i.to_bytes(8, "little"), xxhash.xxh64_intdigest((9).to_bytes(4, "little"), 42))
        key = key if text is None else xxhash.xxh64_intdigest(text.encode(), key)
        uniform = ((key >> 11) + 0.5) / 2**53
        rate = amounts.total() * math.sqrt(amounts[source]) / roots / amounts[source]
        copies, chance = 0, math.exp(-rate)
        below = chance
        while below <= uniform:
            copies += 1
            chance *= rate / copies
            below += chance
        if copies:
            expected[i] = copies
    assert Counter(r["doc_id"] for r in queries.source_mixture(spark, folder).collect()) == expected
