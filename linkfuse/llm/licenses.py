"""License scans by ordered signature rules.

Rules come from ``license_rules``: for each license its SPDX tag, wording that
only it has, its web address and its name, and last the names of whole families.
A rule runs only on texts that hold its keyword, the longest word its pattern
cannot do without, or that of one of its alternatives; one pass of a string
automaton finds the keywords present.

Where detections overlap, wording outranks tags, then addresses, names and
families.  A detection that lies within one of higher rank, or within a longer
or earlier-listed one of its own, is marked as suppressed: the name in
"GNU Lesser General Public License" is not also a mention of the GPL.

ASCII letters are lower-cased, and words are runs of letters, digits and
non-ASCII characters.  A null text is an empty text, without detections.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.llm.license_rules import FAMILIES, SIGNATURES

GAP = r"[\x00-\x2f\x3a-\x60\x7b-\x7f]"
NO_GAP = GAP.replace("[", "[^")
WORD = re.compile(f"{NO_GAP}+")
#: Ranks, and how sure a detection of each makes us of the license.
FAMILY, NAME, ADDRESS, TAG, WORDING = range(5)
CERTAINTY = [0.5, 0.8, 0.9, 1.0, 1.0]


class Rule(NamedTuple):
    label: str
    rank: int
    keywords: list[str]
    pattern: re.Pattern


def _keywords_of(pattern: str) -> list[str]:
    """Words of which a match holds at least one: the longest it cannot do without, or one for each alternative."""
    outside, groups, depth = "", [], 0
    for at, sign in enumerate(pattern):
        depth += sign == "("
        if depth == 0:
            outside += sign
        elif depth == 1 and sign == "(":
            groups.append("")
            outside += " "
        elif depth == 1 and sign == ")":
            if pattern[at + 1 : at + 2] == "?":
                groups.pop()
        else:
            groups[-1] += "\n" if depth == 1 and sign == "|" else sign
        depth -= sign == ")"
    words = re.findall("[a-z0-9]+", re.sub(r"\.\{.*?\}|.\?", "  ", outside))
    best = max(words, key=len, default="")
    if len(best) > 2 or not groups:
        return [best]
    return [word for choice in groups[0].split("\n") for word in _keywords_of(choice)]


def _rule(label: str, rank: int, pattern: str) -> Rule:
    spaced = pattern.replace(" ?", f"{GAP}*").replace(" ", f"{GAP}+")
    whole = re.compile(f"(?<!{NO_GAP})(?:{spaced})(?!{NO_GAP})")
    return Rule(label, rank, _keywords_of(pattern), whole)


@cache
def rules() -> list[Rule]:
    """All rules, from the highest rank."""
    found = [_rule(label, FAMILY, phrase) for phrase, label in FAMILIES.items()]
    for line in SIGNATURES.strip().splitlines():
        label, name, address, wording = re.split(r" \| ", line)
        tag = "spdx license identifier " + " ".join(re.findall("[a-z0-9]+", label.lower())) + "( only| or later)?"
        patterns = ((NAME, name), (ADDRESS, address), (TAG, tag), (WORDING, wording))
        found += [_rule(label, rank, pattern) for rank, pattern in patterns if pattern != "-"]
    return sorted(found, key=lambda r: -r.rank)


@cache
def _keywords() -> ahocorasick.Automaton:
    by_keyword: dict[str, list[int]] = {}
    for at, rule in enumerate(rules()):
        for keyword in rule.keywords:
            by_keyword.setdefault(keyword, []).append(at)
    automaton = ahocorasick.Automaton()
    for keyword, own in by_keyword.items():
        automaton.add_word(keyword, own)
    automaton.make_automaton()
    return automaton


def detect(text: str) -> list[tuple[int, int, int, bool]]:
    """``rule, start, end, suppressed`` of every match in a lower-cased text, by start."""
    present = {id(own): own for _, own in _keywords().iter(text)}
    chosen = {at for own in present.values() for at in own}
    found = [(m.start(), m.end(), at) for at in chosen for m in rules()[at].pattern.finditer(text)]
    kept: list[tuple[int, int, int]] = []
    out = []
    for rank in range(WORDING, -1, -1):
        level = [f for f in found if rules()[f[2]].rank == rank]
        reach, stay = -1, []
        for start, end, at in sorted([*kept, *level], key=lambda f: (f[0], -f[1], f[2])):
            own = rules()[at].rank == rank
            suppressed = own and end <= reach
            reach = max(reach, end)
            if own:
                out.append((at, start, end, suppressed))
            if not suppressed:
                stay.append((start, end, at))
        kept = stay
    return sorted(out, key=lambda d: (d[1], -d[2], d[0]))


_IS_WORD = np.ones(256, bool)
_IS_WORD[:0x30] = _IS_WORD[0x3A:0x61] = _IS_WORD[0x7B:0x80] = False


def count_words(text: bytes) -> int:
    """Words of a lower-cased UTF-8 text."""
    inside = _IS_WORD[np.frombuffer(text, np.uint8)]
    return int(inside[:1].sum() + np.count_nonzero(inside[1:] & ~inside[:-1]))


DETECTION = "struct<label:string,rank:int,start:int,end:int,word:long,suppressed:boolean>"


def scan(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id, n_words, detections`` of every row.

    ``start`` and ``end`` count code points, ``word`` is the number of the word
    that a detection starts with, from 0.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))

    def look(text: str) -> list[dict]:
        found = detect(text)
        words = [m.start() for m in WORD.finditer(text)] if found else []
        return [
            {
                "label": rules()[at].label, "rank": rules()[at].rank, "start": start, "end": end,
                "word": bisect_right(words, start) - 1, "suppressed": suppressed,
            }
            for at, start, end, suppressed in found
        ]

    kind = pa.list_(pa.struct([
        ("label", pa.string()), ("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("word", pa.int64()), ("suppressed", pa.bool_())
    ]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for value in batch.column(1):
                text = value.as_py().lower()
                counts.append(count_words(text))
                found.append(look(text.decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], ["id", "n_words", "detections"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(scanned, f"id {id_type}, n_words long, detections array<{DETECTION}>")
