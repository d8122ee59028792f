"""Token counts of whole texts by a two-tier lookup of pre-tokens.

A SentencePiece BPE model without pieces that go on after a space never merges
across the start of a run of spaces, so a text has as many tokens as its
pre-tokens, each a word with the spaces before it or a line break.  Most of a
corpus are few distinct pre-tokens:

1. Every task counts the pre-tokens it reads and reports its most frequent.
   The ``TABLE_SIZE`` most frequent of those, with their numbers of tokens, are
   a table that is broadcast; its size is bounded whatever the corpus.
2. Texts are counted where they lie.  A pre-token that the table lacks is
   encoded once and kept in the worker's cache.  No pre-token is shuffled but
   the tasks' short reports, and the counts don't depend on what is in the table.

Models of another kind are given whole texts to encode.  A null or empty text
has no tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.llm.ranks import largest
from linkfuse.session import stored

#: Pre-tokens in the broadcast table, and in a task's report.
TABLE_SIZE = 1 << 16
REPORT_SIZE = 1 << 13
#: Distinct pre-tokens that a worker holds at once, beside the table.
CACHE_SIZE = 300_000
PRE_TOKENS = re.compile(r" *[^ \n]+| +|\n")
SPACE = "▁"  # how the models write a space

_models: dict[bytes, "Lengths"] = {}


class Lengths:
    """A model, and the numbers of tokens of the pre-tokens it has met."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.splits = (
            not any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
            and any(map(self.model.is_byte, range(len(pieces))))
            and self.model.normalize(" ﬁ  x ") == f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}"
        )
        self.cache: dict[str, int] = {}

    @staticmethod
    def of(model: bytes) -> "Lengths":
        """The one of this worker, which later tasks find filled."""
        if model not in _models:
            _models[model] = Lengths(model)
        return _models[model]

    def measure(self, pre_tokens: list[str]) -> list[int]:
        """Numbers of tokens of pre-tokens; each is encoded after a line break, as encoding starts with a space."""
        start = len(self.model.encode("\n"))
        return [len(ids) - start for ids in self.model.encode(["\n" + p for p in pre_tokens], num_threads=1)]

    def count(self, texts: list[str], table: dict[str, int]) -> np.ndarray:
        """Numbers of tokens of whole texts."""
        if not self.splits:
            return np.array([len(ids) for ids in self.model.encode(texts, num_threads=1)], np.int64)
        totals = np.zeros(len(texts), np.int64)
        missed: dict[str, Counter] = {}
        for at, text in enumerate(texts):
            found = split(text)
            lengths = list(map(table.get, found))
            if None in lengths:
                for token, length in zip(found, lengths):
                    if length is None:
                        if (known := self.cache.get(token)) is None:
                            missed.setdefault(token, Counter())[at] += 1
                        else:
                            totals[at] += known
                lengths = filter(None, lengths)
            totals[at] += sum(lengths)
        if len(self.cache) + len(missed) > CACHE_SIZE:
            self.cache.clear()
        for (token, places), length in zip(missed.items(), self.measure(list(missed))):
            if len(self.cache) < CACHE_SIZE:
                self.cache[token] = length
            for at, times in places.items():
                totals[at] += times * length
        return totals


def split(text: str) -> list[str]:
    """Pre-tokens of a text, to which the models add a space in front."""
    return PRE_TOKENS.findall(" " + text.replace(SPACE, " ")) if text else []


def frequent_lengths(docs: DataFrame, text_column: str, model: bytes) -> dict[str, int]:
    """Numbers of tokens of the corpus's most frequent pre-tokens, ``TABLE_SIZE`` at most."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split(text.as_py()))
            if len(counts) > CACHE_SIZE:  # rare ones go, as they would not be reported
                counts = Counter(dict(counts.most_common(CACHE_SIZE // 2)))
        top = counts.most_common(REPORT_SIZE)
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["token", "n"])

    texts = docs.select(F.col(text_column).alias("text")).dropna()
    reports = texts.mapInArrow(report, "token string, n long").where(F.length("token") <= 64)
    sums = stored(reports.groupBy("token").agg(F.sum("n").cast("double").alias("n")), "reports")
    tokens = [row["token"] for row in largest(sums, "n", TABLE_SIZE).collect()]
    return dict(zip(tokens, Lengths(model).measure(tokens)))


def count_tokens(docs: DataFrame, id_column: str, text_column: str, model_path: str) -> DataFrame:
    """``id, n_bytes, n_tokens`` of every row, by the SentencePiece model at ``model_path`` on the driver."""
    with open(model_path, "rb") as file:
        model = file.read()
    table = frequent_lengths(docs, text_column, model) if Lengths(model).splits else {}
    shared = docs.sparkSession.sparkContext.broadcast((model, table))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        lengths = Lengths.of(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                totals = lengths.count(part.column("text").to_pylist(), table)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(totals)], ["id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(counted, f"id {docs.schema[id_column].dataType.simpleString()}, n_bytes long, n_tokens long")
