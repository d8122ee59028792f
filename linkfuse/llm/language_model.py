"""Log-likelihood of whole documents under a gated recurrent language model.

The text so far decides a word's class, and the word within its class.  The
``OWN_CODES`` most frequent words have a code of their own.  Other words share
one by their last letters, and within it have their frequency in the corpus.  A
class is a group of codes, so the network never computes an output for each of
millions of words.

1. Words are counted over all training documents.
2. Each document becomes a string of codes.  Counts of the ``TABLE_SIZE`` most
   frequent words come from a broadcast table, which is bounded; rarer words
   are joined with the stored counts.
3. Every task trains the network on the training documents it reads, by
   truncated backpropagation, from common weights fitted to ``WARM_ROWS``
   documents.  The tasks' weights are averaged by their numbers of words.
4. Every document is scored from its first word to its end, with the state
   carried through, and once more by word frequencies alone for comparison.

ASCII letters are lower-cased and words end at ASCII white space.  A null text
is an empty text, whose end is scored.  A word never seen in training counts as
seen half a time.  Which documents a task trains on depends on how the table is
partitioned, and so do the last digits of a score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfuse.llm import gru
from linkfuse.llm.ranks import largest
from linkfuse.session import stored

END = b"\n"  # no word, as words hold no white space
CLASSES = 64
#: Words with a class of their own, words with a code of their own, and codes that other words share.
FREQUENT = 24
OWN_CODES = 2_048
SHARED_CODES = 1_024
TABLE_SIZE = 1 << 17
#: Documents that the common weights are fitted to, and updates of the weights made at least.
WARM_ROWS = 1_000
WARM_UPDATES = 400
#: Words that a task trains or scores at once, and distinct words it counts before it reports them.
WORDS_AT_ONCE = 1 << 20
COUNTED_AT_ONCE = 500_000
#: Weights that are averaged over tasks in one row.
WEIGHTS_PER_ROW = 1_024


def shared_code(word: bytes) -> int:
    """Which shared code a word has without one of its own: by its last letters and whether a sign follows them."""
    stem = word.rstrip(b".,;:!?")
    return zlib.crc32(stem[-2:] + word[len(stem) :][:1]) % SHARED_CODES


def count_words(texts: DataFrame) -> DataFrame:
    """``word, shared, n`` over the one column of binary texts; ``shared`` is the word's shared code."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def report() -> pa.RecordBatch:
            words = list(counts)
            columns = [pa.array(words, pa.binary()), pa.array(map(shared_code, words), pa.int32()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "shared", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(text.as_py().lower().split())
                if len(counts) > COUNTED_AT_ONCE:
                    yield report()
            counts[END] += batch.num_rows
        yield report()

    return texts.mapInArrow(count, "word binary, shared int, n long").groupBy("word", "shared").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts and codes of frequent words, and the size of each code and of all."""

    def __init__(self, counts: DataFrame):
        sums = counts.groupBy("shared").agg(F.sum("n"), F.count(F.lit(1))).collect()  # a row for each shared code
        top = largest(counts.withColumn("n", F.col("n").cast("double")), "n", TABLE_SIZE).collect()
        top.sort(key=lambda r: (-r["n"], r["word"]))
        self.total, self.distinct = sum(n for _, n, _ in sums), sum(v for *_, v in sums)
        self.places = {bytes(r["word"]): i for i, r in enumerate(top)}
        counted, shared = np.array([r["n"] for r in top] or [0.0]), np.array([r["shared"] for r in top] or [0])
        own = min(len(top), OWN_CODES)
        amounts, kinds = np.zeros((2, SHARED_CODES))
        for code, n, v in sums:
            amounts[code], kinds[code] = n, v
        np.subtract.at(amounts, shared[:own], counted[:own])
        np.subtract.at(kinds, shared[:own], 1)
        # Codes are numbered class by class: first those of words, then shared ones.
        classes = FREQUENT + np.concatenate([shared[:own], np.arange(SHARED_CODES)]) % (CLASSES - FREQUENT)
        classes[: min(own, FREQUENT)] = np.arange(min(own, FREQUENT))
        order = np.argsort(classes, kind="stable")
        codes = np.argsort(order).astype(np.uint16)
        self.class_sizes = np.unique(classes, return_counts=True)[1]
        self.shared_codes = codes[own:]
        self.codes = self.shared_codes[shared]
        self.codes[:own] = codes[:own]
        self.logs = np.log10(counted + 0.5)
        self.shared_logs = np.where(np.arange(len(counted)) < own, 0, self.logs)
        #: Log10 of what a word's count is divided by, within its code and over all words.
        self.code_logs = np.concatenate([np.zeros(own), np.log10(amounts + 0.5 * (kinds + 1))])[order]
        self.total_log = float(np.log10(self.total + 0.5 * (self.distinct + 1)))
        shares = np.concatenate([counted[:own], amounts])[order] + 1
        self.shares = shares / shares.sum()

    def encode(self, text: bytes) -> tuple[np.ndarray, float, float, int, Counter]:
        """Codes of a text's words, the log10 counts of the table's words, of those with a shared code, their number, and the other words."""
        words = text.lower().split()
        words.append(END)
        places = list(map(self.places.get, words))
        gaps = [i for i, p in enumerate(places) if p is None] if None in places else []
        rare = [words[i] for i in gaps]
        for i in gaps:
            places[i] = 0
        at = np.array(places)
        codes, logs, shared_logs = self.codes[at], self.logs[at], self.shared_logs[at]
        if gaps:
            codes[gaps] = self.shared_codes[list(map(shared_code, rare))]
            logs[gaps] = shared_logs[gaps] = 0
        return codes, float(logs.sum()), float(shared_logs.sum()), len(words) - len(rare), Counter(rare)


def _encoded(docs: DataFrame, vocabulary: Vocabulary, id_type: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [words.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(found))), *part.columns[:2],
                        pa.array([c.tobytes() for c, *_ in found], pa.binary()),
                        pa.array([logs for _, logs, *_ in found]), pa.array([logs for _, _, logs, *_ in found]),
                        pa.array([n for *_, n, _ in found], pa.int64()),
                        pa.array([list(m) for *_, m in found], pa.list_(pa.binary())),
                        pa.array([list(m.values()) for *_, m in found], pa.list_(pa.int32())),
                    ],
                    ["row", "id", "trains", "codes", "logs", "shared_logs", "n_known", "missed", "times"],
                )
                row += len(found)

    return docs.mapInArrow(
        encode,
        f"row long, id {id_type}, trains boolean, codes binary, logs double, shared_logs double, n_known long, "
        "missed array<binary>, times array<int>",
    )


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of rows of about ``WORDS_AT_ONCE`` words, with the codes in their first column."""
    for batch in batches:
        codes = [np.frombuffer(c.as_py(), np.uint16) for c in batch.column(0)]
        runs = np.cumsum([len(c) for c in codes]) // WORDS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(codes)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start), codes[start:end]


def train(sequences: DataFrame, sizes: np.ndarray, start: np.ndarray, updates: int = 0) -> np.ndarray:
    """Weights trained on a column of code strings; the average over tasks, by number of words.

    A task goes over what it has read last again until it has made ``updates``.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, words = gru.Trainer(start, sizes), 0
        for _, codes in _sequences(batches):
            trainer.learn(codes)
            words += sum(map(len, codes))
        while words and trainer.updates < updates:
            trainer.learn(codes)
        if words:
            weights = trainer.weights.astype(float)
            starts = range(0, len(weights), WEIGHTS_PER_ROW)
            rows = [weights[at : at + WEIGHTS_PER_ROW] for at in starts]
            columns = [pa.array(starts, pa.int64()), pa.array(rows, pa.list_(pa.float64())), pa.array([float(words)] * len(rows))]
            yield pa.RecordBatch.from_arrays(columns, ["at", "weights", "words"])

    trained = sequences.mapInArrow(learn, "at long, weights array<double>, words double")
    average = Summarizer.mean(array_to_vector("weights"), F.col("words"))
    weights = start.copy()
    for at, part in trained.groupBy("at").agg(vector_to_array(average)).collect():  # the weights of one network
        weights[at : at + len(part)] = part
    return weights


def score_documents(docs: DataFrame, id_column: str, text_column: str, trains: Column) -> DataFrame:
    """``id, trains, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    ``trains`` marks the rows to learn from.  Scores are log10 probabilities of
    the whole text and its end: ``base_score`` by word frequencies alone,
    ``score`` by the model.  ``n_known`` counts tokens seen in training.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"), text.alias("text"))
    counts = stored(count_words(rows.where("trains").select("text")), "word-counts")
    vocabulary = Vocabulary(counts)
    encoded = stored(_encoded(rows, vocabulary, docs.schema[id_column].dataType.simpleString()), "encoded")

    learnt = encoded.where("trains").select("codes")
    drawn = largest(encoded.where("trains").select("codes", F.xxhash64("id", "codes", "row").cast("double").alias("draw")), "draw", WARM_ROWS)
    warm = drawn.select("codes").coalesce(1)
    sizes, code_logs, total_log, total = vocabulary.class_sizes, vocabulary.code_logs, vocabulary.total_log, vocabulary.total
    weights = train(learnt, sizes, train(warm, sizes, gru.initial(sizes, vocabulary.shares), WARM_UPDATES))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes in _sequences(batches):
            scores = gru.log_likelihoods(weights, sizes, codes) / np.log(10)
            scores -= [code_logs[c].sum() for c in codes]
            lengths = np.array([len(c) for c in codes])
            columns = [*part.columns[1:], *map(pa.array, (lengths, scores))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_tokens", "model"])

    names = ["row", "id", "trains", "logs", "shared_logs", "n_known"]
    id_type = docs.schema[id_column].dataType.simpleString()
    scored = encoded.select("codes", *names).mapInArrow(
        score,
        f"row long, id {id_type}, trains boolean, logs double, shared_logs double, n_known long, n_tokens long, model double",
    )
    missed = encoded.select("row", F.explode(F.arrays_zip("missed", "times")).alias("m")).select("row", F.col("m.missed").alias("word"), "m.times")
    seen = F.coalesce("n", F.lit(0))
    rare = (
        missed.join(counts.select("word", "n"), "word", "left").groupBy("row")
        .agg(F.sum(F.col("times") * F.log10(seen + 0.5)).alias("rare_logs"), F.sum(F.when(seen > 0, F.col("times"))).alias("rare_known"))
    )
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "id", "trains", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("logs") + rare_logs - F.col("n_tokens") * total_log).alias("base_score"),
        (F.col("shared_logs") + rare_logs + F.col("model")).alias("score"),
    )
