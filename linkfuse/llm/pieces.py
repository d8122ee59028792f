"""SentencePiece encoding and decoding with a table of each prefix's last piece.

A BPE model merges neighbours by a fixed order of its pieces.  Whatever follows
it, each prefix of a text therefore has one last piece, and that is the piece
ending there which fits the last piece of what comes before it; two pieces fit
when merging their joined text gives just these two.  So a text is encoded in
one pass:

1. An automaton of all pieces names those that end at each character.
2. The first that fits is stored as the prefix's last piece.  Tests of pairs
   are remembered.
3. From the end of the text, last pieces are followed backwards to the ids.

No piece goes on after a space that follows a word, nor from letters to
punctuation, so such parts of a text, here called words, are encoded apart, and a
worker remembers those it has met.  A character that the model lacks
becomes its bytes.  Models of another kind encode whole texts by themselves.

A null or empty text has no ids; no ids, null or empty, are an empty text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfuse.llm.token_counts import SPACE, Lengths

#: Words, and pairs of pieces, that a worker remembers at most.
CACHE_SIZE = 500_000
#: Longer words are not remembered.
CACHED_LENGTH = 64

_models: dict[bytes, "Pieces"] = {}


class Pieces:
    """A model's pieces, and what a worker has encoded with them."""

    def __init__(self, model: bytes):
        known = Lengths.of(model)
        self.library, self.splits = known.model, known.splits
        numbers = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i) for i in numbers]
        plain = [i for i in numbers if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.order = {names[i]: -self.library.get_score(i) for i in plain}
        self.names, self.sizes = names, np.array(list(map(len, names)))
        self.bytes = np.array([i for i in numbers if self.library.is_byte(i)])  # in order of their value
        self.texts: list[bytes | None] = [None] * len(names)
        for i in plain:
            self.texts[i] = names[i].replace(SPACE, " ").encode()
        for value, i in enumerate(self.bytes.tolist()):
            self.texts[i] = bytes([value])
        self.ends = ahocorasick.Automaton()
        for i in plain:
            if self.merged(names[i]) == [names[i]]:  # others never come out of merging
                self.ends.add_word(names[i], i)
        self.ends.make_automaton()
        self.cut = re.compile(self._word_pattern())
        self.words: dict[str, bytes] = {}
        self.pairs, self.fits = np.array([1 << 62]), np.array([False])  # sorted pairs of pieces

    @staticmethod
    def of(model: bytes) -> "Pieces":
        """The one of this worker, which later tasks find filled."""
        if model not in _models:
            _models[model] = Pieces(model)
        return _models[model]

    def _word_pattern(self) -> str:
        """Letters or signs, each with the spaces before them, if no piece holds both; or all up to a space."""
        signs, more = set(), set(string.punctuation)
        while more - signs:
            signs |= more
            more = {c for piece in self.order if not signs.isdisjoint(piece) for c in piece.lstrip(SPACE)}
        if any(c.isascii() and c.isalnum() for c in signs):
            return f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n"
        listed = re.escape("".join(sorted(signs)))
        return f"{SPACE}*[^{SPACE}\\n{listed}]+|{SPACE}*[{listed}]+|{SPACE}+|\\n"

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by merging; the leftmost goes first among equals."""
        parts = list(text)
        while len(parts) > 1:
            joined = [a + b for a, b in zip(parts, parts[1:])]
            first = min(joined, key=lambda p: self.order.get(p, np.inf))
            if first not in self.order:
                break
            at = joined.index(first)
            parts[at : at + 2] = [first]
        return parts

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces can stand side by side."""
        pairs = left * len(self.names) + right
        at = np.searchsorted(self.pairs, pairs)
        new = np.unique(pairs[self.pairs[at] != pairs])
        if len(new):
            both = [[self.names[i] for i in divmod(pair, len(self.names))] for pair in new.tolist()]
            fits = np.array([self.merged(a + b) == [a, b] for a, b in both])
            if len(self.pairs) > CACHE_SIZE:
                self.pairs, self.fits = self.pairs[-1:], self.fits[-1:]
            places = np.searchsorted(self.pairs, new)
            self.pairs, self.fits = np.insert(self.pairs, places, new), np.insert(self.fits, places, fits)
            at = np.searchsorted(self.pairs, pairs)
        return self.fits[at]

    def last_pieces(self, text: str, starts: np.ndarray) -> np.ndarray:
        """The last piece of each prefix of the words that begin at ``starts``; -1 where the model lacks the character."""
        ends, pieces = np.fromiter(chain.from_iterable(self.ends.iter(text)), np.int64).reshape(-1, 2).T
        depths = ends - starts[np.searchsorted(starts, ends, "right") - 1]
        order = np.argsort(depths, kind="stable")
        ends, pieces = ends[order], pieces[order]
        before = ends - self.sizes[pieces]
        last = np.full(len(text), -1)
        borders = np.flatnonzero(np.diff(depths[order], prepend=-1, append=-1))
        for start, end in pairwise(borders.tolist()):
            left, right = last[before[start:end]], pieces[start:end]
            fit = left < 0
            fit[~fit] = self.fit(left[~fit], right[~fit])
            last[ends[start:end][fit]] = right[fit]
        return last

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as the bytes of an array.

        All words are encoded side by side, one character further at a time.
        """
        text = "\n" + "\n".join(words) + "\n"  # no piece holds a line break
        starts = np.cumsum([1, *(len(word) + 1 for word in words)])
        last = self.last_pieces(text, starts)
        sizes = np.where(last < 0, 1, self.sizes[last])
        chosen, at, first = np.zeros(len(text), bool), starts[1:] - 2, starts[:-1]
        while len(at):
            chosen[at] = True
            at = at - sizes[at]
            at, first = at[at >= first], first[at >= first]
        places = np.flatnonzero(chosen)
        ids, lengths = last[places], np.ones(len(places), np.int64)
        if (missing := ids < 0).any():
            spelled = [text[i].encode() for i in places[missing]]
            lengths[missing] = list(map(len, spelled))
            ids = np.repeat(ids, lengths)
            ids[ids < 0] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(places, starts)] * 4
        found = ids.astype(np.int32).tobytes()
        return [found[start:end] for start, end in pairwise(ends.tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts."""
        if not self.splits:
            return [np.array(ids, np.int32) for ids in self.library.encode(texts, num_threads=1)]
        words = [self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        found = [list(map(self.words.get, own)) for own in words]
        missed = list({word for own, ids in zip(words, found) if None in ids for word, i in zip(own, ids) if i is None})
        new = dict(zip(missed, self.encode_words(missed))) if missed else {}
        ids = [
            b"".join([new[word] if i is None else i for word, i in zip(own, ids)] if None in ids else ids)
            for own, ids in zip(words, found)
        ]
        if len(self.words) + len(new) > CACHE_SIZE:
            self.words.clear()
        self.words |= {word: ids for word, ids in new.items() if len(word) <= CACHED_LENGTH}
        return [np.frombuffer(own, np.int32) for own in ids]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the library itself decodes those that hold other than text."""
        if not self.splits:
            return self.library.decode(ids)
        try:
            text = b"".join(map(self.texts.__getitem__, ids)).decode()
        except (TypeError, UnicodeDecodeError):
            return self.library.decode(ids)
        return text[1:] if ids and self.names[ids[0]][0] == SPACE else text


def _model(rows: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, id_column: str, text_column: str, model_path: str) -> DataFrame:
    """``id, ids`` of every row, by the SentencePiece model at ``model_path`` on the driver."""
    model = _model(docs, model_path)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces.of(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = pieces.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "ids"])

    return rows.mapInArrow(encoded, f"id {docs.schema[id_column].dataType.simpleString()}, ids array<int>")


def decode(rows: DataFrame, ids_column: str, model_path: str) -> DataFrame:
    """``rows`` with the ids in ``ids_column`` replaced by their text."""
    model = _model(rows, model_path)
    at = rows.columns.index(ids_column)
    names = [f"c{i}" for i in range(len(rows.columns))]
    kinds = [f.dataType.simpleString() for f in rows.schema]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces.of(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [pieces.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(part.columns)], names)

    schema = ", ".join(f"{n} {'string' if i == at else k}" for i, (n, k) in enumerate(zip(names, kinds)))
    return rows.toDF(*names).mapInArrow(decoded, schema).toDF(*rows.columns)
