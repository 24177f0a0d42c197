"""SentencePiece encoding and decoding on columns of text.

An Aho-Corasick automaton over the pieces reads each text once. At every
position its output links list the pieces that end there, and each of them
relaxes the best score of that position (Viterbi). For a unigram model that
is the library's encoding. For a BPE model the sum of scores has no meaning:
a piece may then follow another only if merging their characters by the
model's ranks gives back just these two, which leaves one way through every
text, the one that the merges give.

No piece spans a space that follows another character, so each distinct
space-led run of characters is encoded once per block of texts, and all runs
of a block advance together, one byte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelake.llm import arrow_text

NORMAL, BYTE, BPE = 1, 6, 2
UNKNOWN = -2
UNKNOWN_PENALTY = 10.0
BLOCK_BYTES = 2 << 20
BLOCK_IDS = 1 << 18
PAIRS_KEPT = 1 << 17


def merge(text: str, ranks: dict[str, float]) -> list[str]:
    """Join neighbours into the best-scored piece, leftmost first, until none fits."""
    parts = list(text)
    while len(parts) > 1:
        scores = [ranks.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        best = max(scores)
        if best == -np.inf:
            break
        i = scores.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@dataclass
class Automaton:
    """The pieces of one model as transition tables; built once per Python process."""

    pieces: list[str]
    kinds: np.ndarray
    scores: np.ndarray
    merges: bool
    pairs: dict[int, bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        normal = [i for i, k in enumerate(self.kinds) if k == NORMAL]
        self.ranks = {self.pieces[i]: float(self.scores[i]) for i in normal}
        self.unknown_score = float(min(self.scores[normal])) - UNKNOWN_PENALTY
        self.bytes_of = [self.pieces[i].encode() if k == NORMAL else b"" for i, k in enumerate(self.kinds)]
        self.byte_piece = np.zeros(256, np.int32)
        for i in np.flatnonzero(self.kinds == BYTE):
            value = int(self.pieces[i][3:5], 16)
            self.byte_piece[value], self.bytes_of[i] = i, bytes([value])
        self.lengths = np.array([len(b) for b in self.bytes_of], np.int64)

        children: list[dict[int, int]] = [{}]
        levels: list[list[int]] = [[0]]
        ends = {}
        for i in normal:
            node = 0
            for depth, byte in enumerate(self.bytes_of[i], 1):
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append(children[node][byte])
                node = children[node][byte]
            ends[node] = i
        self.step = np.zeros((len(children), 256), np.int32)
        self.first = np.full(len(children), -1, np.int32)  # longest piece that ends at a node
        self.shorter = np.full(len(self.pieces), -1, np.int32)  # next shorter piece that ends where this one does
        fail = np.zeros(len(children), np.int32)
        for level in levels:
            for node in level:
                if node:
                    self.step[node] = self.step[fail[node]]
                    self.first[node] = self.first[fail[node]]
                if node in ends:
                    self.shorter[ends[node]], self.first[node] = self.first[node], ends[node]
                for byte, child in children[node].items():
                    fail[child] = self.step[fail[node], byte] if node else 0
                    self.step[node, byte] = child

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging two pieces' characters leaves the two pieces."""
        keys, place = np.unique(before.astype(np.int64) << 32 | after, return_inverse=True)
        known = self.pairs
        if len(known) > PAIRS_KEPT:
            known.clear()
        for key in keys.tolist():
            if key not in known:
                a, b = self.pieces[key >> 32], self.pieces[key & 0xFFFFFFFF]
                known[key] = merge(a + b, self.ranks) == [a, b]
        return np.array([known[k] for k in keys.tolist()], bool)[place]

    def encode(self, units: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all strings, one after the other, and how many each has."""
        offsets = np.frombuffer(units.buffers()[1], np.int32)[units.offset : units.offset + len(units) + 1].astype(np.int64)
        data = np.frombuffer(units.buffers()[2] or b"", np.uint8)
        order = np.argsort(offsets[:-1] - offsets[1:], kind="stable")  # longest first
        begin, size = offsets[:-1][order], np.diff(offsets)[order]
        # Position p of a unit that starts at s has its entries at s + p + (index of the unit).
        slot = begin - offsets[0] + order
        last = np.full(int(offsets[-1] - offsets[0]) + len(units), -1, np.int32)
        best = np.full(len(last), -np.inf)
        best[slot] = 0
        state = np.zeros(len(units), np.int32)
        active = np.searchsorted(-size, -np.arange(1, int(size[0]) + 1 if len(size) else 1), side="right")
        for i, n in enumerate(active.tolist()):
            byte = data[begin[:n] + i]
            state[:n] = self.step[state[:n], byte]
            following = data[np.minimum(begin[:n] + i + 1, len(data) - 1)]
            whole = np.flatnonzero((size[:n] == i + 1) | (following & 0xC0 != 0x80))
            width = np.ones(len(whole), np.int64)
            for k in range(1, 4):
                if i >= k:
                    width += (width == k) & (data[begin[whole] + i - k + 1] & 0xC0 == 0x80)
            known = np.zeros(n, bool)
            char = np.ones(n, np.int64)
            char[whole] = width
            rows, piece = whole, self.first[state[whole]]
            while len(rows := rows[piece >= 0]):
                piece = piece[piece >= 0]
                long = self.lengths[piece]
                known[rows] |= long == char[rows]
                start = slot[rows] + i + 1 - long
                score = best[start] + (0 if self.merges else self.scores[piece])
                ok = score > best[slot[rows] + i + 1]
                if self.merges:
                    test = np.flatnonzero(ok & (last[start] >= 0))
                    ok[test] = self.may_follow(last[start[test]], piece[test])
                to = slot[rows[ok]] + i + 1
                best[to], last[to] = score[ok], piece[ok]
                piece = self.shorter[piece]
            lost = whole[~known[whole]]
            score = best[slot[lost] + i + 1 - char[lost]] + (0 if self.merges else self.unknown_score)
            lost, score = lost[ok := score > best[slot[lost] + i + 1]], score[ok]
            best[slot[lost] + i + 1] = score
            for k in range(4):
                last[slot[lost[char[lost] > k]] + i + 1 - k] = UNKNOWN

        found, owner = [], []
        rows, at = np.arange(len(units)), size.copy()
        while len(rows := rows[at > 0]):
            at = at[at > 0]
            piece = last[slot[rows] + at]
            unknown = piece == UNKNOWN
            piece[unknown] = self.byte_piece[data[begin[rows[unknown]] + at[unknown] - 1]]
            found.append(piece)
            owner.append(order[rows])
            at = at - self.lengths[piece]
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(units), np.int64)
        ids, of = np.concatenate(found[::-1]), np.concatenate(owner[::-1])
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(units))


def read_model(path: str) -> tuple:
    """The parts of a model file that encoding needs; byte fallback and the identity normaliser are required."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    rules, trainer = model.normalizer_spec, model.trainer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not trainer.byte_fallback:
        raise ValueError(f"{path}: only models with byte fallback, a leading space and unchanged texts are supported")
    if any(" " in p.piece.replace("▁", " ").lstrip(" ") for p in model.pieces):
        raise ValueError(f"{path}: a piece holds a space after another character")
    return tuple((p.piece.replace("▁", " "), p.type, p.score) for p in model.pieces), trainer.model_type == BPE


@lru_cache(maxsize=2)
def automaton(pieces: tuple, merges: bool) -> Automaton:
    text, kinds, scores = zip(*pieces)
    return Automaton(list(text), np.array(kinds), np.array(scores), merges)


def encode_texts(texts: pa.Array, model: Automaton) -> pa.ListArray:
    texts = pc.replace_substring(pc.fill_null(texts, ""), "▁", " ")
    filled = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    led = pc.binary_join_element_wise(pa.array(np.where(filled, " ", "")), texts, "")
    offsets = np.frombuffer(led.buffers()[1], np.int32)[led.offset : led.offset + len(led) + 1].astype(np.int64)
    data = np.frombuffer(led.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    space = data == 32
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[offsets[:-1][filled]] = True
    starts = np.append(np.flatnonzero(opens), len(data)).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), led.buffers()[2] or pa.py_buffer(b""))
    encoded = units.dictionary_encode()
    ids, counts = model.encode(encoded.dictionary)
    unit = encoded.indices.to_numpy(zero_copy_only=False)
    first = np.cumsum(counts) - counts
    tokens = ids[arrow_text.gather_ranges(first[unit], counts[unit])]
    ends = np.concatenate([[0], np.cumsum(counts[unit])])
    edges = ends[np.searchsorted(starts[:-1], offsets)]
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(tokens))


def decode_ids(lists: pa.ListArray, model: Automaton) -> pa.Array:
    """The texts of lists of ids; control pieces stand for nothing."""
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    table = np.frombuffer(b"".join(model.bytes_of), np.uint8)
    first = np.cumsum(model.lengths) - model.lengths
    data = table[arrow_text.gather_ranges(first[ids], model.lengths[ids])]
    ends = np.concatenate([[0], np.cumsum(model.lengths[ids])])
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    edges = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pc.binary_replace_slice(texts, 0, 1, b"").cast(pa.string())


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the model's piece ids of each text; NULL and empty texts have none.

    An existing column of that name is replaced. Texts of any length work;
    memory follows the longest text.
    """
    parts = docs.sparkSession.sparkContext.broadcast(read_model(model_path))  # the vocabulary bounds its size
    names = [c for c in docs.columns if c != ids]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(*parts.value)
        for b in arrow_text.blocks(batches, text, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([*map(b.column, names), encode_texts(b.column(text), model)], [*names, ids])

    return docs.select(*names).mapInArrow(run, schema)


def decode(docs: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text`` that the ids stand for; the character U+2581 comes back as a space."""
    parts = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    names = [c for c in docs.columns if c != text]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(*parts.value)
        for b in arrow_text.blocks(batches, ids, BLOCK_IDS):
            yield pa.RecordBatch.from_arrays([*map(b.column, names), decode_ids(b.column(ids), model)], [*names, text])

    return docs.select(*names).mapInArrow(run, schema)
