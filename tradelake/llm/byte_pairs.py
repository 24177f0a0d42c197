"""Byte-level BPE encoding and decoding on columns of text.

A text is cut by the vocabulary's split pattern, and each distinct cut piece
of a block of texts is encoded once. Its pairs of neighbouring tokens are the
leaves of a segment tree, each with the rank of the token that the pair would
form, so the root holds the leftmost pair of lowest rank. A merge changes the
leaves of two neighbouring pairs and drops one; each change climbs to the
root in a logarithmic number of steps. Short pieces climb together, one column
each; long ones on their own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelake.llm import arrow_text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 2 << 20
BLOCK_IDS = 1 << 18
TOGETHER = 1 << 14  # short pieces that climb their trees together
SHORT = 64
NO_PAIR = np.iinfo(np.int64).max


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file, the token with id 0 first; every byte must be a token."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    if sorted(ranks.values()) != list(range(len(ranks))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError(f"{path}: ids must run from 0 without gaps and include every single byte")
    return tuple(sorted(ranks, key=ranks.get))


class Vocabulary:
    """The tokens of one rank file and every pair of them that forms another."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.tokens = pa.array(tokens, pa.binary())
        self.ids = ids = {token: i for i, token in enumerate(tokens)}
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        self.merged = {}
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                a, b = ids.get(token[:cut]), ids.get(token[cut:])
                if a is not None and b is not None:
                    self.merged[a << 32 | b] = i
        keys = np.array(sorted(self.merged), np.int64)
        self.pair_keys = np.append(keys, NO_PAIR)
        self.pair_ranks = np.append([self.merged[k] for k in keys.tolist()], -1)

    def rank_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair forms, or -1."""
        key = a << 32 | b
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    def merge_long(self, piece: bytes) -> list[int]:
        """The tokens of one piece of any length."""
        size = 1 << (len(piece) - 1).bit_length()
        tokens = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(tokens)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        tree = [NO_PAIR] * (2 * size)

        def leaf(i: int) -> int:
            rank = self.merged.get(tokens[i] << 32 | tokens[after[i]]) if after[i] < n else None
            return NO_PAIR if rank is None else rank * size + i

        tree[size : size + n] = map(leaf, range(n))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(i: int, value: int) -> None:
            node = i + size
            tree[node] = value
            while node := node >> 1:
                value = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == value:
                    break
                tree[node] = value

        while (best := tree[1]) != NO_PAIR:
            rank, i = divmod(best, size)
            gone = after[i]
            tokens[i], tokens[gone], after[i] = rank, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            update(gone, NO_PAIR)
            update(i, leaf(i))
            if before[i] >= 0:
                update(before[i], leaf(before[i]))
        return [t for t in tokens if t >= 0]

    def merge_short(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many pieces of at most ``width`` bytes, one after the other, and how many each has."""
        n, columns = len(starts), np.arange(len(starts))
        place = np.arange(width)[:, None]
        inside = place < sizes
        tokens = np.where(inside, self.byte_ids[data[np.minimum(starts + place, len(data) - 1)]], -1)
        after, before = np.repeat(place + 1, n, 1), np.repeat(place - 1, n, 1)
        tree = np.full((2 * width, n), NO_PAIR)
        ranks = np.where(inside[1:], self.rank_pairs(tokens[:-1], np.maximum(tokens[1:], 0)), -1)
        tree[width : 2 * width - 1] = np.where(ranks >= 0, ranks * width + place[:-1], NO_PAIR)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])

        def update(at: np.ndarray, columns: np.ndarray, values: np.ndarray | int) -> None:
            node = at + width
            tree[node, columns] = values
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[node, columns] = np.minimum(tree[2 * node, columns], tree[2 * node + 1, columns])

        def pair(at: np.ndarray, columns: np.ndarray) -> np.ndarray:
            following = after[at, columns]
            real = following < sizes[columns]
            rank = self.rank_pairs(tokens[at, columns], tokens[np.where(real, following, 0), columns])
            return np.where(real & (rank >= 0), rank * width + at, NO_PAIR)

        while len(columns := columns[tree[1, columns] != NO_PAIR]):
            rank, at = np.divmod(tree[1, columns], width)
            gone = after[at, columns]
            following = after[gone, columns]
            tokens[at, columns], tokens[gone, columns], after[at, columns] = rank, -1, following
            linked = following < width
            before[following[linked], columns[linked]] = at[linked]
            update(gone, columns, NO_PAIR)
            update(at, columns, pair(at, columns))
            previous = before[at, columns]
            led = previous >= 0
            update(previous[led], columns[led], pair(previous[led], columns[led]))
        left = tokens.T >= 0
        return tokens.T[left], left.sum(1)

    def encode(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces, one after the other, and how many each has. A piece that is a token stays whole."""
        whole = pc.fill_null(pc.index_in(pieces, self.tokens), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
        data, sizes = np.frombuffer(pieces.buffers()[2] or b"", np.uint8), np.diff(offsets)
        open_rows = whole < 0
        found, owners = [whole[~open_rows]], [np.flatnonzero(~open_rows)]
        width = 2
        while width <= SHORT:
            rows = np.flatnonzero(open_rows & (sizes <= width) & (sizes > width // 2))
            for i in range(0, len(rows), TOGETHER):
                some = rows[i : i + TOGETHER]
                tokens, counts = self.merge_short(data, offsets[some], sizes[some], width)
                found.append(tokens)
                owners.append(np.repeat(some, counts))
            width *= 2
        for row in np.flatnonzero(open_rows & (sizes > SHORT)).tolist():
            tokens = self.merge_long(pieces[row].as_py())
            found.append(np.array(tokens))
            owners.append(np.full(len(tokens), row))
        owner = np.concatenate(owners)
        return np.concatenate(found)[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(pieces))


@lru_cache(maxsize=2)
def vocabulary(tokens: tuple[bytes, ...]) -> Vocabulary:
    """Built once per Python process."""
    return Vocabulary(tokens)


def encode_texts(texts: pa.Array, words: Vocabulary, pattern: str) -> pa.ListArray:
    cut = regex.compile(pattern).findall
    pieces, ends = [], [0]
    for text in texts.to_pylist():
        pieces += cut(text or "")
        ends.append(len(pieces))
    distinct = pa.array(pieces, pa.string()).dictionary_encode()
    del pieces
    ids, counts = words.encode(distinct.dictionary.cast(pa.binary()))
    piece = distinct.indices.to_numpy(zero_copy_only=False)
    tokens = ids[arrow_text.gather_ranges((np.cumsum(counts) - counts)[piece], counts[piece])]
    edges = np.concatenate([[0], np.cumsum(counts[piece])])[ends]
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(tokens))


def decode_ids(lists: pa.ListArray, words: Vocabulary) -> pa.Array:
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = words.lengths[ids]
    data = words.bytes[arrow_text.gather_ranges((np.cumsum(words.lengths) - words.lengths)[ids], lengths)]
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    edges = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """Add the column ``ids``: the tokens of each text; NULL and empty texts have none.

    An existing column of that name is replaced. Strings that look like
    control tokens are ordinary text. Texts of any length work, also without
    a place to cut them; memory follows the longest text.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # the vocabulary bounds its size
    names = [c for c in docs.columns if c != ids]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokens.value)
        for b in arrow_text.blocks(batches, text, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([*map(b.column, names), encode_texts(b.column(text), words, pattern)], [*names, ids])

    return docs.select(*names).mapInArrow(run, schema)


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", data: str = "bytes") -> DataFrame:
    """Add the binary column ``data``: the bytes that the ids stand for, a NULL list's being empty."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    names = [c for c in docs.columns if c != data]
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField(data, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokens.value)
        for b in arrow_text.blocks(batches, ids, BLOCK_IDS):
            yield pa.RecordBatch.from_arrays([*map(b.column, names), decode_ids(b.column(ids), words)], [*names, data])

    return docs.select(*names).mapInArrow(run, schema)
