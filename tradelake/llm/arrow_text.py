"""Columnar work on texts inside Spark tasks.

Words are maximal runs of characters other than the six ASCII white-space
characters. A block of texts is split once, its distinct words are numbered,
and everything per word is computed on the distinct words and then gathered,
so cost per repeated word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 1 << 15
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def blocks(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``max_bytes`` of text.

    A text larger than that has a block of its own, so memory follows the
    longest text and not the number of rows that Spark puts in a batch. No
    block has more than ``BLOCK_ROWS`` rows. In a column of lists, elements
    count in place of bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        measure = pc.list_value_length if pa.types.is_list(batch.column(text).type) else pc.binary_length
        sizes = pc.fill_null(measure(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = sorted({0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), *range(0, batch.num_rows, BLOCK_ROWS), batch.num_rows})
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


@dataclass
class Words:
    """Words of a block of texts: text ``i`` has ``ids[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray
    vocabulary: pa.StringArray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of a number known for every distinct word."""
        return self.sum_words(np.asarray(values, dtype=np.int64)[self.ids])

    def sum_words(self, values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def split_words(texts: pa.Array) -> Words:
    """Split every text of a block at ASCII white space; NULL has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat = lists.flatten()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    # Only the text's ends yield empty pieces.
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    ends = np.cumsum(lengths)
    kept = np.concatenate([[0], np.cumsum(real)])
    starts = np.concatenate([[0], kept[ends]]).astype(np.int64)
    encoded = flat.filter(pa.array(real)).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), starts, encoded.dictionary)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xA3B195354A39B70D)
    return x ^ (x >> np.uint64(29))


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every task and run."""
    n = len(strings)
    if not n:
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + n + 1].astype(np.int64)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    lengths = np.diff(offsets)
    place = (np.arange(len(data)) - np.repeat(offsets[:-1], lengths)).astype(np.uint64)
    mixed = scramble(_BYTE_KEYS[data] + place * _STEP)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    return scramble(sums[offsets[1:]] - sums[offsets[:-1]] + lengths.astype(np.uint64))


def combine_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` consecutive 64-bit keys, order included."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = scramble(out + keys[k : k + n] + _STEP)
    return out
