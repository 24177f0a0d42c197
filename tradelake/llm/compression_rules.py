"""Quality rules on whole texts: repetition counts and compression bands.

Ordinary prose compresses to a narrow band of ratios that depends on its
length. Text below the band repeats itself; text above it is noise such as
encoded binary data. The ratio is taken over the whole text and over chunks
of a fixed size and what is left at the end, so that a long text cannot hide a
bad half behind a good one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelake.llm import arrow_text

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Band:
    """Ratios allowed for data of fewer than ``below`` bytes (compressed by original size)."""

    below: float
    low: float
    high: float


# Frame headers weigh on short data, and longer data shares more with its own past.
# The upper limits lie below the ratios of base64, which fall with its length towards 0.754.
BANDS = (
    Band(128, 0.0, float("inf")),
    Band(256, 0.36, 0.93),
    Band(512, 0.36, 0.84),
    Band(2048, 0.30, 0.75),
    Band(16384, 0.24, 0.72),
    Band(float("inf"), 0.18, 0.72),
)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    A text fails the base rules with fewer than ``min_words`` words, or when
    more than ``max_repeat_percent`` per cent of its words lie in five-word
    windows that occur twice or more in it. It fails the bands when its own
    ratio, or that of chunks with more than ``max_bad_chunks`` of its bytes,
    lies outside the band for that size. The last chunk may be a short one.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[Band, ...] = BANDS
    chunk_bytes: int = 2048
    max_bad_chunks: float = 0.3
    level: int = 3


MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    + [T.StructField(n, T.DoubleType()) for n in ("ratio", "bad_chunks")]
)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    worded = np.diff(arrow_text.split_words(lines.dictionary).starts) > 0
    ids = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    use = worded[ids]
    text, ids = text[use], ids[use]
    distinct = np.unique(text * len(lines.dictionary) + ids) // max(1, len(lines.dictionary))
    return np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def words_in_repeats(words: arrow_text.Words, width: int = WINDOW) -> np.ndarray:
    """Per text, the words covered by windows that occur twice or more in that text."""
    n = len(words.ids) - width + 1
    if n <= 0:
        return np.zeros(len(words.starts) - 1, np.int64)
    text = words.text_of_word()
    at = np.flatnonzero(text[:n] == text[width - 1 :])
    seed = arrow_text.scramble(text.astype(np.uint64))
    keys = arrow_text.combine_windows(words.ids.astype(np.uint64), width)[at] ^ seed[at]
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    near = np.flatnonzero(keys[1:] == keys[:-1])
    a, b = at[near], at[near + 1]
    same = text[a] == text[b]
    for k in range(width):
        same &= words.ids[a + k] == words.ids[b + k]
    covered = np.zeros(len(words.ids), bool)
    for k in range(width):
        covered[a[same] + k] = True
        covered[b[same] + k] = True
    return words.sum_words(covered)


def in_band(size: int, ratio: float, bands: tuple[Band, ...]) -> bool:
    band = next(b for b in bands if size < b.below)
    return band.low <= ratio <= band.high


def compression(text: str | None, rules: Rules, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """The whole text's ratio, the share of its bytes in chunks outside their band, and the verdict."""
    data = (text or "").encode()
    if not data:
        return 0.0, 0.0, False
    ratio = len(packer.compress(data)) / len(data)
    good = in_band(len(data), ratio, rules.bands)
    if len(data) <= rules.chunk_bytes:
        return ratio, float(not good), good
    chunks = [data[i : i + rules.chunk_bytes] for i in range(0, len(data), rules.chunk_bytes)]
    bad = sum(len(c) for c in chunks if not in_band(len(c), len(packer.compress(c)) / len(c), rules.bands))
    share = bad / len(data)
    return ratio, share, good and share <= rules.max_bad_chunks


def measure(texts: pa.Array, rules: Rules, packer: zstandard.ZstdCompressor) -> list[pa.Array]:
    """The columns of ``MEASURES`` for a block of texts."""
    words = arrow_text.split_words(texts)
    n = words.counts
    repeats = words_in_repeats(words)
    base_failed = (n < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n)
    packed = [compression(t, rules, packer) for t in texts.to_pylist()]
    columns = [
        n,
        words.sum_by_text(pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)),
        words.sum_by_text(pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy(zero_copy_only=False)),
        repeated_lines(texts),
        repeats,
    ]
    return [
        *(pa.array(np.asarray(c, np.int64)) for c in columns),
        pa.array(base_failed),
        pa.array(~base_failed & np.array([p[2] for p in packed], bool)),
        pa.array([p[0] for p in packed], pa.float64()),
        pa.array([p[1] for p in packed], pa.float64()),
    ]


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Measure every text and say whether it is kept; one row per input row.

    A NULL or empty text has no words, so it fails the base rules. Repeated
    rows are each measured. Columns other than ``key`` and ``text`` are not
    read, so their names can't clash.
    """
    schema = T.StructType([docs.schema[key], *MEASURES.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=rules.level)
        for b in arrow_text.blocks(batches, text):
            yield pa.RecordBatch.from_arrays([b.column(key), *measure(b.column(text), rules, packer)], schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def keep_good(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows, with all their columns, whose text passes the rules; the texts are not shuffled."""
    kept = MEASURES.names.index("kept")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=rules.level)
        for b in arrow_text.blocks(batches, text):
            yield b.filter(measure(b.column(text), rules, packer)[kept])

    return docs.mapInArrow(run, docs.schema)
