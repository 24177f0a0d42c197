"""Token ids in grammar-compressed shards.

Texts are encoded in key order and cut into shards. In each shard Re-Pair
replaces frequent pairs of neighbouring symbols by new symbols, first inside
the distinct words, weighted by how often they occur, then across words. A
shard is one row of a Parquet table:

* ``shard``: its place in the order of all shards; ``n_tokens``: ids it holds
* ``keys``: its documents; ``doc_symbols``: symbols of each (int32)
* ``symbols``: the documents' symbols, one after the other (int32)
* ``first_rule``: the smallest number that isn't a token id. Symbol
  ``first_rule + r`` stands for the two symbols ``rules[r]`` (int32 pairs),
  which come before it, and for ``lengths[r]`` ids (int32)

A document is decoded from its own symbols and the rules alone, and adding
up lengths finds the symbol that holds any position. All integers are
little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm import arrow_text

SHARD_BYTES = 8 << 20
BUCKET_BITS = 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)
MIN_PAIRS = 4  # a rule takes 12 bytes, and each use of it saves 4
WORDS_AT_ONCE = 1 << 14

SHARD = [T.StructField("shard", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("first_rule", T.IntegerType())]
PARTS = [T.StructField(n, T.BinaryType()) for n in ("doc_symbols", "symbols", "rules", "lengths")]


@lru_cache(maxsize=2)
def load(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" ab,\n  Cd\t") != ids("ab,") + ids("Cd"):
        raise ValueError(f"{path}: white space must only separate words, not yield ids")
    return tokenizer


class Grammar:
    """Rules of one shard."""

    def __init__(self, first_rule: int) -> None:
        self.first_rule = self.next = first_rule
        self.rules: list[np.ndarray] = []

    def shorten(self, symbols: np.ndarray, closes: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Replace pairs until none is frequent; a pair never reaches past a symbol marked in ``closes``."""
        # The count of a pair only falls, so a position that held a rare pair is
        # looked at again only after one of its two symbols was replaced.
        open_at = np.flatnonzero(~closes[:-1])
        while True:
            pairs = symbols[open_at].astype(np.int64) << 32 | symbols[open_at + 1]
            weight = None if weights is None else weights[open_at]
            # Rough counts in hashed buckets leave few positions for the exact count.
            bucket = (pairs.astype(np.uint64) * SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            often = np.flatnonzero(np.bincount(bucket, weight, minlength=1 << BUCKET_BITS)[bucket] >= MIN_PAIRS)
            open_at, weight = open_at[often], weight if weight is None else weight[often]
            found, which = np.unique(pairs[often], return_inverse=True)
            counts = np.bincount(which, weight, minlength=len(found))
            if not len(found) or counts.max() < MIN_PAIRS:
                break
            # Frequent pairs of a like count are replaced together; the others wait for the next round.
            chosen = np.flatnonzero(counts >= max(MIN_PAIRS, counts.max() / 8))
            chosen = chosen[np.argsort(-counts[chosen], kind="stable")]
            rank = np.full(len(found), -1)
            rank[chosen] = np.arange(len(chosen))
            here = np.flatnonzero(rank[which] >= 0)
            take, new = self.apart(open_at[here], rank[which[here]])
            self.rules.append(found[chosen])
            symbols[take] = self.next + new
            self.next += len(chosen)
            closes[take] = closes[take + 1]
            keep = np.ones(len(symbols), bool)
            keep[take + 1] = False
            look = np.zeros(len(symbols), bool)
            look[open_at] = True
            look[take] = True
            look[take[take > 0] - 1] = True
            # The symbol before a new one may be the second half of a pair that was just replaced.
            second = take[(take > 1) & ~keep[take - 1]]
            look[second - 2] = True
            symbols, closes, look = symbols[keep], closes[keep], look[keep]
            weights = weights if weights is None else weights[keep]
            open_at = np.flatnonzero(look[:-1] & ~closes[:-1])
        return symbols, closes

    @staticmethod
    def apart(at: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of neighbouring positions keep those that don't overlap: the better rank wins, in runs of one pair every other."""
        far = len(rank) + int(rank.max(initial=0)) + 1
        before = np.where(np.diff(at, prepend=-2) == 1, np.append(far, rank[:-1]), far)
        after = np.where(np.diff(at, append=at[-1:] + 2) == 1, np.append(rank[1:], far), far)
        index = np.arange(len(at))
        run = index - np.maximum.accumulate(np.where(before != rank, index, 0))
        wins = (run % 2 == 0) & (rank <= before) & (rank <= after)
        wins[1:] &= ~(wins[:-1] & (np.diff(at) == 1))
        return at[wins], rank[wins]

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        flat = np.concatenate(self.rules) if self.rules else np.zeros(0, np.int64)
        rules = np.stack([flat >> 32, flat & 0xFFFFFFFF], axis=1).astype("<i4")
        return rules, expansion(rules, self.first_rule)[1][self.first_rule :].astype("<i4")


def expansion(rules: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids that every symbol stands for: all of them one after the other, and each symbol's length and start."""
    ids = np.arange(first_rule, dtype=np.int64)
    lengths, starts = np.ones(first_rule, np.int64), np.arange(first_rule)
    done = 0
    while done < len(rules):
        # The longest run of rules that only use symbols expanded so far.
        ready = rules[done:].max(axis=1) < first_rule + done
        n = len(ready) if ready.all() else int(np.argmin(ready))
        both = rules[done : done + n].reshape(-1)
        more = ids[arrow_text.gather_ranges(starts[both], lengths[both])]
        size = lengths[both].reshape(-1, 2).sum(axis=1)
        starts = np.append(starts, len(ids) + np.cumsum(size) - size)
        lengths = np.append(lengths, size)
        ids = np.append(ids, more)
        done += n
    return ids, lengths, starts


def ids_between(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, begin: int, end: int) -> np.ndarray:
    """Ids number ``begin`` up to ``end`` of a run of symbols; only the symbols that hold them are expanded."""
    size_of = lambda s: np.where(s < first_rule, 1, lengths[np.maximum(s - first_rule, 0)] if len(lengths) else 1).astype(np.int64)
    ends = np.cumsum(size_of(symbols))
    first, last = np.searchsorted(ends, [begin, end - 1], side="right")
    found = symbols[first : last + 1]
    skipped = begin - (int(ends[first - 1]) if first else 0)
    while len(packed := np.flatnonzero(found >= first_rule)):
        pairs = rules[found[packed] - first_rule]
        found = np.insert(found, packed + 1, pairs[:, 1])
        found[packed + np.arange(len(packed))] = pairs[:, 0]
    return found[skipped : skipped + end - begin]


def encode_words(words: pa.StringArray, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and how many each has."""
    flat, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), WORDS_AT_ONCE):
        ids = [e.ids for e in tokenizer.encode_batch_fast(words.slice(i, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)]
        counts.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        flat.append(np.fromiter(chain.from_iterable(ids), np.int32, int(counts[-1].sum())))
    return np.concatenate(flat), np.concatenate(counts)


def encode_block(texts: pa.Array, tokenizer, end_id: int) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Symbols of all texts, each closed by ``end_id``, the number of symbols of each, and their grammar."""
    words = arrow_text.split_words(texts)
    flat, counts = encode_words(words.vocabulary, tokenizer)
    grammar = Grammar(max(tokenizer.get_vocab_size(), end_id + 1))
    owner = np.repeat(np.arange(len(counts)), counts)
    closes = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
    uses = np.bincount(words.ids, minlength=len(counts))
    flat, closes = grammar.shorten(flat, closes, uses[owner]) if len(flat) else (flat, closes)
    # A word without ids (none of its characters are in the vocabulary) keeps a length of 0.
    short = np.zeros(len(counts), np.int64)
    short[counts > 0] = np.diff(np.append(-1, np.flatnonzero(closes)))
    first = np.cumsum(short) - short
    body = flat[arrow_text.gather_ranges(first[words.ids], short[words.ids])]
    sizes = words.sum_words(short[words.ids])
    ends = np.cumsum(sizes)
    symbols = np.insert(body, ends, end_id)
    closes = np.zeros(len(symbols), bool)
    closes[ends + np.arange(len(ends))] = True
    symbols, closes = grammar.shorten(symbols, closes, None)
    return symbols, np.diff(np.append(-1, np.flatnonzero(closes))), grammar


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts (NULL: empty) in ascending key order and write their shards to ``path``.

    Only ``key`` and ``text`` are read. Equal keys stay next to each other, NULL keys come first.
    """
    schema = T.StructType([*SHARD, T.StructField("keys", T.ArrayType(docs.schema[key].dataType)), *PARTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_path)
        shard = TaskContext.get().partitionId() << 32
        for b in arrow_text.blocks(batches, text, SHARD_BYTES):
            symbols, sizes, grammar = encode_block(b.column(text), tokenizer, end_id)
            rules, lengths = grammar.parts()
            n = int((symbols < grammar.first_rule).sum() + lengths[symbols[symbols >= grammar.first_rule] - grammar.first_rule].sum())
            keys = pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), b.column(key))
            parts = [pa.array([np.asarray(x, "<i4").tobytes()], pa.binary()) for x in (sizes, symbols, rules, lengths)]
            head = [pa.array([shard]), pa.array([n]), pa.array([grammar.first_rule], pa.int32())]
            yield pa.RecordBatch.from_arrays([*head, keys, *parts], schema.names)
            shard += 1

    ordered = docs.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
    ordered.mapInArrow(run, schema).write.parquet(path)


def read(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Decode every document of written shards: key, start (ids before it), n_tokens and ids (little-endian int32)."""
    kind = files.schema["keys"].dataType.elementType
    fields = [T.StructField("before", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    schema = T.StructType([T.StructField(key, kind), SHARD[0], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1)
                sizes, symbols, rules = (np.frombuffer(row.column(c)[0].as_py(), "<i4") for c in ("doc_symbols", "symbols", "rules"))
                ids, lengths, starts = expansion(rules.reshape(-1, 2), row.column("first_rule")[0].as_py())
                tokens = ids[arrow_text.gather_ranges(starts[symbols], lengths[symbols])].astype("<i4")
                ends = np.cumsum(np.add.reduceat(lengths[symbols], np.cumsum(sizes) - sizes))
                begins = np.append(0, ends[:-1])
                edges = pa.py_buffer((np.append(0, ends) * 4).astype(np.int32))
                data = pa.Array.from_buffers(pa.binary(), len(ends), [None, edges, pa.py_buffer(tokens)])
                shard = pa.array(np.full(len(ends), row.column("shard")[0].as_py()))
                columns = [row.column("keys").flatten(), shard, pa.array(begins), pa.array(ends - begins), data]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    documents = files.select("shard", "first_rule", "keys", "doc_symbols", "symbols", "rules").mapInArrow(run, schema)
    return documents.join(_offsets(files), "shard").select(key, (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")


def _offsets(files: DataFrame) -> DataFrame:
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("offset"))


def read_span(files: DataFrame, begin: int, end: int) -> DataFrame:
    """The ids at positions ``begin`` up to ``end`` of all written ids: one row (start, ids) for each shard that holds some."""
    wanted = files.join(_offsets(files), "shard").where((F.col("offset") < end) & (F.col("offset") + F.col("n_tokens") > begin))
    fields = wanted.select("offset", "n_tokens", "first_rule", "symbols", "rules", "lengths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in (b.slice(i, 1).to_pylist()[0] for i in range(b.num_rows)):
                symbols, rules, lengths = (np.frombuffer(row[c], "<i4") for c in ("symbols", "rules", "lengths"))
                a, z = max(0, begin - row["offset"]), min(row["n_tokens"], end - row["offset"])
                ids = ids_between(symbols, rules.reshape(-1, 2), lengths, row["first_rule"], a, z)
                yield pa.RecordBatch.from_pydict({"start": [row["offset"] + a], "ids": pa.array([ids], pa.list_(pa.int32()))})

    return fields.mapInArrow(run, "start bigint, ids array<int>")


def read_document(files: DataFrame, key: object) -> DataFrame:
    """The ids of one document, decoded from its own symbols: one row (ids) for each row that had this key."""
    fields = files.where(F.array_contains("keys", key)).select("first_rule", "keys", "doc_symbols", "symbols", "rules", "lengths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in (b.slice(i, 1).to_pylist()[0] for i in range(b.num_rows)):
                sizes, symbols, rules, lengths = (np.frombuffer(row[c], "<i4") for c in ("doc_symbols", "symbols", "rules", "lengths"))
                ends = np.cumsum(sizes)
                for i in (i for i, k in enumerate(row["keys"]) if k == key):
                    own = symbols[ends[i] - sizes[i] : ends[i]]
                    n = int(np.where(own < row["first_rule"], 1, lengths[np.maximum(own - row["first_rule"], 0)] if len(lengths) else 1).sum())
                    ids = ids_between(own, rules.reshape(-1, 2), lengths, row["first_rule"], 0, n)
                    yield pa.RecordBatch.from_pydict({"ids": pa.array([ids], pa.list_(pa.int32()))})

    return fields.mapInArrow(run, "ids array<int>")
