"""Exact Jaccard self-join of documents on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8. The join is exact and goes in steps, each of which
only drops what cannot be linked:

1. Documents with equal sets form a class; one member stands for it.
2. A document most of whose shingles occur in no other document can't have a
   partner. Shingles are counted in packed arrays, hashed over the tasks.
3. For the few that remain, a grouped prefix join: with the rarest shingles
   first, linked documents share one among their first fifth. Documents
   with the same prefix and size form a group, groups meet in their prefix
   shingles, and only pairs of groups whose sizes allow a link are expanded
   and verified.

Large groups of near copies would meet in all pairs. So everybody in a
shingle's bucket is first compared with one central document, and afterwards
only pairs that are not yet in one component are looked at. A copy with many
changes of its own has them first in its order, and so meets nobody.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm import arrow_text
from tradelake.llm.components import connected_components
from tradelake.llm.stored import stored

WIDTH = 5
SHARDS = 1 << 12
HELD_BYTES = 4 << 20
HASHED_BYTES = 1 << 20
SEVERAL = 0xFFFF  # stands for the owner of a shingle that several documents of a block have
# Similarity of at least 4/5, in whole numbers.
ENOUGH = "5 * common >= 4 * (size_a + size_b - common)"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; shorter texts have one of all their words."""
    parts = arrow_text.blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text", HASHED_BYTES)
    return [s for part in parts for s in hash_shingles(part.column("text"))]


def hash_shingles(texts: pa.Array) -> list[np.ndarray]:
    words = arrow_text.split_words(texts)
    keys = arrow_text.hash_strings(pc.ascii_lower(words.vocabulary))[words.ids]
    windows = arrow_text.combine_windows(keys, WIDTH)
    out = []
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if b - a >= WIDTH:
            out.append(np.unique(windows[a : b - WIDTH + 1]))
        else:
            out.append(arrow_text.combine_windows(keys[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows sorted by shard in runs of whole shards, a run being closed once it holds ``HELD_BYTES`` of elements."""
    held, size, last = [], 0, None
    for b in batches:
        shard = b.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        for i, j in zip(cuts, cuts[1:]):
            if i == j:
                continue
            if size >= HELD_BYTES and shard[i] != last:
                yield held
                held, size = [], 0
            part = b.slice(i, j - i)
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("elements"))).as_py() or 0
            last = shard[i]
    if held:
        yield held


def packed_sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def count_shared(docs: DataFrame, key: str, column: str, sets: Callable[[pa.Array], list[np.ndarray]]) -> DataFrame:
    """Per row (key, size, low, high, shared): its set's size, two hashes of the set, and how many elements other rows have too."""
    kind = docs.schema[key].dataType
    lists = T.StructField("keys", T.ArrayType(kind))
    names = ["block", "shard", "keys", "elements", "owners"]
    binary = [T.StructField(n, T.BinaryType()) for n in names[3:]]
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("shard", T.IntegerType()), lists, *binary])

    def rows(block: int, shard: np.ndarray, keys: pa.Array | None, elements: list[bytes], owners: list[bytes]) -> pa.RecordBatch:
        n = len(shard)
        held = pa.nulls(n, pa.list_(pa.null())) if keys is None else pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)
        columns = [pa.array(np.full(n, block)), pa.array(shard.astype(np.int32)), held, pa.array(elements, pa.binary()), pa.array(owners, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct element of a block goes once to its shard; the block's own facts go along under a negative shard."""
        block = TaskContext.get().partitionId() << 32
        for b in arrow_text.blocks(batches, column):
            found = sets(b.column(column))
            size = np.array([len(s) for s in found], np.int64)
            every = np.concatenate(found)
            owner = np.repeat(np.arange(len(found)), size)
            order = np.argsort(every, kind="stable")
            every, owner = every[order], owner[order]
            again = np.append(every[1:] == every[:-1], False)
            several = again | np.append(False, again[:-1])[: len(again)]
            local = np.bincount(owner[several], minlength=len(found))
            mixed = arrow_text.scramble(every)
            low, high = np.zeros(len(found), np.uint64), np.zeros(len(found), np.uint64)
            np.add.at(low, owner, mixed)
            np.add.at(high, owner, arrow_text.scramble(mixed))
            facts = np.stack([size, local, low.view(np.int64), high.view(np.int64)]).tobytes()
            keys = b.column(key)
            yield rows(block, np.array([-1 - block % SHARDS]), keys, [facts], [b""])
            first = ~np.append(False, again[:-1])[: len(again)]
            owner = np.where(several, SEVERAL, owner)[first].astype(np.uint16)
            every = every[first]
            # Elements are in order, so the leading bits cut them into shards.
            edges = np.searchsorted(every >> np.uint64(52), np.arange(SHARDS + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(edges))
            cut = list(zip(edges[full].tolist(), edges[full + 1].tolist()))
            if cut:
                batch = rows(block, full, None, [every[i:j].tobytes() for i, j in cut], [owner[i:j].tobytes() for i, j in cut])
                yield batch.set_column(2, "keys", pa.nulls(len(cut), pa.list_(keys.type)))
            block += 1

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find elements that came from several blocks; tell each block how many its documents have."""
        for run in whole_shards(batches):
            yield from (b for b in run if b.column("shard")[0].as_py() < 0)
            yield from meet_in_shards([b for b in run if b.column("shard")[0].as_py() >= 0])

    def meet_in_shards(run: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not run:
            return
        kind = run[0].column("keys").type
        blocks = [x for b in run for x in b.column("block").to_pylist()]
        elements = [np.frombuffer(x, np.uint64) for b in run for x in b.column("elements").to_pylist()]
        owners = [np.frombuffer(x, np.uint16) for b in run for x in b.column("owners").to_pylist()]
        every, owner = np.concatenate(elements), np.concatenate(owners)
        ids, block = np.unique(np.repeat(blocks, [len(x) for x in elements]), return_inverse=True)
        order = np.argsort(every, kind="stable")
        again = every[order[1:]] == every[order[:-1]]
        shared = np.zeros(len(every), bool)
        shared[order[1:][again]] = True
        shared[order[:-1][again]] = True
        shared &= owner != SEVERAL
        place, n = np.unique(block[shared] << 16 | owner[shared], return_counts=True)
        edges = np.searchsorted(place >> 16, np.arange(len(ids) + 1))
        parts = [(int(ids[i]), place[a:b] & 0xFFFF, n[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        columns = [pa.array([p[0] for p in parts], pa.int64()), pa.array([0] * len(parts), pa.int32()), pa.nulls(len(parts), kind)]
        columns += [pa.array([p[k].astype(np.int64).tobytes() for p in parts], pa.binary()) for k in (2, 1)]
        yield pa.RecordBatch.from_arrays(columns, names)

    longs = [T.StructField(n, T.LongType()) for n in ("size", "low", "high", "shared")]

    def gather(table: pa.Table) -> pa.Table:
        facts = table.filter(pc.less(table.column("shard"), 0))
        keys = facts.column("keys").combine_chunks().flatten()
        size, shared, low, high = np.frombuffer(facts.column("elements")[0].as_py(), np.int64).reshape(4, -1).copy()
        rest = table.filter(pc.equal(table.column("shard"), 0))
        for n, owners in zip(rest.column("elements").to_pylist(), rest.column("owners").to_pylist()):
            shared[np.frombuffer(owners, np.int64)] += np.frombuffer(n, np.int64)
        return pa.Table.from_arrays([keys, *map(pa.array, (size, low, high, shared))], [key, "size", "low", "high", "shared"])

    sent = docs.select(key, column).mapInArrow(scatter, schema).repartition("shard").sortWithinPartitions("shard")
    return sent.mapInArrow(meet, schema).groupBy("block").applyInArrow(gather, T.StructType([T.StructField(key, kind), *longs]))


def read_sets(docs: DataFrame, text: str) -> DataFrame:
    """Replace the text by its set, as ``elements``."""
    names = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in arrow_text.blocks(batches, text):
            sets = pa.array([s.tobytes() for s in shingle_sets(b.column(text))], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(b.column, names), sets], [*names, "elements"])

    return docs.select(*names, text).mapInArrow(run, T.StructType([*(docs.schema[c] for c in names), T.StructField("elements", T.BinaryType())]))


def read_prefixes(sets: DataFrame) -> DataFrame:
    """(doc, size, shared, prefix): how many elements other sets have too, and the rarest elements first, as many as can all be missing in a partner, and one more.

    Frequencies are counted like shared elements, in packed arrays, so a block
    of documents sends a frequent element once.
    """
    names = ["block", "shard", "elements", "counts"]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, (T.LongType(), T.IntegerType(), T.BinaryType(), T.BinaryType()))])

    def rows(block: int, shard: np.ndarray, elements: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        columns = [np.full(len(shard), block), shard.astype(np.int32)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(elements, pa.binary()), pa.array(counts, pa.binary())], names)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct element of a block goes to its shard; the sets go along under a negative shard."""
        block = TaskContext.get().partitionId() << 32
        for b in arrow_text.blocks(batches, "elements"):
            docs = b.column("doc").to_numpy().astype(np.int64)
            yield rows(block, np.full(b.num_rows, -1 - block % SHARDS), b.column("elements").to_pylist(), [d.tobytes() for d in docs])
            every, n = np.unique(np.concatenate(packed_sets(b.column("elements"))), return_counts=True)
            edges = np.searchsorted(every >> np.uint64(52), np.arange(SHARDS + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(edges))
            cut = list(zip(edges[full].tolist(), edges[full + 1].tolist()))
            yield rows(block, full, [every[i:j].tobytes() for i, j in cut], [n[i:j].astype(np.uint32).tobytes() for i, j in cut])
            block += 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace a block's counts by those of all blocks; the block still knows its elements."""
        for run in whole_shards(batches):
            yield from (b for b in run if b.column("shard")[0].as_py() < 0)
            yield from add_up_shards([b for b in run if b.column("shard")[0].as_py() >= 0])

    def add_up_shards(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        parts = [x for b in held for x in packed_sets(b.column("elements"))]
        _, which = np.unique(np.concatenate(parts), return_inverse=True)
        n = np.concatenate([np.frombuffer(x, np.uint32) for b in held for x in b.column("counts").to_pylist()])
        total = np.minimum(np.bincount(which, n), 2**32 - 1).astype(np.uint32)[which]
        ends = np.cumsum([len(x) for x in parts])
        counts = iter([x.tobytes() for x in np.split(total, ends[:-1])])
        for b in held:
            sums = pa.array([next(counts) for _ in range(b.num_rows)], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column("block"), b.column("shard"), pa.nulls(b.num_rows, pa.binary()), sums], names)

    kind = sets.schema["doc"].dataType
    result = T.StructType([*(T.StructField(n, T.LongType()) for n in ("doc", "size", "shared")), T.StructField("prefix", T.ArrayType(T.LongType()))])

    def cut(table: pa.Table) -> pa.Table:
        is_set = pc.less(table.column("shard"), 0)
        counted, own = table.filter(pc.invert(is_set)).sort_by("shard"), table.filter(is_set)
        found = packed_sets(own.column("elements"))
        # Shards follow the order of elements, so their counts do too.
        every = np.unique(np.concatenate(found))
        total = np.frombuffer(b"".join(counted.column("counts").to_pylist()), np.uint32)
        prefixes, shared = [], []
        for s in found:
            n = total[np.searchsorted(every, s)]
            shared.append(int((n > 1).sum()))
            prefixes.append(s[np.argsort(n, kind="stable")[: len(s) - (4 * len(s) + 4) // 5 + 1]].view(np.int64))
        offsets = pa.array(np.cumsum([0, *map(len, prefixes)]).astype(np.int32))
        docs = np.frombuffer(b"".join(own.column("counts").to_pylist()), np.int64)
        facts = [pa.array(docs), pa.array([len(s) for s in found], pa.int64()), pa.array(shared, pa.int64())]
        return pa.Table.from_arrays([*facts, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(prefixes)))], result.names)

    sent = sets.select("doc", "elements").mapInArrow(scatter, schema).repartition("shard").sortWithinPartitions("shard")
    return sent.mapInArrow(add_up, schema).groupBy("block").applyInArrow(cut, result).withColumn("doc", F.col("doc").cast(kind))


def can_link(size_a: Column, shared_a: Column, size_b: Column) -> Column:
    """Whether a partner of size b is possible: no more than the shared elements can be common."""
    return (5 * F.least(shared_a, size_b) >= 4 * (size_a + size_b - F.least(shared_a, size_b))) & (5 * size_a >= 4 * size_b)


def early_enough(size: Column, place: Column, size_b: Column) -> Column:
    """Whether enough elements for a link follow if the first common one is at this place (from 1)."""
    return 9 * (size - place + 1) >= 4 * (size + size_b)


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    side = lambda s: sets.select(F.col("doc").alias(s), F.expr("length(elements) div 8").alias(f"size_{s}"), F.col("elements").alias(f"elements_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = packed_sets(batch.column("elements_a")), packed_sets(batch.column("elements_b"))
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)]
            names = ["a", "b", "size_a", "size_b"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(common, pa.int64())], [*names, "common"])

    kind = sets.schema["doc"].dataType.simpleString()
    return both.mapInArrow(run, f"a {kind}, b {kind}, size_a long, size_b long, common long").where(ENOUGH).select("a", "b")


def link_documents(sets: DataFrame) -> DataFrame:
    """Links that connect all components of distinct sets (doc, elements)."""
    members = read_prefixes(sets).where("5 * shared >= 4 * size").withColumn("group", F.xxhash64("size", "prefix"))
    members = stored(members, "prefixes")
    center = F.max_by(F.struct("doc", "size", "shared"), F.struct(F.col("shared") / F.col("size"), -F.col("doc")))
    groups = members.groupBy("group", "size").agg(
        F.first("prefix").alias("prefix"), F.max("shared").alias("shared"), center.alias("center"), F.count("*").alias("members")
    )
    postings = groups.select("group", "size", "shared", "center", "members", F.posexplode("prefix").alias("place", "element"))
    buckets = postings.groupBy("element").agg(
        F.sum(F.lit(1)).alias("n"),
        F.max(F.expr("place = 0 AND members > 1")).alias("inside"),
        F.min("size").alias("least"),
        F.max_by("center", F.struct(F.col("center.shared") / F.col("center.size"), -F.col("center.doc"))).alias("hub"),
    )
    # Members of one group share their whole prefix, so its first element is enough for them to meet.
    met = stored(postings.drop("members", "place").join(buckets.where("n > 1 OR inside").drop("inside"), "element"), "postings")

    # Everybody against the most typical document of all its buckets, and a group's members against their own.
    typical = F.max_by("hub.doc", F.struct(F.col("hub.shared") / F.col("hub.size"), -F.col("hub.doc")))
    hubs = met.groupBy("group").agg(typical.alias("b")).unionByName(groups.select("group", F.col("center.doc").alias("b"))).distinct()
    pairs = members.select("group", F.col("doc").alias("a")).join(hubs, "group").where("a != b").select("a", "b").distinct()
    links = stored(verify(pairs, sets), "hub-links")
    labels = connected_components(links)

    # The rest: pairs in a bucket that may be linked but lie in different components.
    placed = members.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    open_buckets = met.select("element", "group", "least")
    entries = placed.join(open_buckets, "group").select("element", "least", "doc", "size", "shared", "component", F.array_position("prefix", F.col("element")).alias("place"))
    low = F.greatest(F.col("least"), F.ceil(F.col("size") * 0.8))
    useful = can_link(F.col("size"), F.col("shared"), low) & early_enough(F.col("size"), F.col("place"), low)
    entries = stored(entries.where(useful).drop("least"), "open-postings")
    parts = entries.groupBy("element", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("element").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    mixed = largest.where("parts > 1").drop("parts")
    left = entries.join(mixed, "element").where("component != largest")
    other = entries.toDF("element", "b", "size_b", "shared_b", "component_b", "place_b")
    possible = (
        can_link(F.col("size"), F.col("shared"), F.col("size_b"))
        & can_link(F.col("size_b"), F.col("shared_b"), F.col("size"))
        & early_enough(F.col("size"), F.col("place"), F.col("size_b"))
        & early_enough(F.col("size_b"), F.col("place_b"), F.col("size"))
        & (F.col("component") != F.col("component_b"))
        & ((F.col("component_b") == F.col("largest")) | (F.col("doc") < F.col("b")))
    )
    rest = left.join(other, "element").where(possible).select(F.col("doc").alias("a"), "b")
    return links.unionByName(verify(rest.distinct(), sets))


def link_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row: the smallest key reachable by links, its own included.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Texts of fewer than five words have one shingle of all their words;
    NULL, empty and blank texts have none and are linked with nothing. Keys
    are integers; rows with a NULL key are left out.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")
    facts = stored(count_shared(docs, "doc", "text", shingle_sets), "shingle-facts")
    # An equal set is one class; nothing else about its members matters.
    classes = facts.where("size > 0").groupBy("low", "high", "size").agg(F.min("doc").alias("doc"), F.min("shared").alias("shared"))
    classes = stored(classes, "classes")
    chosen = classes.where("5 * shared >= 4 * size").select("doc")
    sets = stored(read_sets(docs.join(chosen, "doc", "left_semi").dropDuplicates(["doc"]), "text"), "sets")
    labels = connected_components(link_documents(sets)).select(F.col("node").alias("class"), "component")
    named = classes.select("low", "high", "size", F.col("doc").alias("class")).join(labels, "class", "left")
    found = facts.join(named, ["low", "high", "size"], "left")
    return found.select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "class", "doc").alias("component_id"))
