"""The prefix tree of many conversations: who shares which opening, and what a cache of it saves.

Conversations are sorted by the hashes of their turns, so those that share an
opening lie next to each other. Neighbours' common prefix lengths then hold
the whole tree: a sparse table of range minima lets every candidate prefix
find by binary search how far to the left and right conversations share it.
No stack and no tree is built.

Sorted rows are read in blocks. What a block finds of a prefix that also
occurs outside it is a partial result; partial results are few (prefixes of
the first and last row of a block) and are added up at the end. A prefix that
a third of all conversations share is thus counted in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.arrow_text import gather_ranges
from tradelake.llm.mixing import count_words
from tradelake.llm.stored import stored

WIDTH = 16  # bytes of a turn's hash
NO_ENDS = sha256(b"").hexdigest()
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTS = (
    "depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
    "parent_conv_id bigint, key binary, parent_key binary, ends_sha256 string, first_end bigint, ends binary"
)


class RangeMinimum:
    """Minima of all runs of 1, 2, 4, ... neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (reach := 1 << len(self.levels)) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[: len(values) - reach + 1], last[reach // 2 : len(values) - reach // 2 + 1]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of every range, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.levels[k][first[of]], self.levels[k][last[of] - (1 << int(k)) + 1])
        return out


def find_left(shared: RangeMinimum, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The first row that shares ``depths`` turns with each of ``rows``; ``shared`` has each row's prefix in common with the next."""
    left = rows.copy()
    for k in range(len(shared.levels) - 1, -1, -1):
        to = left - (1 << k)
        ok = to >= 0
        ok[ok] = shared.levels[k][to[ok]] >= depths[ok]
        left[ok] = to[ok]
    return left


def find_right(shared: RangeMinimum, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The last row that shares ``depths`` turns with each of ``rows``."""
    right = rows.copy()
    for k in range(len(shared.levels) - 1, -1, -1):
        ok = right < len(shared.levels[k])
        ok[ok] = shared.levels[k][right[ok]] >= depths[ok]
        right[ok] += 1 << k
    return right


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common."""
    x, y = (np.frombuffer(p, f"V{WIDTH}") for p in (a, b))
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def neighbours_share(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The number of turns that each row has in common with the next one of its block."""
    shared = np.zeros(max(len(sizes) - 1, 0), np.int64)
    rows, depth, most = np.arange(len(shared)), 0, np.minimum(sizes[:-1], sizes[1:])
    while len(rows := rows[most[rows] > depth]):
        rows = rows[turns[starts[rows] + depth] == turns[starts[rows + 1] + depth]]
        depth += 1
        shared[rows] = depth
    return shared


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each prefix of up to ``depth`` turns, the empty one first."""
    running, keys = blake2b(digest_size=16), []
    for d in range(depth + 1):
        keys.append(running.copy().digest())
        running.update(path[d * WIDTH : (d + 1) * WIDTH])
    return keys


def block_nodes(block: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """All prefixes that occur in a block of sorted rows.

    ``before`` and ``after`` are the turns that its first and last row share
    with the rows outside; -1 where there are none. Sums over a prefix count
    each longer prefix at its last row only, so that those of several blocks
    can be added.
    """
    n = block.num_rows
    paths, ids = block.column("path"), block.column("conv_id").to_numpy()
    sizes = pc.binary_length(paths).to_numpy().astype(np.int64) // WIDTH
    starts = np.cumsum(sizes) - sizes
    turns = np.frombuffer(b"".join(paths.to_pylist()), f"V{WIDTH}")
    words = np.concatenate([[0], np.cumsum(block.column("words").flatten().to_numpy(), dtype=np.int64)])
    inner = neighbours_share(turns, starts, sizes)
    follows = np.append(inner, after)
    shared = RangeMinimum(inner)

    shortest = np.append(inner, -1) + 1  # of the prefixes whose last row of the block this is
    counts = sizes - shortest + 1
    first_node = np.cumsum(counts) - counts
    rows = np.repeat(np.arange(n), counts)
    depth = gather_ranges(shortest, counts)
    left, right = find_left(shared, rows, depth), find_right(shared, rows, depth)

    total = words[starts + sizes] - words[starts]
    own = total - (words[starts + np.maximum(follows, 0)] - words[starts])  # words of turns that the next row lacks
    totals, owns, leaves = (np.concatenate([[0], np.cumsum(v)]) for v in (total, own, follows < sizes))
    above = words[starts[rows] + np.maximum(depth - 1, 0)] - words[starts[rows]]
    not_last = words[starts[rows] + np.maximum(np.maximum(depth - 1, follows[rows]), 0)] - words[starts[rows]]
    said = totals[right + 1] - totals[left] - (right - left + 1) * above
    distinct = owns[right] - owns[left] + total[right] - not_last

    upper = find_right(shared, rows, np.maximum(depth - 1, 0))
    parent = first_node[upper] + np.maximum(depth - 1, 0) - shortest[upper]
    ended = (depth > 0) & ~((right == n - 1) & (depth <= after))
    children = np.bincount(parent[ended], minlength=len(rows))
    smallest = RangeMinimum(ids).between(left, right)

    opens_left, opens_right = (left == 0) & (depth <= before), (right == n - 1) & (depth <= after)
    keys = np.full(len(rows), None, object)
    for at, is_open, row in ((0, opens_left, 0), (n - 1, opens_right, n - 1)):
        if is_open.any():
            known = prefix_keys(paths[row].as_py(), int(depth[is_open].max()))
            keys[is_open] = [known[d] for d in depth[is_open]]
    partial = opens_left | opens_right

    # Rows that end at a prefix come first among those that share it, and are sorted by key.
    same = np.append((inner == sizes[:-1]) & (inner == sizes[1:]), False)
    run_ends = np.flatnonzero(~same)
    last_same = run_ends[np.searchsorted(run_ends, np.arange(n))]
    ends, digests, first_end = np.full(len(rows), None, object), np.full(len(rows), NO_ENDS, object), np.zeros(len(rows), np.int64)
    decimal = [str(i).encode() for i in ids.tolist()]
    for i in np.flatnonzero(sizes[left] == depth).tolist():
        joined = b",".join(decimal[left[i] : last_same[left[i]] + 1])
        if partial[i]:
            ends[i], first_end[i] = joined, ids[left[i]]
        else:
            digests[i] = sha256(joined).hexdigest()
    top = depth == 0
    return pa.RecordBatch.from_pydict(
        {
            "depth": depth,
            "conv_id": smallest,
            "n_convs": right - left + 1,
            "n_children": children,
            "n_leaves": leaves[right + 1] - leaves[left],
            "saved_tokens": said - distinct,
            "parent_conv_id": pa.array(smallest[parent], mask=top | partial[parent]),
            "key": pa.array(keys, pa.binary()),
            "parent_key": pa.array(np.where(top, None, keys[parent]), pa.binary()),
            "ends_sha256": pa.array(np.where(partial, None, digests), pa.string()),
            "first_end": first_end,
            "ends": pa.array(ends, pa.binary()),
        }
    )


def sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row (conv_id, path, words, part) per conversation, sorted over all parts; stored."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    step = F.struct(F.col("turn"), content.alias("content"), count_words(text).alias("words"))
    steps = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    grouped = steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = grouped.select("conv_id", F.unhex(F.array_join("steps.content", "")).alias("path"), F.col("steps.words").alias("words"))
    # The key splits conversations that are all alike.
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return stored(in_order.withColumn("part", F.spark_partition_id()), "trie-paths")


def shared_at_edges(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part, how many turns its first and last row share with the parts around it: two numbers a part."""
    row = F.struct("path", "conv_id")
    edges = paths.groupBy("part").agg(F.min(row)["path"].alias("first"), F.max(row)["path"].alias("last"))
    following = edges.withColumn("next", F.lead("first").over(Window.orderBy("part"))).select("part", "last", "next")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            shared = [-1 if c is None else common_turns(a, c) for a, c in zip(b.column("last").to_pylist(), b.column("next").to_pylist())]
            yield pa.RecordBatch.from_pydict({"part": b.column("part"), "shared": pa.array(shared, pa.int32())})

    after = sorted(following.mapInArrow(run, "part int, shared int").collect())
    return {part: (before, shared) for (part, shared), before in zip(after, [-1, *(s for _, s in after)])}


def all_nodes(paths: DataFrame, edges: dict[int, tuple[int, int]]) -> DataFrame:
    """The prefixes of every block of sorted rows; blocks are what Spark hands over at once."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part = b.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            yield from (b.slice(x, y - x) for x, y in zip(cuts, cuts[1:]) if y > x)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, before = None, -1
        for following in pieces(batches):
            part = following.column("part")[0].as_py()
            if block is None:
                before = edges[part][0]
            elif part != block.column("part")[0].as_py():
                yield block_nodes(block, before, edges[block.column("part")[0].as_py()][1])
                before = edges[part][0]
            else:
                shared = common_turns(block.column("path")[-1].as_py(), following.column("path")[0].as_py())
                yield block_nodes(block, before, shared)
                before = shared
            block = following
        if block is not None:
            yield block_nodes(block, before, edges[block.column("part")[0].as_py()][1])

    return paths.repartition("part").sortWithinPartitions("part", "path", "conv_id").mapInArrow(run, PARTS)


def hash_ends(partial: DataFrame) -> DataFrame:
    """(key, ends_sha256) over the keys of conversations that end at a prefix, from the parts of their list.

    A hash reads its input in order, so one task reads the whole list of a
    prefix, a few kilobytes of it at a time.
    """
    parts = partial.where("ends IS NOT NULL").select("key", "first_end", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        done = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [running.hexdigest()]})
        for b in batches:
            for next_key, ends in zip(b.column("key").to_pylist(), b.column("ends")):
                if next_key != key:
                    if running:
                        yield done()
                    key, running = next_key, sha256(ends.as_py())
                else:
                    running.update(b"," + ends.as_py())
        if running:
            yield done()

    return parts.repartition("key").sortWithinPartitions("key", "first_end").mapInArrow(run, "key binary, ends_sha256 string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is a sequence of the first ``depth`` turns, compared by role and
    text; the root has none. ``conv_id`` is the smallest of the ``n_convs``
    conversations that start with it, and together with ``depth`` names the
    node; ``parent_conv_id`` names the node one turn shorter. ``n_children``
    counts nodes one turn longer, ``n_leaves`` the childless nodes below it
    (itself, if it has no child). ``saved_tokens`` are the words that need not
    be read again when every shared turn at or below the node is read once.
    ``ends_sha256`` hashes the comma-joined keys of conversations that end here.

    Turns are ordered by ``turn``, NULL first, equal ones by a hash of their
    content; repeated rows are turns of their own. NULL roles and texts count
    as empty, rows without ``conv_id`` are left out. ``conversations`` may name
    further ones, which have no turns. Without conversations there is no node.
    """
    paths = sorted_paths(turns, conversations)
    nodes = stored(all_nodes(paths, shared_at_edges(paths)), "trie-nodes")
    partial = nodes.where("key IS NOT NULL")
    sums = partial.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS)
    )
    ended = sums.join(hash_ends(partial), "key", "left").fillna(NO_ENDS, ["ends_sha256"])
    joined = stored(ended, "trie-shared-nodes")
    columns = ["conv_id", "depth", *COUNTS, "ends_sha256"]
    below = nodes.where("key IS NULL AND parent_key IS NOT NULL").select(*columns, "parent_key").unionByName(joined.select(*columns, "parent_key"))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    found = below.join(parents, "parent_key", "left").drop("parent_key")
    whole = nodes.where("key IS NULL AND parent_key IS NULL").select(*columns, "parent_conv_id").unionByName(found)
    return whole.select("conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256")
