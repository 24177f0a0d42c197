"""Approximate nearest neighbours by cosine.

Unit vectors are projected onto a few Gaussian (2-stable) directions: the
squared distance between two projections, divided by that of the vectors,
follows a chi-square distribution. Each block of vectors keeps its projected
points in a kd-tree. A search visits its leaves in order of their distance
to the query and verifies their vectors exactly. It stops when a vector nearer
than the worst one found would, with the wanted probability, have been met
already.

The vectors are dealt over the cluster by a kd-tree of the same projections,
fitted on a bounded sample, so that a part holds vectors that lie near each
other. A query first searches the part that it falls into. What it finds there
closes, by the same test, most of the other parts; only those left open are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.stored import stored

DIRECTIONS = 8  # even, so that the chi-square distribution has a closed form
LEAF = 64
BLOCK_ROWS = 4096
QUERY_ROWS = 512
SAMPLE_ROWS = 65536  # rows that the tree of parts is fitted on; every row is indexed
SAMPLE_LEAF = 16  # fewest sampled rows to a part
PACKED = "part int, dim int, ids binary, vectors binary"
ASKED = PACKED + ", worst binary"


def chi_square(x: np.ndarray, degrees: int = DIRECTIONS) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.minimum(x, 2000.0) / 2
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, degrees // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def project(units: np.ndarray) -> np.ndarray:
    return units @ np.random.default_rng(7).standard_normal((units.shape[1], DIRECTIONS))


def usable(batch: pa.RecordBatch, key: str, vector: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the rows that take part, by number of components."""
    rows = batch.filter(pc.and_(pc.is_valid(batch.column(key)), pc.is_valid(batch.column(vector))))
    lists = rows.column(vector)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    ids = rows.column(key).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(lists.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for dim in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == dim)
        vectors = values[starts[rows][:, None] + np.arange(dim)]
        with np.errstate(over="ignore"):
            norm = (vectors * vectors).sum(axis=1)
        good = np.isfinite(norm) & (norm > 0)
        yield ids[rows[good]], vectors[good]


def split(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree: halves along the widest direction until few points are left."""
    if len(rows) <= LEAF:
        return [rows]
    here = points[rows]
    axis = int(np.argmax(here.max(axis=0) - here.min(axis=0)))
    middle = (len(rows) // LEAF + 1) // 2 * LEAF
    order = np.argpartition(here[:, axis], middle - 1) if middle < len(rows) else np.arange(len(rows))
    return split(points, rows[order[:middle]]) + (split(points, rows[order[middle:]]) if middle < len(rows) else [])


class Parts:
    """A kd-tree of ``2 ** depth`` parts, each cut at a median of the sampled points."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axes, self.cuts = np.zeros(2**depth, np.int64), np.zeros(2**depth)
        for level in range(depth):
            node = self.find(points, level)
            for here in range(2**level):
                mine = points[node == here]
                if len(mine):
                    axis = int(np.argmax(mine.max(axis=0) - mine.min(axis=0)))
                    self.axes[2**level + here], self.cuts[2**level + here] = axis, np.median(mine[:, axis])

    def find(self, points: np.ndarray, depth: int | None = None) -> np.ndarray:
        """The part that each point falls into."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth if depth is None else depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - 2 ** (self.depth if depth is None else depth)


def unit_points(vectors: np.ndarray) -> np.ndarray:
    return project(vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None])


def sample_rows(table: DataFrame, key: str, vector: str, rows: int) -> DataFrame:
    """About ``SAMPLE_ROWS`` of the ``rows`` rows of a table, each chosen by its own hash, so that no task hands on more than its share."""
    some = F.pmod(F.xxhash64(key, vector), F.lit(1 << 40)) < int(SAMPLE_ROWS / max(rows, SAMPLE_ROWS) * (1 << 40))
    return table.select(key, vector).where(some)


def fit_parts(table: DataFrame, key: str, vector: str) -> Parts:
    """Parts of about ``BLOCK_ROWS`` vectors, as far as the sample can tell them apart. Only projected points leave the tasks."""
    schema = "id long, point binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in usable(batch, key, vector):
                yield record_batch([[i, p.tobytes()] for i, p in zip(ids, unit_points(vectors))], schema)

    total = table.count()
    # Repeated rows share a hash; they count once.
    sample = sample_rows(table, key, vector, total).mapInArrow(run, schema).distinct().collect()
    points = np.frombuffer(b"".join(bytes(r.point) for r in sample)).reshape(-1, DIRECTIONS)
    wanted = min(total / BLOCK_ROWS, len(points) / SAMPLE_LEAF)
    return Parts(points, max(0, int(np.ceil(np.log2(max(wanted, 1))))))


def first_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows to keep: of equal vectors those with the ``copies`` smallest ids, as no search can return more."""
    order = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(vectors[order])
    _, same = np.unique(rows.view([("", rows.dtype)] * rows.shape[1]).ravel(), return_inverse=True)
    by_vector = np.argsort(same, kind="stable")
    group = same[by_vector]
    rank = np.arange(len(ids)) - np.searchsorted(group, group)
    return order[by_vector[rank < copies]]


def packed_rows(part: int, ids: np.ndarray, vectors: np.ndarray) -> list:
    return [part, vectors.shape[1], ids.tobytes(), vectors.tobytes()]


def record_batch(rows: list[list], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], list(names))


def deal_rows(table: DataFrame, key: str, vector: str, parts: Parts, copies: int | None) -> DataFrame:
    """Packs of vectors with the part that they fall into; with ``copies``, spare copies are left out before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in usable(batch, key, vector):
                if copies and len(ids):
                    keep = first_copies(ids, vectors, copies)
                    ids, vectors = ids[keep], vectors[keep]
                part = parts.find(unit_points(vectors))
                groups = [(p, np.flatnonzero(part == p)) for p in np.unique(part)]
                packs = [(p, rows[i : i + QUERY_ROWS]) for p, rows in groups for i in range(0, len(rows), QUERY_ROWS)]
                yield record_batch([packed_rows(int(p), ids[rows], vectors[rows]) for p, rows in packs], PACKED)

    return table.select(key, vector).mapInArrow(run, PACKED)


def index_rows(ids: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[bytes, ...]:
    """One block: ids and vectors leaf by leaf, padded with id -1, and the leaves' bounds."""
    keep = first_copies(ids, vectors, copies)
    ids, vectors = ids[keep], vectors[keep]
    points = unit_points(vectors)
    leaves = split(points, np.arange(len(ids)))
    slots = np.full((len(leaves), LEAF), -1)
    for i, leaf in enumerate(leaves):
        slots[i, : len(leaf)] = leaf
    lows = np.array([points[leaf].min(axis=0) for leaf in leaves])
    highs = np.array([points[leaf].max(axis=0) for leaf in leaves])
    return np.where(slots >= 0, ids[slots], -1).tobytes(), vectors[slots].tobytes(), lows.tobytes(), highs.tobytes()


def unpacked(row: dict, ids: str = "ids", vectors: str = "vectors") -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row[ids], np.int64), np.frombuffer(row[vectors], np.float64).reshape(-1, row["dim"])


def by_part(packs: DataFrame) -> DataFrame:
    return packs.repartition("part").sortWithinPartitions("part", "dim")


def gather(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, int, bool, tuple[np.ndarray, ...]]]:
    """Join sorted packs of one part to runs of at least ``rows`` vectors: (part, dim, whether it is the part's first, arrays)."""
    now, first, waiting = None, True, []
    for batch in batches:
        for row in batch.to_pylist():
            here = row["part"], row["dim"]
            if waiting and (now != here or sum(len(w[0]) for w in waiting) >= rows):
                yield *now, first, tuple(map(np.concatenate, zip(*waiting)))
                first, waiting = False, []
            first = first or now != here
            now = here
            waiting.append((*unpacked(row), *([np.frombuffer(row["worst"])] if "worst" in row else [])))
    if waiting:
        yield *now, first, tuple(map(np.concatenate, zip(*waiting)))


def build_index(table: DataFrame, key: str, vector: str, parts: Parts, copies: int) -> DataFrame:
    """Blocks of the vectors of one part, with the bounds of their leaves and of the whole block."""
    schema = PACKED + ", lows binary, highs binary, low binary, high binary, first int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, dim, first, arrays in gather(batches, 2 * BLOCK_ROWS):
            ids, vectors, lows, highs = index_rows(*arrays, copies)
            low, high = np.frombuffer(lows).reshape(-1, DIRECTIONS).min(axis=0), np.frombuffer(highs).reshape(-1, DIRECTIONS).max(axis=0)
            yield record_batch([[part, dim, ids, vectors, lows, highs, low.tobytes(), high.tobytes(), int(first)]], schema)

    return by_part(deal_rows(table, key, vector, parts, copies)).mapInArrow(run, schema)


def pack_queries(packs: DataFrame) -> DataFrame:
    """Few large packs of queries for each part; ``worst`` is the cosine to beat, -infinity where nothing is known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _, (ids, vectors, *worst) in gather(batches, QUERY_ROWS):
            known = worst[0] if worst else np.full(len(ids), -np.inf)
            yield record_batch([[*packed_rows(part, ids, vectors), known.tobytes()]], ASKED)

    return by_part(packs).mapInArrow(run, ASKED)


def gap_to(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every box."""
    gap = np.maximum(0, np.maximum(lows[None] - points[:, None], points[:, None] - highs[None]))
    return (gap * gap).sum(axis=2)


def part_bounds(index: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts and their bounds by number of components; the sample's size limits the number of parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.to_pylist()
            yield record_batch([[r["part"], r["dim"], axis, *pair] for r in rows for axis, pair in enumerate(zip(np.frombuffer(r["low"]), np.frombuffer(r["high"])))], sides)

    sides = "part int, dim int, axis int, low double, high double"
    boxes = index.select("part", "dim", "low", "high").mapInArrow(run, sides).groupBy("part", "dim", "axis").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    found = boxes.toPandas().sort_values(["dim", "part", "axis"])
    shape = lambda column: column.to_numpy().reshape(-1, DIRECTIONS)
    return {int(dim): (shape(g["part"])[:, 0], shape(g["low"]), shape(g["high"])) for dim, g in found.groupby("dim")}


def open_parts(queries: DataFrame, bounds: dict, sure: float) -> DataFrame:
    """Packs of queries for each other part that may still hold a nearer vector than the worst one found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                ids, vectors = unpacked(row)
                worst = np.frombuffer(row["worst"], np.float64)
                numbers, lows, highs = bounds[row["dim"]]
                gap = gap_to(unit_points(vectors), lows, highs)
                is_open = chi_square(gap / np.maximum(2 - 2 * worst, 1e-12)[:, None]) < sure
                is_open &= numbers[None] != row["part"]
                some = [(n, np.flatnonzero(is_open[:, i])) for i, n in enumerate(numbers) if is_open[:, i].any()]
                yield record_batch([[*packed_rows(int(n), ids[q], vectors[q]), worst[q].tobytes()] for n, q in some], ASKED)

    return queries.mapInArrow(run, ASKED)


def search_block(query_ids, queries, ids, vectors, lows, highs, known, k: int, sure: float) -> tuple[np.ndarray, np.ndarray]:
    """The k best ids (-1: none) and cosines that one block has for each query; ``known`` are cosines to beat."""
    n = len(queries)
    length = np.sqrt((queries * queries).sum(axis=1))
    bound = gap_to(unit_points(queries), lows, highs)
    order = np.argsort(bound, axis=1)
    bound = np.take_along_axis(bound, order, axis=1)
    best_ids, best = np.full((n, k), -1), np.full((n, k), -np.inf)
    norms = np.sqrt((vectors * vectors).sum(axis=2))
    active = np.arange(n)
    for visit in range(len(ids)):
        # Squared distance of unit vectors from their cosine; nothing found yet leaves it infinite.
        worst = np.maximum(2 - 2 * np.maximum(best[active, -1], known[active]), 1e-12)
        active = active[chi_square(bound[active, visit] / worst) < sure]
        if not len(active):
            break
        leaf = order[active, visit]
        found = ids[leaf]
        score = (vectors[leaf] * queries[active][:, None]).sum(axis=2) / (norms[leaf] * length[active][:, None])
        score = np.where((found < 0) | (found == query_ids[active][:, None]), -np.inf, score)
        all_ids, scores = np.concatenate([best_ids[active], found], axis=1), np.concatenate([best[active], score], axis=1)
        top = np.lexsort((all_ids, -scores), axis=1)[:, :k]
        best_ids[active], best[active] = np.take_along_axis(all_ids, top, axis=1), np.take_along_axis(scores, top, axis=1)
    return np.where(np.isfinite(best), best_ids, -1), best


def search(queries: DataFrame, index: DataFrame, k: int, sure: float) -> DataFrame:
    """Search the blocks of each pack's part. One row per pack and block: the queries, and for each k ids (-1: none) and cosines."""
    schema = PACKED + ", first int, found binary, scores binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                ids, vectors = unpacked(row)
                block_ids, block_vectors = unpacked(row, "block_ids", "block_vectors")
                leaves = block_ids.reshape(-1, LEAF), block_vectors.reshape(-1, LEAF, row["dim"])
                sides = (np.frombuffer(row[name], np.float64).reshape(-1, DIRECTIONS) for name in ("lows", "highs"))
                found, scores = search_block(ids, vectors, *leaves, *sides, np.frombuffer(row["worst"], np.float64), k, sure)
                yield record_batch([[*packed_rows(row["part"], ids, vectors), row["first"], found.tobytes(), scores.tobytes()]], schema)

    blocks = index.select("part", "dim", F.col("ids").alias("block_ids"), F.col("vectors").alias("block_vectors"), "lows", "highs", "first")
    return queries.join(blocks, ["part", "dim"]).mapInArrow(run, schema)


def worst_found(searched: DataFrame, k: int) -> DataFrame:
    """Each query with the worst of the k cosines that its part's first block has for it; -infinity if there are fewer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.to_pylist()
            yield record_batch([[r["part"], r["dim"], r["ids"], r["vectors"], np.frombuffer(r["scores"]).reshape(-1, k)[:, -1].tobytes()] for r in rows], ASKED)

    return searched.where("first = 1").mapInArrow(run, ASKED)


def matches(searched: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                found, scores = np.frombuffer(r["found"], np.int64).reshape(-1, k), np.frombuffer(r["scores"]).reshape(-1, k)
                asked, good = np.frombuffer(r["ids"], np.int64), found >= 0
                columns = [np.repeat(asked, good.sum(axis=1)), found[good], scores[good]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return searched.select("ids", "found", "scores").mapInArrow(run, "query_id long, vec_id long, score double")


def nearest(
    table: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5, sure: float = 0.97
) -> DataFrame:
    """The ``k`` rows with the largest cosine for each row that meets ``queries``: (query_id, rank, vec_id, score).

    Nearest first, ties to the smaller id; all rows, if there are fewer than
    ``k`` others. Any row but the query's own id can be found. ``sure`` is the
    probability with which a nearer row would have been met before a search
    stops; the scores themselves are exact. Ids are integers from 0. Rows
    without id, and vectors that are NULL, empty, zero or hold NULL or
    non-finite components, take no part; vectors of different length are never
    compared.
    """
    parts = fit_parts(table, key, vector)
    index = stored(build_index(table, key, vector, parts, k + 1), "neighbour-index")
    near = stored(search(pack_queries(deal_rows(table.where(queries), key, vector, parts, None)), index, k, sure), "neighbours-in-part")
    elsewhere = open_parts(worst_found(near, k), part_bounds(index), sure)
    found = matches(near, k).unionByName(matches(search(pack_queries(elsewhere), index, k, sure), k))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
