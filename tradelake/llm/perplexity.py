"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of character trigrams,
one per language, counted over all trusted documents. Characters beyond ASCII
are hashed into 128 classes, so a language has at most 2**24 trigrams however
large the corpus is.

Documents are read once. Their trigram counts are packed, per block of texts
and language, into one row for each of ``SHARDS`` shards, chosen by the
trigram's middle character. All counts that a trigram's probability needs
then meet in its shard: joins with the shards of the model yield parts of
every document's log probability, which are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm import arrow_text
from tradelake.llm.stored import stored

SHARDS = 8
CLASSES = 256
COUNTED_BYTES = 1 << 18
# Text whose trigrams are packed together; a task holds some 25 bytes for each of them.
BLOCK_BYTES = 4 << 20


def shard_of(middle: np.ndarray) -> np.ndarray:
    return (arrow_text.scramble(middle.astype(np.uint64)) % np.uint64(SHARDS)).astype(np.int64)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The trigram that ends at each character, as 24 bits, and the text it belongs to."""
    texts = pc.fill_null(texts, "")
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    other = arrow_text.scramble(points.astype(np.uint64)) % np.uint64(128) + np.uint64(128)
    classes = np.where(points < 128, points, other).astype(np.int64)
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Class 0 stands before the first character.
    one = np.where(place > 0, np.append(0, classes[:-1])[: len(classes)], 0)
    two = np.where(place > 1, np.append([0, 0], classes[:-2])[: len(classes)], 0)
    return two << 16 | one << 8 | classes, text


def count_trigrams(rows: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Each text's trigrams, its place in ``rows`` above bit 24, and how often each occurs."""
    found, times, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], 0
    for b in arrow_text.blocks([rows], text, COUNTED_BYTES):
        gram, of = trigrams(b.column(text))
        some, often = np.unique(of + done << 24 | gram, return_counts=True)
        found.append(some)
        times.append(often.astype(np.int32))
        done += b.num_rows
    return np.concatenate(found), np.concatenate(times)


def pack(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(a.astype("<i4").tobytes() for a in arrays))


def unpack(data: bytes, parts: int) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i4").reshape(parts, -1).astype(np.int64)


def count_blocks(docs: DataFrame, key: str, lang: str, text: str) -> DataFrame:
    """Rows (block, lang, shard, keys, counts): for each text of a block its trigrams of one shard and how often each occurs."""
    kinds = [T.StructField("block", T.LongType()), T.StructField("lang", T.StringType()), T.StructField("shard", T.LongType())]
    schema = T.StructType([*kinds, T.StructField("keys", T.ArrayType(docs.schema[key].dataType)), T.StructField("counts", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        shards = shard_of(np.arange(CLASSES)).astype(np.uint8)
        for b in arrow_text.blocks(batches, text, BLOCK_BYTES):
            for name in pc.unique(b.column(lang)).to_pylist():
                rows = b.filter(pc.equal(b.column(lang), name))
                found, times = count_trigrams(rows, text)
                shard = shards[found >> 8 & 255]
                keys = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(key))
                for s in range(SHARDS):
                    mine = shard == s
                    data = pack(found[mine] >> 24, found[mine] & 0xFFFFFF, times[mine])
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([name]), pa.array([s]), keys, pa.array([data])], schema.names)
                block += 1

    return docs.select(key, F.coalesce(lang, F.lit("")).cast("string").alias(lang), text).mapInArrow(run, schema)


def trusted_counts(blocks: DataFrame, trusted: DataFrame, key: str) -> DataFrame:
    """How often each trigram occurs in the trusted documents of a language: (lang, gram, n)."""
    places = blocks.where("shard = 0").select("block", F.posexplode("keys").alias("at", key))
    chosen = places.join(trusted, key, "left_semi").groupBy("block").agg(F.collect_list("at").alias("chosen"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, data, use in zip(*(b.column(c).to_pylist() for c in ("lang", "counts", "chosen"))):
                of, gram, times = unpack(data, 3)
                mine = np.isin(of, use)
                found, which = np.unique(gram[mine], return_inverse=True)
                n = np.bincount(which, times[mine], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(n)], ["lang", "gram", "n"])

    rows = blocks.select("block", "lang", "counts").join(stored(chosen, "trusted-places"), "block").drop("block")
    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame, order: int) -> DataFrame:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from the counts of counts of a language.

    A tenth at least: with little text the estimate can be 0, which would leave no weight for unseen grams.
    """
    of = [F.sum(F.when(F.col("n") == k, 1).otherwise(0)).alias(f"n{k}") for k in (1, 2, 3, 4)]
    base = "n1 / greatest(n1 + 2 * n2, 1)"
    terms = [f"greatest(0.1D, least({k}D, {k} - {k + 1} * {base} * n{k + 1} / greatest(n{k}, 1)))" for k in (1, 2, 3)]
    return counts.groupBy("lang").agg(*of).selectExpr("lang", f"array({', '.join(terms)}) AS d{order}")


def discounted(order: int, context: list[str]) -> tuple:
    """Columns of the discounted share of each gram in its context, and of the weight left for the shorter context."""
    d = F.element_at(f"d{order}", F.least(F.col("n"), F.lit(3)).cast("int"))
    total = F.sum("n").over(context)
    return (F.col("n") - d) / total, F.sum(d).over(context) / total


def build_model(counts: DataFrame) -> DataFrame:
    """One row (lang, shard, grams, logs) per shard.

    ``grams`` holds, in order, codes of seen trigrams, then of contexts (left
    weights) and of character pairs (probabilities), marked in bits 24 and 25.
    """
    from pyspark.sql import Window

    over = lambda *c: Window.partitionBy("lang", *c)
    last, middle = F.col("gram").bitwiseAND(255), F.shiftright("gram", 8).bitwiseAND(255)
    three = stored(counts.select("lang", "gram", "n", last.alias("c"), middle.alias("b")), "trigram-counts")
    # Shorter orders count in how many contexts a gram occurs, not how often.
    two = three.groupBy("lang", "b", "c").agg(F.count("*").alias("n"))
    one = two.groupBy("lang", "c").agg(F.count("*").alias("n"))

    share, left = discounted(1, over())
    p1 = one.join(discounts(one, 1), "lang").select("lang", "c", share.alias("share"), left.alias("left"))
    floor = p1.groupBy("lang").agg((F.max("left") / CLASSES).alias("floor"))
    every = floor.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(CLASSES - 1)).cast("array<long>")))
    p1 = every.join(p1, ["lang", "c"], "left").select("lang", "c", (F.coalesce("share", F.lit(0.0)) + F.col("floor")).alias("p1"))

    share, left = discounted(2, over("b"))
    p2 = two.join(discounts(two, 2), "lang").select("lang", "b", "c", share.alias("share"), left.alias("left"))
    lefts = p2.groupBy("lang", "b").agg(F.max("left").alias("left"))
    every = lefts.join(p1, "lang")  # at most 256 x 256 pairs a language
    p2 = every.join(p2.drop("left"), ["lang", "b", "c"], "left").select(
        "lang", "b", "c", (F.coalesce("share", F.lit(0.0)) + F.col("left") * F.col("p1")).alias("p2")
    )
    p2 = stored(p2, "pair-probabilities")

    context = F.shiftright("gram", 8)
    share, left = discounted(3, over(context))
    p3 = three.join(discounts(three, 3), "lang").select("lang", "gram", "b", "c", share.alias("share"), left.alias("left"))
    p3 = stored(p3.join(p2, ["lang", "b", "c"]), "trigram-probabilities")
    entries = (
        p3.select("lang", "b", "gram", (F.col("share") + F.col("left") * F.col("p2")).alias("p"))
        .unionByName(p3.groupBy("lang", "b", (context + (1 << 24)).alias("gram")).agg(F.max("left").alias("p")))
        .unionByName(p2.select("lang", "b", (F.col("b") * 256 + F.col("c") + (1 << 25)).alias("gram"), F.col("p2").alias("p")))
    )
    shards = F.element_at(F.array(*(F.lit(int(s)) for s in shard_of(np.arange(CLASSES)))), (F.col("b") + 1).cast("int"))
    entry = F.struct(F.col("gram").cast("int").alias("gram"), F.log("p").cast("float").alias("log"))
    packed = entries.groupBy("lang", shards.cast("long").alias("shard")).agg(F.sort_array(F.collect_list(entry)).alias("e"))
    return packed.select("lang", "shard", F.col("e.gram").alias("grams"), F.col("e.log").alias("logs"))


def log_probability(gram: np.ndarray, codes: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log probability of each trigram; unseen ones fall back to their last two characters."""

    def look(code: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        return np.where(codes[at] == code, logs[at], missing)

    seen = look(gram, np.nan)
    uniform = -np.log(CLASSES)
    shorter = look((gram >> 8) + (1 << 24), 0.0) + look((gram & 0xFFFF) + (1 << 25), uniform)
    return np.where(np.isnan(seen), shorter, seen)


def score_blocks(blocks: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Perplexity of every document whose language has a model: (key, lang, chars, perplexity)."""
    kind = blocks.schema["keys"].dataType.elementType
    names = ["block", "at", key, "lang", "log", "n"]
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, (T.LongType(), T.LongType(), kind, T.StringType(), T.DoubleType(), T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                block, lang, counts = (b.column(c)[i].as_py() for c in ("block", "lang", "counts"))
                codes, logs, keys = (b.column(c)[i].values for c in ("grams", "logs", "keys"))
                of, gram, times = unpack(counts, 3)
                found, which = np.unique(gram, return_inverse=True)
                value = log_probability(found, codes.to_numpy(), logs.to_numpy())[which] if len(found) else np.zeros(0)
                n = len(keys)
                columns = [pa.array(np.full(n, block)), pa.array(np.arange(n)), keys, pa.array([lang] * n, pa.string())]
                sums = [np.bincount(of, value * times, n), np.bincount(of, times, n).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums)], names)

    parts = blocks.join(model, ["lang", "shard"]).mapInArrow(run, schema)
    whole = parts.groupBy("block", "at", key, "lang").agg(F.sum("log").alias("log"), F.sum("n").alias("chars"))
    return whole.select(key, "lang", "chars", F.exp(-F.col("log") / F.when(F.col("chars") > 0, F.col("chars"))).alias("perplexity"))


def classify(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", lang: str = "lang", text: str = "text", quantile: float = 0.999, margin: float = 1.25
) -> DataFrame:
    """Judge every document by its perplexity: (key, lang, chars, perplexity, threshold, kept), one row per input row.

    ``trusted`` has the keys of documents to learn from. A language's
    threshold is ``margin`` times the given quantile of its trusted documents.
    Texts of fewer than 500 characters vary more, so for them it grows with
    1 / sqrt(characters), and the quantile is taken without that growth. NULL
    languages count as one language, the empty string. Documents without
    text, or in a language without trusted text, can't be judged: their
    perplexity or threshold is NULL and they are kept.
    """
    trusted = trusted.select(key).distinct()
    blocks = stored(count_blocks(docs, key, lang, text), "trigram-blocks")
    model = stored(build_model(trusted_counts(blocks, trusted, key)), "trigram-model")
    scores = stored(score_blocks(blocks, model, key), "perplexities")
    unscored = blocks.where("shard = 0").join(model.select("lang").distinct(), "lang", "left_anti")
    rest = unscored.select(F.explode("keys").alias(key), "lang").selectExpr(key, "lang", "CAST(NULL AS LONG) chars", "CAST(NULL AS DOUBLE) perplexity")
    longer = F.greatest(F.lit(1.0), F.sqrt(500 / F.greatest(F.col("chars"), F.lit(1))))
    limit = F.percentile_approx(F.col("perplexity") / longer, F.lit(quantile), 10000) * margin
    limits = scores.join(trusted, key, "left_semi").groupBy("lang").agg(limit.alias("limit"))
    judged = scores.unionByName(rest).join(limits, "lang", "left").withColumn("threshold", F.col("limit") * longer)
    return judged.select(key, "lang", "chars", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))
