"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight; reading
a source in key order is a weighted random order of its documents. A source
whose target exceeds its size is first taken whole as often as it fits
(complete epochs); the rest of the target is filled in key order up to the
word budget.

No source is ever sorted as a whole. Keys are mapped to (0, 1) and cut into
equal bins; running sums over the bins of a source find the one bin in which
its budget ends, and only documents of that bin are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1 << 16
SHARES = (5, 2, 1)
# Names of working columns; input columns that begin the same way are not supported.
_P = "__mix_"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight: 1 for texts with 4 to 14 characters to a word, spaces included, as prose has; else 1/4."""
    words = count_words(text)
    per_word = F.length(text) / F.when(words > 0, words)
    return F.when(per_word.between(4, 14), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame, shares: tuple[int, ...], volume: float, max_epochs: int) -> DataFrame:
    """Word targets from one row (source, source_size) per source.

    Sources in code-point order (NULL last) weigh ``shares``, repeating. They
    share ``volume`` times all words by weight, but none gets more than
    ``max_epochs`` times its size: with sources ordered by capacity per unit
    of weight, the capped ones come first, and what they leave is shared by
    the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, shares)), ((F.row_number().over(order) - 1) % len(shares) + 1).cast("int"))
    capacity = F.col("source_size") * max_epochs
    by_capacity = Window.orderBy(capacity / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = by_capacity.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_capacity.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) * volume - F.coalesce(F.sum(capacity).over(before), F.lit(0))
    weights_left = F.sum("weight").over(by_capacity.rowsBetween(0, Window.unboundedFollowing))
    level = F.col("level")
    free = F.when(level * F.col("weight") < capacity, level)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", left / weights_left)
        .withColumn("level", F.first(free, ignorenulls=True).over(all_rows))
        .withColumn("target", F.least(capacity.cast("double"), F.coalesce(level * F.col("weight"), capacity.cast("double"))))
        .select("source", "source_size", "target")
    )


def mix(
    docs: DataFrame,
    size: Column,
    weight: Column,
    key: str = "doc_id",
    source: str = "source",
    shares: tuple[int, ...] = SHARES,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Add size, source_size, target and taken (words the mix takes, repeats counted) to every row.

    ``size`` is a document's number of words and ``weight`` its quality
    weight, above 0; see ``count_words`` and ``prose_weight``. Documents are
    taken whole; where a budget ends inside a document, it is taken if that
    comes nearer to the target. The same rows and seed give the same mix.
    Documents of size 0 are never taken; rows with a NULL source form a
    source of their own; repeated rows count each. The four result columns
    replace input columns of the same names.
    """
    columns = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(1 << 53)
    # The exponential key -log(drawn) / weight, mapped to (0, 1) without changing its order.
    place = -F.expm1(F.log(drawn) / weight)
    marked = docs.select(*columns, size.alias("size"), place.alias(_P + "place"))
    marked = marked.withColumn(_P + "bin", F.least(F.floor(F.col(_P + "place") * BINS), F.lit(BINS - 1)))

    bins = marked.groupBy(F.col(source).alias("source"), F.col(_P + "bin").alias("bin")).agg(F.sum("size").alias("words"))
    bins = stored(bins, "mix-bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), shares, volume, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = bins.select(F.col("source").alias("of"), "bin", F.coalesce(F.sum("words").over(running), F.lit(0)).alias("before"))
    last = F.max(F.when(F.col("before") < F.col("rest"), F.struct("bin", "before")))
    plan = (
        targets.join(sums, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", "source_size", "target", "epochs", "rest")
        .agg(last.alias("last"))
        .select(
            F.col("source").alias(_P + "source"),
            "source_size",
            "target",
            F.col("epochs").alias(_P + "epochs"),
            F.col("rest").alias(_P + "rest"),
            F.coalesce("last.bin", F.lit(-1)).alias(_P + "last"),
            F.coalesce("last.before", F.lit(0)).alias(_P + "before"),
        )
    )
    planned = marked.join(stored(plan, "mix-plan"), F.col(source).eqNullSafe(F.col(_P + "source")))

    at_end = F.col(_P + "bin") == F.col(_P + "last")
    inner = Window.partitionBy(source, _P + "bin").orderBy(_P + "place", key, "size")
    earlier = F.coalesce(F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nearer = 2 * (F.col(_P + "before") + earlier) + F.col("size") <= 2 * F.col(_P + "rest")
    whole = planned.where(~at_end).withColumn(_P + "extra", (F.col(_P + "bin") < F.col(_P + "last")).cast("long"))
    ends = planned.where(at_end).withColumn(_P + "extra", nearer.cast("long"))
    taken = (F.col("size") * (F.col(_P + "epochs") + F.col(_P + "extra"))).cast("long")
    return whole.unionByName(ends).select(*columns, "size", "source_size", "target", taken.alias("taken"))


def repeat_taken(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mixed corpus itself: each document as many times as it is taken."""
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    return mixed.select(*columns, F.explode(F.array_repeat(F.lit(0), times)).alias(_P + "copy")).select(*columns)
