"""Drop-down lists and the information page's tables, in display order.

Display order ignores case but not accents: text is compared by its
lower-cased form, code point by code point, NULLs first. Raw values only
decide between rows that are equal in all their keys without case.

Positions are numbered without funnelling the table through one task: the
rows are range-partitioned by the sort key, each partition counts its rows,
and a row's position is the rows of all earlier partitions plus its index in
its own. Only one small row per partition is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.sources.tables import materialize


def display_order(*cols: str) -> list[Column]:
    """All columns without regard to case, then as they are, to break ties."""
    return [*(F.lower(F.col(c)).asc_nulls_first() for c in cols), *(F.col(c).asc_nulls_first() for c in cols)]


def with_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order)."""
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.select(pos.alias(name), *df.columns).orderBy(name)


def _economy_order() -> list[Column]:
    return display_order("ename", "ecode")


def list_reporters(economies: DataFrame) -> DataFrame:
    """Economies that report, by name."""
    picked = economies.where(F.col("is_reporter")).select("ecode", "ename")
    return with_positions(picked, _economy_order())


def list_partners(economies: DataFrame) -> DataFrame:
    """Economies that occur as partners, by name."""
    picked = economies.where(F.col("is_partner")).select("ecode", "ename")
    return with_positions(picked, _economy_order())


def list_products(products: DataFrame) -> DataFrame:
    """Every product row by label, then code and classification."""
    order = display_order("product", "procode", "classification_code", "classification")
    return with_positions(products, order).select("pos", "procode", "product")


def catalog_economies(economies: DataFrame) -> DataFrame:
    """All economies with ISO code and flags, by name."""
    return with_positions(economies, _economy_order())


def catalog_indicators(indicators: DataFrame) -> DataFrame:
    """Indicators by category, then label, then code."""
    return with_positions(indicators, display_order("category", "indicator", "icode"))


def catalog_products(products: DataFrame) -> DataFrame:
    """Products by classification code, then product code."""
    order = display_order("classification_code", "procode", "product", "classification")
    return with_positions(products, order)
