"""Indicator, product and economy dimensions built from both feeds.

Every dimension starts with a ``distinct`` over a few columns of the feeds.
Spark runs it as a partial aggregation before the shuffle, so even a partner
that holds a tenth of all rows (``World``) collapses to a handful of rows per
task before anything moves. The preference rules then run on those few
distinct spellings as ordinary aggregates of ``min(struct(...))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.expressions import normalize_code
from tradelake.sources.feeds import MERCHANDISE, SERVICES

REPORTER = "reporter"
PARTNER = "partner"

_INDICATOR_COLUMNS = {"IndicatorCode": "icode", "IndicatorCategory": "category", "Indicator": "indicator"}
_PRODUCT_COLUMNS = {
    "ProductCode": "procode",
    "Product": "product",
    "ProductClassificationCode": "classification_code",
    "ProductClassification": "classification",
}


def _renamed(raw: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return raw.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def _both_feeds(merchandise: DataFrame, services: DataFrame, fn) -> DataFrame:
    return fn(merchandise).unionByName(fn(services))


def _per_feed(merchandise: DataFrame, services: DataFrame, fn) -> DataFrame:
    m = fn(merchandise).withColumn("feed", F.lit(MERCHANDISE))
    s = fn(services).withColumn("feed", F.lit(SERVICES))
    return m.unionByName(s)


def distinct_indicators(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct (feed, icode, category, indicator), NULL being a value."""
    out = _per_feed(merchandise, services, lambda d: _renamed(d, _INDICATOR_COLUMNS))
    return out.select("feed", "icode", "category", "indicator").distinct()


def distinct_products(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct (feed, procode, product, classification_code, classification)."""
    out = _per_feed(merchandise, services, lambda d: _renamed(d, _PRODUCT_COLUMNS))
    return out.select("feed", *_PRODUCT_COLUMNS.values()).distinct()


def build_indicators(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """The indicator dimension: distinct triples over both feeds together."""
    return _both_feeds(merchandise, services, lambda d: _renamed(d, _INDICATOR_COLUMNS)).distinct()


def build_products(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """The product dimension: distinct tuples over both feeds together."""
    return _both_feeds(merchandise, services, lambda d: _renamed(d, _PRODUCT_COLUMNS)).distinct()


def _roles(raw: DataFrame) -> DataFrame:
    """Reporter and partner attributes of each row, from one scan."""
    reporter = F.struct(
        F.lit(REPORTER).alias("role"),
        F.col("ReporterCode").alias("ecode"),
        F.col("Reporter").alias("ename"),
        F.col("ReporterISO3A").alias("iso3a"),
    )
    partner = F.struct(
        F.lit(PARTNER).alias("role"),
        F.col("PartnerCode").alias("ecode"),
        F.col("Partner").alias("ename"),
        F.col("PartnerISO3A").alias("iso3a"),
    )
    return raw.select(F.inline(F.array(reporter, partner)))


def project_economy_roles(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Every distinct (feed, role, ecode, ename, iso3a) spelling, as given."""
    out = _per_feed(merchandise, services, _roles)
    return out.select("feed", "role", "ecode", "ename", "iso3a").distinct()


def _nulls_last(col: Column) -> list[Column]:
    return [col.isNull(), col]


def _normalized_candidates(roles: DataFrame) -> DataFrame:
    return roles.withColumn("ecode", normalize_code(F.col("ecode"))).distinct()


def dedup_economies_by_role(roles: DataFrame) -> DataFrame:
    """One (ename, iso3a) per role and normalised code.

    Preference: merchandise before services, then lowest name, then lowest
    ISO code, NULLs last, comparing by code point.
    """
    cand = _normalized_candidates(roles)
    feed_rank = F.when(F.col("feed") == MERCHANDISE, 0).otherwise(1)
    best = F.min(
        F.struct(
            feed_rank.alias("r"),
            *_nulls_last(F.col("ename")),
            *_nulls_last(F.col("iso3a")),
            F.col("ename").alias("ename_v"),
            F.col("iso3a").alias("iso3a_v"),
            F.col("feed").alias("feed_v"),
        )
    )
    return (
        cand.groupBy("role", "ecode")
        .agg(best.alias("b"))
        .select(
            "role",
            "ecode",
            F.col("b.ename_v").alias("ename"),
            F.col("b.iso3a_v").alias("iso3a"),
            F.col("b.feed_v").alias("source"),
        )
    )


def merge_economy_roles(deduped: DataFrame) -> DataFrame:
    """One row per code from its reporter and partner rows.

    Written as a single aggregation over the (at most two) rows of a code
    rather than a full outer join, which gives the same rows without a join.
    The name falls back to the partner's when the reporter's is NULL or
    absent; the ISO code is the reporter's whenever a reporter row exists.
    """
    is_rep = F.col("role") == REPORTER
    is_par = F.col("role") == PARTNER
    agg = deduped.groupBy("ecode").agg(
        F.max(is_rep).alias("is_reporter"),
        F.max(is_par).alias("is_partner"),
        F.max(F.when(is_rep, F.col("ename"))).alias("_r_name"),
        F.max(F.when(is_par, F.col("ename"))).alias("_p_name"),
        F.max(F.when(is_rep, F.col("iso3a"))).alias("_r_iso"),
        F.max(F.when(is_par, F.col("iso3a"))).alias("_p_iso"),
    )
    return agg.select(
        "ecode",
        F.coalesce("_r_name", "_p_name").alias("ename"),
        F.when(F.col("is_reporter"), F.col("_r_iso")).otherwise(F.col("_p_iso")).alias("iso3a"),
        "is_reporter",
        "is_partner",
    )


def group_names(groups: DataFrame) -> DataFrame:
    """One row per listed name: whether it is a region (any listing says so)."""
    return groups.groupBy(F.col("name").alias("_gname")).agg(
        F.max(F.coalesce(F.col("is_region"), F.lit(False))).alias("_is_region")
    )


def flag_economies(economies: DataFrame, groups: DataFrame) -> DataFrame:
    """Add is_region and is_group by exact (case- and blank-sensitive) name."""
    names = group_names(groups)
    joined = economies.join(names, economies["ename"] == names["_gname"], "left")
    return joined.select(
        *[c for c in economies.columns],
        F.coalesce(F.col("_is_region"), F.lit(False)).alias("is_region"),
        F.col("_gname").isNotNull().alias("is_group"),
    )


def flag_region_group(merchandise: DataFrame, services: DataFrame, groups: DataFrame) -> DataFrame:
    """Every distinct non-NULL economy name with its region and group flags."""
    names = (
        _both_feeds(merchandise, services, _roles)
        .select("ename")
        .where(F.col("ename").isNotNull())
        .distinct()
    )
    return flag_economies(names, groups)


def build_economies(merchandise: DataFrame, services: DataFrame, groups: DataFrame) -> DataFrame:
    """The economy dimension with reporter, partner, region and group flags."""
    roles = project_economy_roles(merchandise, services)
    merged = merge_economy_roles(dedup_economies_by_role(roles))
    return flag_economies(merged, groups).select(
        "ecode", "ename", "iso3a", "is_reporter", "is_partner", "is_region", "is_group"
    )


def economy_directory(roles: DataFrame) -> DataFrame:
    """One row per code by source rank, then lowest name, then lowest ISO.

    Ranks: merchandise reporter 1, merchandise partner 2, services reporter
    3, services partner 4.
    """
    cand = _normalized_candidates(roles)
    rank = (
        F.when((F.col("feed") == MERCHANDISE) & (F.col("role") == REPORTER), 1)
        .when(F.col("feed") == MERCHANDISE, 2)
        .when(F.col("role") == REPORTER, 3)
        .otherwise(4)
    )
    best = F.min(
        F.struct(
            rank.alias("rank"),
            *_nulls_last(F.col("ename")),
            *_nulls_last(F.col("iso3a")),
            F.col("ename").alias("ename_v"),
            F.col("iso3a").alias("iso3a_v"),
        )
    )
    return (
        cand.groupBy("ecode")
        .agg(best.alias("b"))
        .select(
            "ecode",
            F.col("b.ename_v").alias("ename"),
            F.col("b.iso3a_v").alias("iso3a"),
            F.col("b.rank").cast("int").alias("source_rank"),
        )
    )


SPELLING_KINDS = ("indicator", "product", REPORTER, PARTNER)


def spellings(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Every distinct dimension spelling of both feeds, from one pass.

    Each raw row yields four tagged tuples (its indicator, product, reporter
    and partner attributes); one ``distinct``, combined map-side, reduces the
    feeds to the few thousand spellings all dimensions are built from.
    """

    def tagged(raw: DataFrame) -> DataFrame:
        def tup(kind, a, b, c, d=None):
            return F.struct(
                F.lit(kind).alias("kind"),
                F.col(a).alias("a"),
                F.col(b).alias("b"),
                F.col(c).alias("c"),
                (F.col(d) if d else F.lit(None).cast("string")).alias("d"),
            )

        return raw.select(
            F.inline(
                F.array(
                    tup("indicator", "IndicatorCode", "IndicatorCategory", "Indicator"),
                    tup("product", "ProductCode", "Product", "ProductClassificationCode", "ProductClassification"),
                    tup(REPORTER, "ReporterCode", "Reporter", "ReporterISO3A"),
                    tup(PARTNER, "PartnerCode", "Partner", "PartnerISO3A"),
                )
            )
        )

    return _per_feed(merchandise, services, tagged).select("feed", "kind", "a", "b", "c", "d").distinct()


def dimensions_from_spellings(spelled: DataFrame, groups: DataFrame):
    """(economies, indicators, products) from the spellings table."""
    indicators = (
        spelled.where(F.col("kind") == "indicator")
        .select(F.col("a").alias("icode"), F.col("b").alias("category"), F.col("c").alias("indicator"))
        .distinct()
    )
    products = (
        spelled.where(F.col("kind") == "product")
        .select(
            F.col("a").alias("procode"),
            F.col("b").alias("product"),
            F.col("c").alias("classification_code"),
            F.col("d").alias("classification"),
        )
        .distinct()
    )
    roles = spelled.where(F.col("kind").isin(REPORTER, PARTNER)).select(
        "feed",
        F.col("kind").alias("role"),
        F.col("a").alias("ecode"),
        F.col("b").alias("ename"),
        F.col("c").alias("iso3a"),
    )
    merged = merge_economy_roles(dedup_economies_by_role(roles))
    economies = flag_economies(merged, groups).select(
        "ecode", "ename", "iso3a", "is_reporter", "is_partner", "is_region", "is_group"
    )
    return economies, indicators, products
