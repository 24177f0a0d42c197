"""Profiles of the raw feeds and their disagreements with each other.

These are the checks an analyst runs before a load: how many distinct
economies and products each feed holds, which spellings occur only in one
feed, which codes the register of known reporters lacks. Each is a distinct
or an anti-join; comparisons are exact unless a query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.expressions import normalize_code, parse_int, with_measure
from tradelake.sources.feeds import MERCHANDISE, RAW_COLUMNS, SERVICES
from tradelake.sources.tables import materialize

PRODUCT_TUPLE = ("ProductClassificationCode", "ProductClassification", "ProductCode", "Product")


def _feeds(merchandise: DataFrame, services: DataFrame):
    return ((MERCHANDISE, merchandise), (SERVICES, services))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distinct_with_null(*cols: str):
    """Distinct count where NULL is a value, also inside a tuple."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def cardinality_profile(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Exact distinct counts of economies and product tuples per feed."""
    parts = []
    for name, df in _feeds(merchandise, services):
        parts.append(
            df.agg(
                _distinct_with_null("ReporterCode").alias("reporter_codes"),
                _distinct_with_null("Reporter").alias("reporter_names"),
                _distinct_with_null("ReporterISO3A").alias("reporter_isos"),
                _distinct_with_null("PartnerCode").alias("partner_codes"),
                _distinct_with_null(*PRODUCT_TUPLE).alias("product_tuples"),
            ).select(F.lit(name).alias("feed"), "*")
        )
    return _union_all(parts)


def approx_cardinality_profile(
    merchandise: DataFrame, services: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """The same profile from HyperLogLog++ sketches of relative error ``rsd``.

    Sketches merge map-side, so each task ships a few kilobytes whatever the
    feed size. NULL is counted as a value by sketching a struct.
    """
    def est(*cols: str):
        return F.approx_count_distinct(F.struct(*[F.col(c) for c in cols]), rsd).cast("double")

    parts = []
    for name, df in _feeds(merchandise, services):
        parts.append(
            df.agg(
                est("ReporterCode").alias("reporter_codes"),
                est("Reporter").alias("reporter_names"),
                est("ReporterISO3A").alias("reporter_isos"),
                est("PartnerCode").alias("partner_codes"),
                est(*PRODUCT_TUPLE).alias("product_tuples"),
            ).select(F.lit(name).alias("feed"), "*")
        )
    return _union_all(parts)


PROFILED = {
    "reporter_codes": ("ReporterCode",),
    "reporter_names": ("Reporter",),
    "reporter_isos": ("ReporterISO3A",),
    "partner_codes": ("PartnerCode",),
    "product_tuples": PRODUCT_TUPLE,
}


def profile_sketches(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """One row per feed with a mergeable sketch of each profiled column, some 16 KB each; NULL is a value."""
    sketch = lambda cols: F.hll_sketch_agg(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), F.lit(14))
    parts = [df.agg(*(sketch(c).alias(n) for n, c in PROFILED.items())).select(F.lit(feed).alias("feed"), "*") for feed, df in _feeds(merchandise, services)]
    return _union_all(parts)


def profile_from_sketches(sketches: DataFrame) -> DataFrame:
    """Distinct counts over all deliveries whose sketches are given, usually within 2 %."""
    merged = sketches.groupBy("feed").agg(*(F.hll_union_agg(n).alias(n) for n in PROFILED))
    return merged.select("feed", *(F.hll_sketch_estimate(n).alias(n) for n in PROFILED))


def iso_code_domain(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Every ISO code value, NULL included, per feed and role."""
    parts = []
    for name, df in _feeds(merchandise, services):
        roles = F.inline(
            F.array(
                F.struct(F.lit("reporter").alias("role"), F.col("ReporterISO3A").alias("iso3a")),
                F.struct(F.lit("partner").alias("role"), F.col("PartnerISO3A").alias("iso3a")),
            )
        )
        parts.append(df.select(F.lit(name).alias("feed"), roles))
    return _union_all(parts).distinct()


def bilateral_total_pairs(merchandise: DataFrame) -> DataFrame:
    """Distinct (reporter, partner) names of all-products rows not with World."""
    return (
        merchandise.where(
            (F.col("ProductCode") == "TO") & ~F.col("Partner").eqNullSafe(F.lit("World"))
        )
        .select(F.col("Reporter").alias("reporter"), F.col("Partner").alias("partner"))
        .distinct()
    )


def economy_code_count(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct reporter-or-partner codes per indicator, as given."""
    both = merchandise.unionByName(services)
    codes = both.select(
        F.col("IndicatorCode").alias("icode"),
        F.explode(F.array(F.col("ReporterCode"), F.col("PartnerCode"))).alias("code"),
    ).distinct()
    return codes.groupBy("icode").agg(F.count("code").alias("n_codes"))


def partners_never_reporting(merchandise: DataFrame, icode: str = "ITS_MTV_AX") -> DataFrame:
    """Partner names of one indicator that never occur there as a reporter."""
    roles = [F.struct(F.col(c).alias("partner"), F.lit(c == "Reporter").alias("reports")) for c in ("Partner", "Reporter")]
    names = merchandise.where(F.col("IndicatorCode") == F.lit(icode)).select(F.inline(F.array(*roles)))
    return names.where("partner IS NOT NULL").groupBy("partner").agg(F.bool_or("reports").alias("reports")).where("NOT reports").select("partner")


def service_only_reporters(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Services reporter names that the merchandise feed never uses."""
    s = services.select(F.col("Reporter").alias("reporter")).where(F.col("reporter").isNotNull()).distinct()
    m = merchandise.select(F.col("Reporter").alias("reporter")).where(F.col("reporter").isNotNull()).distinct()
    return s.join(m, "reporter", "left_anti")


def unknown_reporter_codes(services: DataFrame, registry: DataFrame) -> DataFrame:
    """Numeric services reporter codes missing from the register.

    A code reads as an integer with outer blanks, an optional sign and ASCII
    digits; it is compared as that integer's decimal text.
    """
    as_number = parse_int(F.col("ReporterCode"), "decimal(38,0)")
    codes = (
        services.select(as_number.cast("string").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    known = registry.select(F.col("ecode").cast("string").alias("code")).where(F.col("code").isNotNull())
    return codes.join(known, "code", "left_anti")


def _reconciliation_tuples(merchandise: DataFrame, services: DataFrame, icode: str) -> DataFrame:
    """The few distinct names and codes the reconciliation measures need.

    Each raw row yields a handful of tagged (tag, a, b) tuples; one
    ``distinct``, combined map-side, reduces both feeds to a small table.
    """
    in_icode = F.col("IndicatorCode") == F.lit(icode)
    bilateral = (F.col("ProductCode") == "TO") & ~F.col("Partner").eqNullSafe(F.lit("World"))

    def tup(tag: str, cond, a, b=None):
        return F.struct(
            F.when(cond, F.lit(tag)).alias("tag"),
            a.alias("a"),
            (b if b is not None else F.lit(None).cast("string")).alias("b"),
        )

    def tagged(raw: DataFrame, feed: str, items) -> DataFrame:
        return (
            raw.select(F.lit(feed).alias("feed"), F.inline(F.array(*items)))
            .where(F.col("tag").isNotNull())
        )

    common = [
        tup("reporter", F.lit(True), F.col("Reporter")),
        tup("code_in_icode", in_icode, F.col("ReporterCode")),
        tup("code_in_icode", in_icode, F.col("PartnerCode")),
    ]
    m = tagged(
        merchandise,
        MERCHANDISE,
        common
        + [
            tup("partner_in_icode", in_icode, F.col("Partner")),
            tup("reporter_in_icode", in_icode, F.col("Reporter")),
            tup("bilateral_pair", bilateral, F.col("Reporter"), F.col("Partner")),
        ],
    )
    s = tagged(services, SERVICES, common + [tup("reporter_code", F.lit(True), F.col("ReporterCode"))])
    return m.unionByName(s).distinct()


def row_digest(raw: DataFrame) -> Column:
    """Sixteen bytes that stand for a whole row of texts; each text is preceded by its length, and NULL differs from an empty text."""
    texts = (F.col(f"`{c}`").cast("string") for c in raw.columns)
    marked = (F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.unhex(F.md5(F.concat(*marked)))


def feed_reconciliation_report(
    merchandise: DataFrame,
    services: DataFrame,
    registry: DataFrame,
    as_read: tuple[DataFrame, DataFrame],
    icode: str = "ITS_MTV_AX",
) -> DataFrame:
    """One (measure, value) row per disagreement measure between the sources.

    ``as_read`` holds both feeds with all the columns they came with: a row
    is a repeat only if it equals another in every one of them.

    Two passes per feed: one counts rows and distinct rows, the other
    collects the tagged names and codes every other measure is computed
    from, materialised once.
    """
    def measure(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("measure"), F.col("value").cast("bigint").alias("value"))

    def count_of(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value"))

    tuples = materialize(_reconciliation_tuples(merchandise, services, icode))

    def names(feed: str, tag: str) -> DataFrame:
        return (
            tuples.where((F.col("feed") == feed) & (F.col("tag") == tag) & F.col("a").isNotNull())
            .select(F.col("a").alias("name"))
            .distinct()
        )

    service_only = names(SERVICES, "reporter").join(names(MERCHANDISE, "reporter"), "name", "left_anti")
    never_reporting = names(MERCHANDISE, "partner_in_icode").join(
        names(MERCHANDISE, "reporter_in_icode"), "name", "left_anti"
    )
    pairs = tuples.where((F.col("feed") == MERCHANDISE) & (F.col("tag") == "bilateral_pair"))
    codes_in_icode = (
        tuples.where((F.col("tag") == "code_in_icode") & F.col("a").isNotNull()).select("a").distinct()
    )
    numeric = (
        tuples.where((F.col("feed") == SERVICES) & (F.col("tag") == "reporter_code"))
        .select(parse_int(F.col("a"), "decimal(38,0)").cast("string").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    known = registry.select(F.col("ecode").cast("string").alias("code")).where(F.col("code").isNotNull())
    unknown = numeric.join(known, "code", "left_anti")

    def counted(raw: DataFrame, feed: str) -> DataFrame:
        return raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(row_digest(raw)).alias("distinct_rows"),
        ).select(F.lit(feed).alias("feed"), "rows", "distinct_rows")

    # Two global aggregates, one row each, computed in one job.
    counts = materialize(counted(as_read[0], MERCHANDISE).unionByName(counted(as_read[1], SERVICES)))

    def rows_and_repeats(feed: str) -> list[DataFrame]:
        mine = counts.where(F.col("feed") == feed)
        return [
            measure(f"{feed}_rows", mine.select(F.col("rows").alias("value"))),
            measure(f"{feed}_repeated_rows", mine.select((F.col("rows") - F.col("distinct_rows")).alias("value"))),
        ]

    m_counts = rows_and_repeats(MERCHANDISE)
    s_counts = rows_and_repeats(SERVICES)
    parts = [
        m_counts[0],
        s_counts[0],
        measure("service_only_reporters", count_of(service_only)),
        measure("unknown_reporter_codes", count_of(unknown)),
        measure("partners_never_reporting", count_of(never_reporting)),
        measure("bilateral_total_pairs", count_of(pairs)),
        measure("economy_codes_ax", count_of(codes_in_icode)),
        m_counts[1],
        s_counts[1],
    ]
    return _union_all(parts)


def normalize_codes(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Every distinct economy code of both feeds with its normalised form."""
    both = merchandise.unionByName(services)
    raw = both.select(F.explode(F.array(F.col("ReporterCode"), F.col("PartnerCode"))).alias("raw_code"))
    return raw.where(F.col("raw_code").isNotNull()).distinct().select(
        "raw_code", normalize_code(F.col("raw_code")).alias("code")
    )


def parse_values(merchandise: DataFrame, services: DataFrame) -> DataFrame:
    """Every distinct value text of both feeds, as read and so the empty one too, with the integer it yields."""
    texts = merchandise.select(F.col("Value").alias("value_text")).unionByName(
        services.select(F.col("Value").alias("value_text"))
    )
    distinct = texts.where(F.col("value_text").isNotNull()).distinct()
    return with_measure(distinct, "value_text", "tradevalue")


def find_value_outliers(merchandise: DataFrame, services: DataFrame, value: int) -> DataFrame:
    """Raw rows of either feed whose parsed value equals ``value``."""
    cols = ["IndicatorCode", "ReporterCode", "Reporter", "PartnerCode", "Partner", "ProductCode", "Year", "Value"]
    parts = []
    for name, df in _feeds(merchandise, services):
        parsed = with_measure(df.select(*cols), "Value", "_parsed")
        parts.append(
            parsed.where(F.col("_parsed") == F.lit(value).cast("bigint")).select(
                F.lit(name).alias("feed"), *cols
            )
        )
    return _union_all(parts)


def retype_columns(raw: DataFrame) -> DataFrame:
    """The raw feed with Year as int and Value as bigint, other text unchanged."""
    return with_measure(raw.withColumn("Year", parse_int(F.col("Year"))), "Value", "Value").select(
        *RAW_COLUMNS
    )
