"""Fact rows with year-over-year growth and share of the slice total.

A *slice* is an indicator (and, for services, a product classification)
together with the product code that holds its all-products total. Totals,
regions and groups arrive as ordinary rows: the job looks them up and never
sums, since summing over products or economies would double count.

Growth and share are computed with two windows that share the partition
prefix (slice, reporter, partner), so one shuffle serves both:

* growth: the same series one year earlier, a range frame ``[-1, -1]`` on
  ``year`` (a plain ``lag`` would wrongly bridge a gap in the years);
* share: the slice's total product in the same reporter, partner and year.

A divisor key holding several distinct fact rows (such as a revised value
next to the original) is ambiguous and gives NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.expressions import normalize_code, parse_int, rounded_ratio, with_measure
from tradelake.sources.tables import FACT_COLUMNS


@dataclass(frozen=True)
class SliceRule:
    feed: str
    icode: str
    clcode: str | None  # None: any classification
    total_code: str
    growth_digits: int
    share_digits: int


# The ten series slices: merchandise exports and imports over any
# classification, and four services indicators under each of BOP5 and BOP6.
SLICE_RULES = (
    SliceRule("merchandise", "ITS_MTV_AX", None, "TO", 4, 5),
    SliceRule("merchandise", "ITS_MTV_AM", None, "TO", 5, 5),
    SliceRule("services", "ITS_CS_AM5", "BOP5", "S200", 5, 5),
    SliceRule("services", "ITS_CS_AM6", "BOP5", "S200", 5, 5),
    SliceRule("services", "ITS_CS_AX5", "BOP5", "S200", 5, 5),
    SliceRule("services", "ITS_CS_AX6", "BOP5", "S200", 5, 5),
    SliceRule("services", "ITS_CS_AM5", "BOP6", "S", 5, 5),
    SliceRule("services", "ITS_CS_AM6", "BOP6", "S", 5, 5),
    SliceRule("services", "ITS_CS_AX5", "BOP6", "S", 5, 5),
    SliceRule("services", "ITS_CS_AX6", "BOP6", "S", 5, 5),
)

FACT_BASE_COLUMNS = FACT_COLUMNS[:11]


def rules_for(feed: str, rules=SLICE_RULES) -> tuple[SliceRule, ...]:
    return tuple(r for r in rules if r.feed == feed)


def _rule_match(rule: SliceRule, class_col: str = "clcode") -> Column:
    cond = F.col("icode") == F.lit(rule.icode)
    if rule.clcode is not None:
        cond = cond & (F.col(class_col) == F.lit(rule.clcode))
    return cond


def _rule_case(rules, value) -> Column:
    expr = None
    for r in rules:
        m = _rule_match(r, "slice_class")
        v = F.lit(value(r))
        expr = F.when(m, v) if expr is None else expr.when(m, v)
    return expr


def slice_filter(rules) -> Column:
    """True for rows of one of the rule slices (exact, case-sensitive)."""
    cond = None
    for r in rules:
        m = _rule_match(r)
        cond = m if cond is None else cond | m
    return cond


def raw_slices(rules=SLICE_RULES) -> Column:
    """The rule slices as a condition on the raw feed's columns, which a Parquet scan can apply."""
    cond = F.lit(False)
    for r in rules:
        match = F.col("IndicatorCode") == r.icode
        if r.clcode is not None:
            match = match & (F.col("ProductClassificationCode") == r.clcode)
        cond = cond | match
    return cond


def _project(raw: DataFrame, with_class: bool) -> DataFrame:
    cols = [
        F.col("IndicatorCode").alias("icode"),
        F.col("ReporterCode").alias("rcode"),
        F.col("PartnerCode").alias("pcode"),
        F.col("ProductCode").alias("procode"),
        parse_int(F.col("Year")).alias("year"),
        F.col("Frequency").alias("frequency"),
        F.col("UnitCode").alias("unitcode"),
        F.col("Unit").alias("unit"),
        F.col("ValueFlagCode").alias("valueflagcode"),
        F.col("ValueFlag").alias("valueflag"),
        F.col("Value").alias("tradevalue"),
    ]
    if with_class:
        cols.append(F.col("ProductClassificationCode").alias("clcode"))
    return with_measure(raw.select(cols), "tradevalue", "tradevalue")


def project_merchandise(raw: DataFrame) -> DataFrame:
    """The eleven fact columns of every raw row, year and value typed."""
    return _project(raw, with_class=False)


def project_services(raw: DataFrame) -> DataFrame:
    """The eleven fact columns plus the product classification ``clcode``."""
    return _project(raw, with_class=True)


def filter_service_slices(facts: DataFrame, rules=SLICE_RULES) -> DataFrame:
    """Rows of the services slices; other indicators and classes are dropped."""
    return facts.where(slice_filter(rules_for("services", rules)))


def slice_rows(raw: DataFrame, rules) -> DataFrame:
    """Rows of the rule slices with normalised economy codes, everything still text.

    ``slice_class`` is NULL for rules that accept any classification, so such
    a slice is one window partition per indicator.
    """
    classed = sorted({r.icode for r in rules if r.clcode is not None})
    slice_class = F.when(F.col("IndicatorCode").isin(classed), F.col("ProductClassificationCode"))
    return raw.where(raw_slices(rules)).select(
        F.col("IndicatorCode").alias("icode"),
        normalize_code(F.col("ReporterCode")).alias("rcode"),
        normalize_code(F.col("PartnerCode")).alias("pcode"),
        F.col("ProductCode").alias("procode"),
        F.col("Year").alias("year"),
        F.col("Frequency").alias("frequency"),
        F.col("UnitCode").alias("unitcode"),
        F.col("Unit").alias("unit"),
        F.col("ValueFlagCode").alias("valueflagcode"),
        F.col("ValueFlag").alias("valueflag"),
        F.col("Value").alias("tradevalue"),
        slice_class.alias("slice_class"),
    )


def code_rows(merchandise: DataFrame, services: DataFrame, rules=SLICE_RULES) -> DataFrame:
    """Codes and year of every fact, repeats included: all that choice lists and year pickers need."""
    m = slice_rows(merchandise, rules_for("merchandise", rules))
    s = slice_rows(services, rules_for("services", rules))
    return m.unionByName(s).select("icode", "rcode", "pcode", "procode", parse_int(F.col("year")).alias("year"))


SERIES_PREFIX = ("icode", "rcode", "pcode")
# Rows that one task removes repeats from, sorts and measures, in some 300 MB.
ROWS_PER_TASK = 1 << 17
# Rows of a few codes and figures that one task groups, in some 200 MB.
NARROW_ROWS_PER_TASK = 1 << 20


def deal_narrow(rows: DataFrame, at_most: int, *keys: str) -> DataFrame:
    """Hash-partition narrow rows for a grouping by ``keys``; ``at_most`` is a bound on their number.

    Codes and years compress so well that by compressed size, as Spark would
    join partitions, millions of groups would meet in one task.
    """
    return rows.repartition(max(2, -(-at_most // NARROW_ROWS_PER_TASK)), *keys)


def needed_for(dealt: DataFrame, series: DataFrame, tasks: int) -> DataFrame:
    """Rows that the facts of the given series (icode, rcode, pcode, procode) are made from: their own and their flows' totals.

    ``dealt`` lies in ``tasks`` partitions by flow. The series are dealt in the
    same way, so that the join moves no row and sorts none.
    """
    wanted = series.repartition(tasks, *SERIES_PREFIX).groupBy(*SERIES_PREFIX).agg(F.collect_set("procode").alias("wanted"))
    is_total = F.col("procode").isin(sorted({r.total_code for r in SLICE_RULES}))
    found = dealt.join(wanted.hint("shuffle_hash"), [*SERIES_PREFIX])
    return found.where(is_total | F.array_contains("wanted", F.col("procode"))).drop("wanted")


def prepartition_series(sliced: DataFrame, rows: int | None = None, series: DataFrame | None = None) -> DataFrame:
    """Hash-partition on (icode, rcode, pcode), a prefix shared by both
    windows and by the fact key, so every later window reuses it.

    The number of partitions follows that of the rows, counted unless given.
    Their texts repeat so much that by compressed size, as Spark would join
    partitions, millions of rows would meet in one task. With ``series`` only
    rows that these need are kept.
    """
    rows = sliced.count() if rows is None else rows
    tasks = max(2, -(-rows // ROWS_PER_TASK))
    dealt = sliced.repartition(tasks, *SERIES_PREFIX)
    return dealt if series is None else needed_for(dealt, series, tasks)


def sliced_facts(rows: DataFrame, rules, series: DataFrame | None = None) -> DataFrame:
    """Distinct typed fact rows of ``slice_rows``, tagged with slice attributes.

    The one shuffle comes first. It spreads the parsing of values, and the
    removal of repeats and both windows find their rows already together.
    """
    typed = with_measure(prepartition_series(rows, series=series).withColumn("year", parse_int(F.col("year"))), "tradevalue", "tradevalue")
    return with_slice_attributes(typed.select(*FACT_BASE_COLUMNS, "slice_class").distinct(), rules)


def with_slice_attributes(rows: DataFrame, rules=SLICE_RULES) -> DataFrame:
    """Add what ``enrich`` needs to know about each row's slice, found by ``icode`` and ``slice_class``."""
    return rows.withColumns(
        {
            "total_code": _rule_case(rules, lambda r: r.total_code),
            "growth_digits": _rule_case(rules, lambda r: r.growth_digits),
            "share_digits": _rule_case(rules, lambda r: r.share_digits),
        }
    )


def enrich(sliced: DataFrame, keep: tuple[str, ...] = (), counts: Column | None = None) -> DataFrame:
    """Add growthrate and percentage to distinct, slice-tagged fact rows.

    Rows for which ``counts`` isn't true are nobody's previous year or total.
    ``keep`` names further columns of the result.
    """
    counts = F.lit(True) if counts is None else counts
    series = ["icode", "slice_class", "rcode", "pcode", "procode"]
    flow_year = ["icode", "slice_class", "rcode", "pcode", "year"]
    prev = Window.partitionBy(*series).orderBy("year").rangeBetween(-1, -1)
    same_year = Window.partitionBy(*flow_year)
    is_total = counts & (F.col("procode") == F.col("total_code"))
    with_divisors = sliced.select(
        "*",
        F.count(F.when(counts, F.lit(1))).over(prev).alias("_prev_n"),
        F.max(F.when(counts, F.col("tradevalue"))).over(prev).alias("_prev_v"),
        F.count(F.when(is_total, F.lit(1))).over(same_year).alias("_total_n"),
        F.max(F.when(is_total, F.col("tradevalue"))).over(same_year).alias("_total_v"),
    )
    year_known = F.col("year").isNotNull()
    divisors = with_divisors.select(
        *FACT_BASE_COLUMNS,
        *keep,
        "growth_digits",
        "share_digits",
        F.when(year_known & (F.col("_prev_n") == 1), F.col("_prev_v")).alias("_p"),
        F.when(year_known & (F.col("_total_n") == 1), F.col("_total_v")).alias("_t"),
    )
    growth = rounded_ratio(
        F.col("tradevalue"), F.col("_p"), F.col("growth_digits"), subtract=F.col("_p")
    )
    share = rounded_ratio(F.col("tradevalue"), F.col("_t"), F.col("share_digits"))
    return divisors.select(*FACT_BASE_COLUMNS, growth.alias("growthrate"), share.alias("percentage"), *keep)


def merchandise_trade(raw: DataFrame, rules=SLICE_RULES) -> DataFrame:
    """Export and import facts of the merchandise feed with growth and share."""
    mine = rules_for("merchandise", rules)
    return enrich(sliced_facts(slice_rows(raw, mine), mine))


def services_trade(raw: DataFrame, rules=SLICE_RULES) -> DataFrame:
    """The services slices with normalised codes, growth and share."""
    mine = rules_for("services", rules)
    return enrich(sliced_facts(slice_rows(raw, mine), mine))


def unenriched_facts(merchandise: DataFrame, services: DataFrame, rules=SLICE_RULES, series: DataFrame | None = None) -> DataFrame:
    """Distinct, slice-tagged fact rows of both feeds before the measures; with ``series`` only those that these need."""
    m = slice_rows(merchandise, rules_for("merchandise", rules))
    s = slice_rows(services, rules_for("services", rules))
    return sliced_facts(m.unionByName(s), rules, series)


def build_trade(merchandise: DataFrame, services: DataFrame, rules=SLICE_RULES, series: DataFrame | None = None) -> DataFrame:
    """The whole fact table: both feeds, one shuffle for repeats and both windows.

    With ``series`` (icode, rcode, pcode, procode) it holds all facts of these,
    as in the whole table, and totals of their flows, but few others.
    """
    return enrich(unenriched_facts(merchandise, services, rules, series))


def trade_series(
    trade: DataFrame,
    icode: str,
    rcode: str,
    pcode: str,
    procode: str,
    syear: int,
    eyear: int,
) -> DataFrame:
    """One series between two years, inclusive, by ascending year."""
    return (
        trade.where(
            (F.col("icode") == F.lit(icode))
            & (F.col("rcode") == F.lit(rcode))
            & (F.col("pcode") == F.lit(pcode))
            & (F.col("procode") == F.lit(procode))
            & F.col("year").between(F.lit(syear), F.lit(eyear))
        )
        .select("year", "tradevalue", "percentage", "growthrate")
        .orderBy(F.col("year").asc(), F.col("tradevalue").asc_nulls_last())
    )
