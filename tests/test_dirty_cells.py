"""Worked-out answers for values and names that once broke a load or an order."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradelake.functions.expressions import normalize_code, parse_measure
from tradelake.operators import catalog, facets, facts, profiling
from tradelake.sources.feeds import RAW_COLUMNS

SMALLEST = "-9223372036854775808"


def feed(spark, rows):
    """A made-up merchandise feed; rows give year, value and optionally product."""
    base = dict.fromkeys(RAW_COLUMNS) | {"IndicatorCode": "ITS_MTV_AX", "ReporterCode": "007", "PartnerCode": "0"}
    data = [{**base, "Year": y, "Value": v, "ProductCode": (p or ["TO"])[0]} for y, v, *p in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_smallest_integer_gets_growth_and_share(spark):
    got = facts.merchandise_trade(feed(spark, [("2000", "100"), ("2001", SMALLEST)])).orderBy("year").collect()
    assert [(r.rcode, r.tradevalue, r.percentage) for r in got] == [("7", 100, 1.0), ("7", int(SMALLEST), 1.0)]
    assert got[1].growthrate == (int(SMALLEST) - 100) / 100


def test_gaps_of_any_length_are_one_row(spark):
    rows = facts.merchandise_trade(feed(spark, [("2000", "1"), ("2003", "1"), ("2004", "1"), ("2000000000", "1")]))
    got = [(r.from_year, r.to_year) for r in facets.series_gaps(rows).orderBy("from_year").collect()]
    assert got == [(2001, 2002), (2005, 1999999999)]


def test_a_line_separator_is_part_of_the_text(spark):
    df = spark.createDataFrame([("57.5\u0085", "007\n"), ("57.5", "007")], "v string, c string")
    got = df.select(parse_measure(F.col("v")).alias("v"), normalize_code(F.col("c")).alias("c")).collect()
    assert [tuple(r) for r in got] == [(None, "007\n"), (57, "7")]


def test_values_as_read_include_the_empty_text(spark):
    df = spark.createDataFrame([("",), (None,), ("5",), ("5",)], "Value string")
    assert sorted(tuple(r) for r in profiling.parse_values(df, df).collect()) == [("", None), ("5", 5)]


def test_display_order_ignores_case_in_every_key(spark):
    rows = [("5", "Alpha"), ("3", "alpha"), ("4", "beta")]
    economies = spark.createDataFrame([(*r, True) for r in rows], "ecode string, ename string, is_reporter boolean")
    assert [r.ecode for r in catalog.list_reporters(economies).collect()] == ["3", "5", "4"]


def test_a_row_repeats_another_only_in_all_columns(spark):
    rows = feed(spark, [("2000", "1")] * 3)
    noted = rows.limit(2).withColumn("Note", F.lit("a")).unionByName(rows.limit(1).withColumn("Note", F.lit("b")))
    registry = spark.createDataFrame([(7,)], "ecode long")
    report = profiling.feed_reconciliation_report(rows, rows, registry, (noted, rows)).collect()
    assert {r.measure: r.value for r in report if "repeated" in r.measure} == {"merchandise_repeated_rows": 1, "services_repeated_rows": 2}


def test_rows_have_one_digest_only_if_all_their_texts_agree(spark):
    # Made-up rows that would be alike if their texts were simply joined.
    rows = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("-", None), ("1:a", "b"), ("a", "1:b"), ("a", "bc")]
    table = spark.createDataFrame(rows, "`a.b` string, c string")
    found = table.select(profiling.row_digest(table).alias("d")).collect()
    assert len({bytes(r.d) for r in found}) == len(set(rows)) and {len(r.d) for r in found} == {16}
