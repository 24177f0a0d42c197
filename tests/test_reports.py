"""Reports, revised deliveries and text loads with worked-out answers. All figures are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

import golden
from tradelake.operators import facts, reports
from tradelake.plans import warehouse
from tradelake.sources import feeds

FACT = "icode string, rcode string, pcode string, procode string, year int, tradevalue bigint, growthrate double"
LOWEST = -(2**63)


def economies(spark):
    rows = [("0", "World", True), ("1", "One", False), ("2", "Two", False), ("3", "Three", False), ("9", "Union", True)]
    return spark.createDataFrame(rows, "ecode string, ename string, is_group boolean")


def trade(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], FACT)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_economy_profile(spark):
    x, m = reports.EXPORTS, reports.IMPORTS
    facts_df = trade(spark, [
        (x, "1", "0", "TO", 2000, 10), (m, "1", "0", "TO", 2000, 4), (x, "1", "2", "TO", 2000, 5), (x, "1", "3", "TO", 2000, 5), (x, "1", "9", "TO", 2000, 9),
        (x, "2", "0", "TO", 2000, 10), (m, "2", "0", "TO", 2000, LOWEST), (m, "2", "1", "TO", 2000, LOWEST),
        (x, "3", "0", "TO", 2000, 7), (x, "9", "0", "TO", 2000, 99), (x, "3", "1", "TO", 2001, 7), (x, "3", "0", "AG", 2001, 7),
    ])
    assert rows(reports.economy_profile(facts_df, economies(spark))) == [
        ("1", 2000, "One", 10, 4, 6, 1, "2", None),
        ("2", 2000, "Two", 10, LOWEST, None, 1, None, "1"),
        ("3", 2000, "Three", 7, None, None, 3, None, None),
        ("9", 2000, "Union", 99, None, None, None, None, None),
    ]


def test_mirror_trade_keeps_one_sided_flows(spark):
    x, m = reports.EXPORTS, reports.IMPORTS
    facts_df = trade(spark, [
        (x, "1", "2", "TO", 2000, 10), (m, "2", "1", "TO", 2000, 12), (m, "1", "2", "TO", 2000, 3),
        (x, "1", "0", "TO", 2000, 50), (m, "9", "1", "TO", 2000, 50), (x, "2", "3", "AG", 2000, 0),
    ])
    assert rows(reports.mirror_trade(facts_df, economies(spark))) == [
        ("1", "2", "TO", 2000, 10, 12, -2), ("2", "1", "TO", 2000, None, 3, None), ("2", "3", "AG", 2000, 0, None, None)]


def test_services_long_series_prefers_the_current_manual(spark):
    facts_df = trade(spark, [
        ("ITS_CS_AX5", "1", "0", "S200", 2004, 1), ("ITS_CS_AX5", "1", "0", "S200", 2005, 2), ("ITS_CS_AX6", "1", "0", "S200", 2005, 3),
        ("ITS_CS_AX6", "1", "0", "S", 2005, 4), ("ITS_CS_AX6", "1", "0", "S", 2006, 5), ("ITS_CS_AX5", "1", "0", "S200", 2008, 6),
        ("ITS_CS_AX6", "1", "0", "SF", 2007, 9),
    ])
    got = rows(reports.services_long_series(facts_df).select("year", "icode", "procode", "tradevalue", "is_break"))
    assert got == [(2004, "ITS_CS_AX5", "S200", 1, False), (2005, "ITS_CS_AX6", "S", 4, True), (2006, "ITS_CS_AX6", "S", 5, False), (2008, "ITS_CS_AX5", "S200", 6, False)]


def fact_row(year, value, product="AG"):
    return golden.raw_row(("merchandise", "ITS_MTV_AX", "GOODS", "4", "0", product, year, value))


def delivery(spark, *raw):
    schema = ", ".join(f"`{c}` string" for c in feeds.RAW_COLUMNS)
    frame = spark.createDataFrame([tuple(r[c] for c in feeds.RAW_COLUMNS) for r in raw], schema)
    return facts.unenriched_facts(frame, frame.limit(0))


def test_revised_delivery_moves_growth_and_share(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = delivery(spark, fact_row("2000", "100", "TO"), fact_row("2000", "50"), fact_row("2001", "60"), fact_row("2002", "1"), fact_row("2002", "2"))
    later = delivery(spark, fact_row("2000", "40"), fact_row("2001", None), fact_row("2003", "7"))
    _, version = warehouse.fold_delivery(spark, first, target, onto=None)
    columns = ("procode", "year", "tradevalue", "growthrate", "percentage")
    expected = [("AG", 2000, 40, None, 0.4), ("AG", 2001, 60, 0.5, None), ("AG", 2003, 7, None, None), ("TO", 2000, 100, None, 1.0)]
    for _ in range(2):
        revised, version = warehouse.fold_delivery(spark, later, target, onto=version)
        assert rows(revised.select(*columns)) == expected
        reasons = rows(warehouse.Store(spark, target).read("quarantine", version=version).select("year", "reason"))
        assert reasons == [(2001, "missing_value"), (2002, "conflict"), (2002, "conflict")]


def test_text_feed_in_parts_and_broken_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(["Note", *feeds.RAW_COLUMNS])
    for part, name in enumerate(['" a, ""b"" "', '"two\nlines"']):
        fields = ["x"] * 21
        fields[5] = name
        with open(os.path.join(folder, f"part{part}.csv"), "w", newline="") as out:
            out.write(header + "\n" + ",".join(fields) + "\n")
    got = feeds.scan_text_feed(spark, folder, multiline=True).select("Reporter").collect()
    assert sorted(r[0] for r in got) == [' a, "b" ', "two\nlines"]
    with pytest.raises(Exception, match="(?i)malformed"):
        feeds.scan_text_feed(spark, folder, multiline=False).select("Reporter").collect()
