"""Hand-worked facts, dimensions and search answers over the golden feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from tradelake.operators import dimensions, facets, facts


@pytest.fixture(scope="module")
def feeds(spark):
    return golden.feed(spark, "merchandise"), golden.feed(spark, "services")


@pytest.fixture(scope="module")
def dims(spark, feeds):
    m, s = feeds
    return (
        dimensions.build_economies(m, s, golden.groups(spark)),
        dimensions.build_indicators(m, s),
        dimensions.build_products(m, s),
    )


@pytest.fixture(scope="module")
def trade(feeds):
    return facts.build_trade(*feeds)


def test_fact_measures(trade):
    got = sorted(
        (
            tuple(r)
            for r in trade.select(
                "icode", "rcode", "pcode", "procode", "year", "tradevalue", "growthrate", "percentage"
            ).collect()
        ),
        key=repr,
    )
    assert got == golden.expected_facts()


def test_dimension_sizes_and_flags(dims):
    economies, indicators, products = dims
    assert indicators.count() == 5
    assert products.count() == 6
    rows = {r["ecode"]: r for r in economies.collect()}
    assert sorted(rows) == ["0", "4", "8", "EU1"]
    assert (rows["4"]["ename"], rows["4"]["iso3a"], rows["4"]["is_reporter"], rows["4"]["is_partner"]) == (
        "Alphaland", "ALP", True, False)
    assert (rows["0"]["is_group"], rows["0"]["is_region"], rows["0"]["is_partner"]) == (True, False, True)
    assert (rows["EU1"]["is_group"], rows["EU1"]["is_region"]) == (True, True)


def test_reporters_by_type_cases(dims, trade):
    economies = dims[0]

    def codes(kind, partner):
        return sorted(r["ecode"] for r in facets.reporters_by_type(economies, trade, kind, partner).collect())

    assert codes(1, None) == ["0", "EU1"]
    assert codes(None, "EU1") == ["8"]
    assert codes(0, "0") == ["4"]
    assert codes(None, None) == []
    assert codes(7, None) == []


REQUESTS = [
    # id, text, form fields (rid, pid, icode, procode, syear, eyear); made-up searches.
    (1, "alp; WORLD; its_mtv_ax; ag", ()),
    (2, "AG;2001;4;ITS_MTV_AX;2000;0", ()),
    (3, "4;0;ITS_MTV_AX;AG;2001", ("-1", "-1", "-1", "-1", "-1", "2003")),
    (4, "World;ALP;ITS_MTV_AX;AG", ()),
    (5, "ALP", ("8", "0", "ITS_MTV_AM", "TO", "-1", "-1")),
    (6, None, ("4", "0", "ITS_MTV_AX", "AG", "2001", "-1")),
    (7, "", ("4", "0", "ITS_MTV_AX", "AG", "2003", "2000")),
    (8, "4;0;BET;;junk;2020;ITS_CS_AX6;sf", ()),
    (9, "004", ()),
    (10, "ALP;ITS_MTV_AX;AG", ()),
    (11, "ALP;World", ()),
    (12, "ALP;World;ITS_MTV_AX", ()),
    (13, "\t4 ; 0\u3000; ITS_MTV_AX ;AG;2000;2001;1999", (None, None, None, None, None, None)),
]

EXPECTED = {
    1: ("4", "0", "ITS_MTV_AX", "AG", 1949, 2019, 3, None),
    2: ("4", "0", "ITS_MTV_AX", "AG", 2000, 2001, 2, None),
    3: ("4", "0", "ITS_MTV_AX", "AG", 2001, 2001, 1, None),
    4: ("0", "4", "ITS_MTV_AX", "AG", 1949, 2019, 0, None),
    5: ("4", "0", "ITS_MTV_AM", "TO", 1949, 2019, 2, None),
    6: ("4", "0", "ITS_MTV_AX", "AG", 2001, 2019, 2, None),
    7: ("4", "0", "ITS_MTV_AX", "AG", 2003, 2000, 0, None),
    8: ("4", "0", "ITS_CS_AX6", "SF", 1949, 2019, 2, None),
    9: (None, None, None, None, None, None, 0, "missing_reporter"),
    10: (None, None, None, None, None, None, 0, "missing_partner"),
    11: (None, None, None, None, None, None, 0, "missing_indicator"),
    12: (None, None, None, None, None, None, 0, "missing_category"),
    13: ("4", "0", "ITS_MTV_AX", "AG", 2000, 2001, 2, None),
}


@pytest.fixture(scope="module")
def requests(spark):
    rows = []
    for rid, text, form in REQUESTS:
        form = form or ("-1",) * 6
        rows.append((rid, text, *form))
    return spark.createDataFrame(
        rows,
        "request_id bigint, text string, rid string, pid string, icode string, procode string, "
        "syear string, eyear string",
    )


def test_measures_ignore_order_partitioning_and_repeats(spark, feeds, trade):
    m, s = feeds
    shuffled_m = m.unionByName(m).repartition(7).orderBy(F.rand(3))
    shuffled_s = s.unionByName(s.limit(3)).repartition(5)
    again = facts.build_trade(shuffled_m, shuffled_s)
    cols = trade.columns
    assert sorted(map(tuple, again.select(cols).collect()), key=repr) == sorted(
        map(tuple, trade.collect()), key=repr
    )
    assert again.count() == trade.count() == len(golden.expected_facts())
