"""Derived measures on small made-up facts with worked-out answers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tradelake.operators import analysis

FACT = "icode string, rcode string, pcode string, procode string, year int, tradevalue bigint, percentage double"
X, M = analysis.EXPORTS, analysis.IMPORTS
LARGEST = 2**63 - 1


@pytest.fixture(scope="module")
def economies(spark):
    rows = [("0", True), ("1", False), ("2", False), ("3", None), ("9", True)]
    return spark.createDataFrame(rows, "ecode string, is_group boolean")


def trade(spark, rows):
    return spark.createDataFrame([r if len(r) == 7 else (*r, None) for r in rows], FACT)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_comparative_advantage(spark, economies):
    got = analysis.comparative_advantage(trade(spark, [
        (X, "1", "0", "TO", 2000, 100), (X, "1", "0", "AG", 2000, 50), (X, "2", "0", "TO", 2000, 300), (X, "2", "0", "AG", 2000, 50),
        (X, "9", "0", "AG", 2000, 999), (X, "1", "2", "AG", 2000, 999), (M, "1", "0", "AG", 2000, 999),
        (X, "3", "0", "AG", 2001, 5), (X, "3", "0", "MA", 2002, LARGEST), (X, "2", "0", "MA", 2002, LARGEST), (X, "3", "0", "TO", 2002, LARGEST), (X, "2", "0", "TO", 2002, 0),
    ]), economies)
    assert rows(got) == [
        ("1", "AG", 2000, 50, 0.5, 0.25, 2.0), ("2", "AG", 2000, 50, 50 / 300, 0.25, 50 / 300 / 0.25),
        ("2", "MA", 2002, LARGEST, None, 2.0, None), ("3", "AG", 2001, 5, None, None, None), ("3", "MA", 2002, LARGEST, 1.0, 2.0, 0.5)]


def test_supply_dependence(spark, economies):
    got = analysis.supply_dependence(trade(spark, [
        (M, "1", "2", "AG", 2000, 30), (M, "1", "3", "AG", 2000, 30), (M, "1", "4", "AG", 2000, 40), (M, "1", "0", "AG", 2000, 999),
        (M, "1", "1", "AG", 2000, 999), (M, "1", "5", "AG", 2000, 0), (M, "9", "3", "TO", 2000, LARGEST), (M, "2", "3", "TO", 2000, 7), (M, "2", "1", "TO", 2000, 7),
    ]), economies)
    found = {r.ecode: r for r in got.collect()}
    assert {k: tuple(r)[1:6] for k, r in found.items()} == {"1": ("AG", 2000, 3, "4", 0.4), "2": ("TO", 2000, 2, "1", 0.5), "9": ("TO", 2000, 1, "3", 1.0)}
    assert {k: r.concentration for k, r in found.items()} == pytest.approx({"1": 0.34, "2": 0.5, "9": 1.0})


def test_trend_growth(spark):
    series = {"grows": [(2000, 100), (2001, 200), (2004, 1600)], "flat": [(2000, 5), (2009, 5), (2010, 5)], "once": [(2000, 5), (2001, 0)], "never": [(2000, -5)], "later": [(2020, 1)]}
    facts = trade(spark, [(X, "1", "0", name, year, value) for name, points in series.items() for year, value in points])
    got = {r[0]: r[1:] for r in rows(analysis.trend_growth(facts, 1949, 2019), "procode", "n_years", "first_year", "last_year", "growth_factor")}
    assert got.pop("grows") == (3, 2000, 2004, pytest.approx(2))
    assert got.pop("flat") == (3, 2000, 2010, pytest.approx(1))
    assert got == {"once": (1, 2000, 2000, None), "never": (0, None, None, None)}


def test_suspect_values(spark):
    series = {"a": [(2000, 5), (2001, 50), (2005, 5)], "b": [(2000, 5), (2001, 49), (2005, 5)], "c": [(2000, 10), (2001, 0), (2002, 10), (2003, -1)], "d": [(2000, LARGEST), (2001, LARGEST // 10), (2002, LARGEST)], "e": [(2000, LARGEST), (2001, LARGEST // 10 + 1), (2002, LARGEST)]}
    facts = [(X, "1", "0", name, year, value) for name, points in series.items() for year, value in points]
    got = analysis.suspect_values(trade(spark, [*facts, (X, "1", "0", "f", 2000, -2, 1.5), (X, "1", "0", "g", 2000, 2, 1.0)]))
    assert rows(got, "procode", "year", "reason", "previous", "next") == [
        ("a", 2001, "spike", 5, 5), ("c", 2001, "drop", 10, 10), ("c", 2003, "negative", 10, None), ("d", 2001, "drop", LARGEST, LARGEST),
        ("f", 2000, "above_total", None, None), ("f", 2000, "negative", None, None)]


def test_centrality_solves_the_equations_of_each_year(spark, economies):
    r = random.Random(4)
    codes = [str(100 + i) for i in range(12)]
    # The last economy buys nothing.
    flows = {(y, s, b): r.choice([1, 1000, 10**12]) for y in (2000, 2001) for s in codes for b in codes[:-1] if s != b and r.random() < 0.4}
    facts = [(X, s, b, "TO", y, v) for (y, s, b), v in flows.items()]
    ignored = [(X, "100", "0", "TO", 2000, 9), (X, "100", "100", "TO", 2000, 9), (X, "100", "101", "AG", 2000, 9), (X, "100", "777", "TO", 2000, 0)]
    got = {(x.year, x.ecode): x.centrality for x in analysis.trade_centrality(trade(spark, facts + ignored), economies).collect()}
    want = {}
    for year in (2000, 2001):
        present = sorted({c for y, s, b in flows if y == year for c in (s, b)})
        n = len(present)
        sold = np.array([[flows.get((year, s, b), 0) for b in present] for s in present], float)
        passed = np.where(sold.sum(0) > 0, sold / np.maximum(sold.sum(0), 1), 1 / n)
        want |= zip([(year, c) for c in present], np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)))
    assert got == pytest.approx(want, rel=1e-6)


def test_no_facts_give_no_rows(spark, economies):
    none = trade(spark, [(X, "1", "0", "TO", 2000, 1)]).where("year < 0")
    for measure in (analysis.comparative_advantage, analysis.supply_dependence, analysis.trade_centrality):
        assert measure(none, economies).count() == 0
    assert analysis.trend_growth(none, 1949, 2019).count() == 0 and analysis.suspect_values(none).count() == 0
