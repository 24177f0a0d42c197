"""Measures that analysts derive from the loaded facts: specialisation, dependence, trends, centrality and suspect figures.

All of them take the fact table of a load that set bad rows aside, so a
key (icode, rcode, pcode, procode, year) has one row and every value is known.
Sums are exact decimals; only quotients are floating-point numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators import facts
from tradelake.operators.reports import ALL_PRODUCTS, EXPORTS, IMPORTS, WORLD, group_codes

SERIES = ("icode", "rcode", "pcode", "procode")


def _without_groups(trade: DataFrame, economies: DataFrame, *roles: str) -> DataFrame:
    """Leave out facts whose economy in one of the given roles is a group of economies."""
    for role in roles:
        trade = trade.join(group_codes(economies, role), role, "left_anti")
    return trade


def _ratio(part: Column, whole: Column) -> Column:
    """``part / whole``; NULL unless the whole is above 0."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double"))


def comparative_advantage(trade: DataFrame, economies: DataFrame) -> DataFrame:
    """How much more an economy exports of a product group than all economies do, by share of exports and year.

    An advantage above 1 means that the economy is specialised in the group.
    Product groups overlap, so shares don't add up to 1.
    """
    to_world = trade.where((F.col("icode") == EXPORTS) & (F.col("pcode") == WORLD))
    exports = _without_groups(to_world, economies, "rcode").select(F.col("rcode").alias("ecode"), "procode", "year", "tradevalue")

    def total(value: str, *within: str) -> Column:
        return F.max(F.when(F.col("procode") == ALL_PRODUCTS, F.col(value))).over(Window.partitionBy(*within))

    # One row per product group and year, whatever the number of facts.
    world = exports.groupBy("procode", "year").agg(F.sum(F.col("tradevalue").cast("decimal(20,0)")).alias("sold"))
    world = world.select("procode", "year", _ratio(F.col("sold"), total("sold", "year")).alias("world_share"))
    own = exports.withColumn("share", _ratio(F.col("tradevalue"), total("tradevalue", "ecode", "year")))
    return (
        own.where(F.col("procode") != ALL_PRODUCTS)
        .join(world, ["procode", "year"])
        .select(
            "ecode",
            "procode",
            "year",
            F.col("tradevalue").alias("exports"),
            "share",
            "world_share",
            _ratio(F.col("share"), F.col("world_share")).alias("advantage"),
        )
    )


def supply_dependence(trade: DataFrame, economies: DataFrame, at_most: int | None = None) -> DataFrame:
    """How far an economy's imports of a product group come from few suppliers, by year.

    ``concentration`` is the sum of the suppliers' squared shares: 1 for a
    single supplier. Shares are of what the suppliers sold together, because
    the reported total may be missing. Of equal suppliers the lowest code is
    the main one. ``at_most`` is a bound on the number of facts, which are
    counted without it.
    """
    at_most = trade.count() if at_most is None else at_most
    imports = trade.where((F.col("icode") == IMPORTS) & (F.col("tradevalue") > 0) & (F.col("pcode") != F.col("rcode")))
    value = F.col("tradevalue").cast("double")
    purchases = _without_groups(imports, economies, "pcode").select("rcode", "pcode", "procode", "year", "tradevalue")
    bought = (
        facts.deal_narrow(purchases, at_most, "rcode", "procode", "year")
        .groupBy(F.col("rcode").alias("ecode"), "procode", "year")
        .agg(
            F.count("*").alias("suppliers"),
            F.min(F.struct((-F.col("tradevalue")).alias("order"), "pcode")).alias("main"),
            F.sum(F.col("tradevalue").cast("decimal(20,0)")).cast("double").alias("total"),
            F.sum(value * value).alias("squares"),
        )
    )
    return bought.select(
        "ecode",
        "procode",
        "year",
        "suppliers",
        F.col("main.pcode").alias("main_supplier"),
        (-F.col("main.order") / F.col("total")).alias("main_share"),
        (F.col("squares") / (F.col("total") * F.col("total"))).alias("concentration"),
    )


def trend_growth(trade: DataFrame, syear: int, eyear: int) -> DataFrame:
    """Average yearly growth of every series between two years, from the slope of its logarithms.

    A factor of 1.05 means 5 % growth a year. Values of 0 or less have no
    logarithm and are left out; with fewer than two others there is no trend.
    """
    used = F.when(F.col("tradevalue") > 0, F.col("year"))
    slope = F.regr_slope(F.log(F.when(F.col("tradevalue") > 0, F.col("tradevalue").cast("double"))), F.col("year").cast("double"))
    trends = (
        trade.where(F.col("year").between(syear, eyear))
        .groupBy(*SERIES)
        .agg(F.count(used).alias("n_years"), F.min(used).alias("first_year"), F.max(used).alias("last_year"), F.exp(slope).alias("factor"))
    )
    return trends.select(*SERIES, "n_years", "first_year", "last_year", F.when(F.col("n_years") > 1, F.col("factor")).alias("growth_factor"))


def suspect_values(trade: DataFrame, k: int = 10) -> DataFrame:
    """Figures that look wrong, one row per fact and reason.

    ``negative``: below 0. ``spike`` and ``drop``: at least ``k`` times, or at
    most a ``k``-th of, both neighbours in the series, across gaps between
    years. ``above_total``: more than the total that it is a part of.
    """
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    figures = trade.select(*SERIES, "year", "tradevalue", F.lag("tradevalue").over(by_year).alias("previous"), F.lead("tradevalue").over(by_year).alias("next"), "percentage")
    value, previous, later = (F.col(c).cast("decimal(20,0)") for c in ("tradevalue", "previous", "next"))
    times = F.lit(k).cast("decimal(10,0)")
    known = (previous > 0) & (later > 0)
    reasons = {
        "negative": value < 0,
        "spike": known & (value >= times * previous) & (value >= times * later),
        "drop": known & (value >= 0) & (times * value <= previous) & (times * value <= later),
        "above_total": F.col("percentage") > 1,
    }
    found = F.array_compact(F.array(*(F.when(applies, F.lit(name)) for name, applies in reasons.items())))
    return figures.withColumn("reason", F.explode(found)).select(*SERIES, "year", "reason", "tradevalue", "previous", "next", "percentage")


def _centralities(sales: pd.DataFrame, damping: float) -> pd.DataFrame:
    """Centralities of one year's economies, by repeated passing on until what is still missing can't matter."""
    codes, at = np.unique(np.concatenate([sales["seller"], sales["buyer"]]).astype(str), return_inverse=True)
    n, (seller, buyer) = len(codes), np.split(at, 2)
    value = sales["tradevalue"].to_numpy(np.float64)
    bought = np.bincount(buyer, value, n)
    share, buys_nothing = value / bought[buyer], bought == 0
    central, change = np.full(n, 1 / n), 1.0
    # What later steps can still change is at most change * damping / (1 - damping), and no value is below (1 - damping) / n.
    while change * damping / (1 - damping) > 1e-8 * (1 - damping) / n:
        passed_on = np.bincount(seller, central[buyer] * share, n) + central[buys_nothing].sum() / n
        new = (1 - damping) / n + damping * passed_on
        central, change = new, np.abs(new - central).sum()
    return pd.DataFrame({"year": sales["year"].iloc[0], "ecode": codes, "centrality": central})


def trade_centrality(trade: DataFrame, economies: DataFrame, damping: float = 0.85) -> DataFrame:
    """How central each economy is as a supplier by year, where sales to central economies count for more.

    Every economy passes its centrality on to its suppliers, by their share of
    its purchases; one that buys from nobody passes it on to all alike. A
    year's centralities add up to 1, and each is within a millionth of the
    exact solution. Years are solved side by side: one holds at most one row
    per pair of economies, however large the feeds are.
    """
    sales = trade.where(
        (F.col("icode") == EXPORTS) & (F.col("procode") == ALL_PRODUCTS) & (F.col("tradevalue") > 0) & (F.col("pcode") != F.col("rcode"))
    )
    sales = _without_groups(sales, economies, "rcode", "pcode").select("year", F.col("rcode").alias("seller"), F.col("pcode").alias("buyer"), "tradevalue")
    return sales.groupBy("year").applyInPandas(lambda one_year: _centralities(one_year, damping), "year int, ecode string, centrality double")
