"""Reports over the loaded facts: one row per fact key, dimensions alongside.

All of them take the fact table of a load that set bad rows aside, so a
key (icode, rcode, pcode, procode, year) has one row and every value is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators import facts

EXPORTS = "ITS_MTV_AX"
IMPORTS = "ITS_MTV_AM"
WORLD = "0"
ALL_PRODUCTS = "TO"

# Indicators of total services trade, under the older (5) and the current (6) manual.
SERVICES_FLOWS = {"ITS_CS_AX5": "exports", "ITS_CS_AX6": "exports", "ITS_CS_AM5": "imports", "ITS_CS_AM6": "imports"}
SERVICES_TOTALS = ("S", "S200")


def group_codes(economies: DataFrame, name: str) -> DataFrame:
    """Codes of groups of economies, a few hundred, which a join sends to the facts instead of shuffling those."""
    return F.broadcast(economies.where("is_group").select(F.col("ecode").alias(name)).distinct())


def economy_profile(trade: DataFrame, economies: DataFrame) -> DataFrame:
    """Each reporter's merchandise exports, imports, balance, export rank and main partners by year.

    World totals are looked up, never summed from partners. Groups of
    economies have a row but no rank, and are nobody's main partner.
    """
    groups = F.broadcast(group_codes(economies, "pcode").withColumn("partner_is_group", F.lit(True)))
    totals = trade.where((F.col("procode") == ALL_PRODUCTS) & F.col("icode").isin(EXPORTS, IMPORTS)).join(groups, "pcode", "left")
    # Complementing the value reverses its order without overflow, so the minimum is the largest value and then the lowest code.
    standing = F.struct(F.bitwise_not("tradevalue").alias("order"), "pcode")

    def world(icode: str) -> Column:
        return F.max(F.when((F.col("icode") == icode) & (F.col("pcode") == WORLD), F.col("tradevalue")))

    def main_partner(icode: str) -> Column:
        return F.min(F.when((F.col("icode") == icode) & F.col("partner_is_group").isNull(), standing))["pcode"]

    per_year = totals.groupBy(F.col("rcode").alias("ecode"), "year").agg(
        world(EXPORTS).alias("exports"),
        world(IMPORTS).alias("imports"),
        main_partner(EXPORTS).alias("main_export_partner"),
        main_partner(IMPORTS).alias("main_import_partner"),
    )
    names = economies.select("ecode", "ename", F.coalesce("is_group", F.lit(False)).alias("is_group"))
    named = per_year.where("exports IS NOT NULL OR imports IS NOT NULL").join(names, "ecode", "left")
    ranked = named.withColumn("ranked", ~F.coalesce("is_group", F.lit(False)) & F.col("exports").isNotNull())
    # One partition holds the economies of one year.
    rank = F.rank().over(Window.partitionBy("year", "ranked").orderBy(F.col("exports").desc()))
    return ranked.select(
        "ecode",
        "year",
        "ename",
        "exports",
        "imports",
        F.try_subtract("exports", "imports").alias("balance"),
        F.when(F.col("ranked"), rank.cast("long")).alias("export_rank"),
        "main_export_partner",
        "main_import_partner",
    )


def mirror_trade(trade: DataFrame, economies: DataFrame, at_most: int | None = None) -> DataFrame:
    """Exports as the exporter reports them beside the importer's figure for the same goods.

    A flow that only one side reports keeps its row; flows from or to groups
    of economies are left out. ``at_most`` is a bound on the number of facts,
    which are counted without it.
    """
    at_most = trade.count() if at_most is None else at_most
    exporting = F.col("icode") == EXPORTS
    accounts = trade.where(F.col("icode").isin(EXPORTS, IMPORTS)).select(
        F.when(exporting, F.col("rcode")).otherwise(F.col("pcode")).alias("exporter"),
        F.when(exporting, F.col("pcode")).otherwise(F.col("rcode")).alias("importer"),
        "procode",
        "year",
        F.when(exporting, F.col("tradevalue")).alias("exported"),
        F.when(~exporting, F.col("tradevalue")).alias("imported"),
    )
    for side in ("exporter", "importer"):
        accounts = accounts.join(group_codes(economies, side), side, "left_anti")
    key = ("exporter", "importer", "procode", "year")
    flows = facts.deal_narrow(accounts, at_most, *key).groupBy(*key).agg(
        F.max("exported").alias("exported"), F.max("imported").alias("imported")
    )
    return flows.withColumn("gap", F.try_subtract("exported", "imported"))


def services_long_series(trade: DataFrame) -> DataFrame:
    """One yearly series of total services trade per flow, reporter and partner.

    Where several totals exist for a year, the current manual's indicator
    wins, then its product code. Figures are those of the chosen fact;
    ``is_break`` marks a year whose series differs from that of the year before.
    """
    flow = F.create_map(*[F.lit(x) for pair in SERVICES_FLOWS.items() for x in pair])[F.col("icode")]
    preference = F.struct(~F.col("icode").endswith("6"), F.col("procode") != SERVICES_TOTALS[0])
    chosen = F.min_by(F.struct("icode", "procode", "tradevalue", "growthrate"), preference)
    totals = trade.where(F.col("icode").isin(*SERVICES_FLOWS) & F.col("procode").isin(*SERVICES_TOTALS))
    series = totals.groupBy(flow.alias("flow"), "rcode", "pcode", "year").agg(chosen.alias("fact"))
    series = series.select("flow", "rcode", "pcode", "year", "fact.*")
    year_before = Window.partitionBy("flow", "rcode", "pcode").orderBy("year").rangeBetween(-1, -1)
    changed = (F.first("icode").over(year_before) != F.col("icode")) | (F.first("procode").over(year_before) != F.col("procode"))
    return series.withColumn("is_break", F.coalesce(changed, F.lit(False)))
