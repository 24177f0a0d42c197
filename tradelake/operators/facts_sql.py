"""Reference statements for the fact queries, written as self-joins.

They restate growth and share with explicit joins to the previous year and
to the slice total, so a test comparing them with the window plan checks
the two formulations against each other.
"""

from __future__ import annotations

from tradelake.functions.sql_fragments import RAW_CTES, sql_int, sql_measure, sql_norm, sql_ratio


def _facts_body(select_where: str, qualify: str | None = None) -> str:
    kept = f" QUALIFY {qualify}" if qualify else ""
    return f"""
WITH {RAW_CTES},
pm AS (
  SELECT IndicatorCode AS icode, {sql_norm('ReporterCode')} AS rcode, {sql_norm('PartnerCode')} AS pcode,
         ProductCode AS procode, {sql_int('Year')} AS year, Frequency AS frequency, UnitCode AS unitcode,
         Unit AS unit, ValueFlagCode AS valueflagcode, ValueFlag AS valueflag,
         {sql_measure('Value')} AS tradevalue, NULL::VARCHAR AS slice_class
  FROM rm WHERE IndicatorCode IN ('ITS_MTV_AX', 'ITS_MTV_AM')),
ps AS (
  SELECT IndicatorCode AS icode, {sql_norm('ReporterCode')} AS rcode, {sql_norm('PartnerCode')} AS pcode,
         ProductCode AS procode, {sql_int('Year')} AS year, Frequency AS frequency, UnitCode AS unitcode,
         Unit AS unit, ValueFlagCode AS valueflagcode, ValueFlag AS valueflag,
         {sql_measure('Value')} AS tradevalue, ProductClassificationCode AS slice_class
  FROM rs WHERE IndicatorCode IN ('ITS_CS_AM5', 'ITS_CS_AM6', 'ITS_CS_AX5', 'ITS_CS_AX6')
    AND ProductClassificationCode IN ('BOP5', 'BOP6')),
f0 AS (SELECT DISTINCT * FROM (SELECT * FROM pm UNION ALL SELECT * FROM ps)),
f AS (SELECT * FROM f0{kept}),
g AS (
  SELECT *, CASE WHEN slice_class = 'BOP5' THEN 'S200' WHEN slice_class = 'BOP6' THEN 'S' ELSE 'TO' END AS total_code,
         CASE WHEN icode = 'ITS_MTV_AX' THEN 4 ELSE 5 END AS gd
  FROM f),
prev AS (
  SELECT icode, slice_class, rcode, pcode, procode, year, count(*) AS n, max(tradevalue) AS v
  FROM f GROUP BY icode, slice_class, rcode, pcode, procode, year),
tot AS (
  SELECT icode, slice_class, rcode, pcode, year, count(*) AS n, max(tradevalue) AS v
  FROM g WHERE procode = total_code GROUP BY icode, slice_class, rcode, pcode, year),
trade AS (
  SELECT g.icode, g.rcode, g.pcode, g.procode, g.year, g.frequency, g.unitcode, g.unit,
         g.valueflagcode, g.valueflag, g.tradevalue,
         {sql_ratio('g.tradevalue::HUGEINT - p.v', 'p.v', 'g.gd')} AS growthrate,
         {sql_ratio('g.tradevalue', 't.v', '5')} AS percentage
  FROM g
  LEFT JOIN prev p ON p.icode = g.icode AND p.slice_class IS NOT DISTINCT FROM g.slice_class
    AND p.rcode = g.rcode AND p.pcode = g.pcode AND p.procode = g.procode AND p.year = g.year - 1 AND p.n = 1
  LEFT JOIN tot t ON t.icode = g.icode AND t.slice_class IS NOT DISTINCT FROM g.slice_class
    AND t.rcode = g.rcode AND t.pcode = g.pcode AND t.year = g.year AND t.n = 1)
{select_where}
"""


# The whole fact table with growth and share.
BUILD_TRADE_SQL = _facts_body("SELECT * FROM trade")

# Merchandise facts only.
MERCHANDISE_TRADE_SQL = _facts_body("SELECT * FROM trade WHERE icode IN ('ITS_MTV_AX', 'ITS_MTV_AM')")

# Services facts only.
SERVICES_TRADE_SQL = _facts_body(
    "SELECT * FROM trade WHERE icode NOT IN ('ITS_MTV_AX', 'ITS_MTV_AM')"
)


def trade_series_sql(icode: str, rcode: str, pcode: str, procode: str, syear: int, eyear: int) -> str:
    """One series of the fact table between two years."""
    return _facts_body(
        "SELECT year, tradevalue, percentage, growthrate FROM trade "
        f"WHERE icode = '{icode}' AND rcode = '{rcode}' AND pcode = '{pcode}' AND procode = '{procode}' "
        f"AND year BETWEEN {int(syear)} AND {int(eyear)} ORDER BY year, tradevalue"
    )


# Typed projection of every raw merchandise row.
PROJECT_MERCHANDISE_SQL = f"""
WITH {RAW_CTES}
SELECT IndicatorCode AS icode, ReporterCode AS rcode, PartnerCode AS pcode, ProductCode AS procode,
       {sql_int('Year')} AS year, Frequency AS frequency, UnitCode AS unitcode, Unit AS unit,
       ValueFlagCode AS valueflagcode, ValueFlag AS valueflag, {sql_measure('Value')} AS tradevalue
FROM rm
"""

# Typed projection of every raw services row, with its classification.
PROJECT_SERVICES_SQL = f"""
WITH {RAW_CTES}
SELECT IndicatorCode AS icode, ReporterCode AS rcode, PartnerCode AS pcode, ProductCode AS procode,
       {sql_int('Year')} AS year, Frequency AS frequency, UnitCode AS unitcode, Unit AS unit,
       ValueFlagCode AS valueflagcode, ValueFlag AS valueflag, {sql_measure('Value')} AS tradevalue,
       ProductClassificationCode AS clcode
FROM rs
"""

# Services rows of the eight indicator and classification slices.
FILTER_SERVICE_SLICES_SQL = (
    PROJECT_SERVICES_SQL
    + "WHERE IndicatorCode IN ('ITS_CS_AM5', 'ITS_CS_AM6', 'ITS_CS_AX5', 'ITS_CS_AX6') "
    "AND ProductClassificationCode IN ('BOP5', 'BOP6')"
)

# All-products exports of economy 5 to economy 12 over the whole year span.
TRADE_SERIES_SQL = trade_series_sql("ITS_MTV_AX", "5", "12", "TO", 1949, 2019)

_MISSING = " OR ".join(
    f"{c} IS NULL"
    for c in ("icode", "rcode", "pcode", "procode", "year", "frequency", "unitcode", "unit", "tradevalue")
)

# What a load keeps: complete rows whose key no other row has.
LOADED_ONLY = f"NOT ({_MISSING}) AND count(*) OVER (PARTITION BY icode, rcode, pcode, procode, year) = 1"

# Loaded facts of a load that sets aside incomplete and conflicting rows.
LOAD_WAREHOUSE_QUARANTINE_SQL = _facts_body("SELECT * FROM trade", qualify=LOADED_ONLY)
