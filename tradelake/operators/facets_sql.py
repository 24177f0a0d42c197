"""Reference statements for the filter-screen facets and load summaries."""

from __future__ import annotations

from tradelake.operators.dimensions_sql import DIM_CTES
from tradelake.operators.facts_sql import _facts_body


def with_trade(select: str, dims: bool = False) -> str:
    """A statement over the fact table (CTE trade) and, optionally, the dimensions."""
    return _facts_body((f", {DIM_CTES} " if dims else " ") + select)


def _facet(keys: str, code: str, out: str) -> str:
    return (
        f"SELECT {keys}, list_sort(list(DISTINCT {code})) AS {out} FROM trade "
        f"WHERE {code} IS NOT NULL GROUP BY {keys}"
    )


# Partners per reporter.
PARTNERS_OF_SQL = with_trade(_facet("rcode", "pcode", "partners"))
# Indicators per reporter and partner.
INDICATORS_OF_SQL = with_trade(_facet("rcode, pcode", "icode", "indicators"))
# Products per reporter, partner and indicator.
PRODUCTS_OF_SQL = with_trade(_facet("rcode, pcode, icode", "procode", "products"))
# Products per indicator.
PRODUCTS_OF_INDICATOR_SQL = with_trade(_facet("icode", "procode", "products"))
# Reporters per partner.
REPORTERS_OF_SQL = with_trade(_facet("pcode", "rcode", "reporters"))

# All facets as JSON code arrays.
FACET_REFRESH_SQL = with_trade(
    """SELECT 'partners' AS facet, rcode AS selection, to_json(list_sort(list(DISTINCT pcode)))::VARCHAR AS codes
         FROM trade GROUP BY rcode
       UNION ALL SELECT 'indicators', rcode || '|' || pcode, to_json(list_sort(list(DISTINCT icode)))::VARCHAR
         FROM trade GROUP BY rcode, pcode
       UNION ALL SELECT 'products', rcode || '|' || pcode || '|' || icode, to_json(list_sort(list(DISTINCT procode)))::VARCHAR
         FROM trade GROUP BY rcode, pcode, icode
       UNION ALL SELECT 'products_any', icode, to_json(list_sort(list(DISTINCT procode)))::VARCHAR
         FROM trade GROUP BY icode
       UNION ALL SELECT 'reporters', pcode, to_json(list_sort(list(DISTINCT rcode)))::VARCHAR
         FROM trade GROUP BY pcode"""
)

# Earliest and latest fact year.
YEAR_BOUNDS_SQL = with_trade("SELECT min(year) AS min_year, max(year) AS max_year FROM trade")

# Every year between the bounds.
YEAR_OPTIONS_SQL = with_trade(
    """SELECT CAST(y AS INTEGER) AS year FROM (SELECT min(year) AS lo, max(year) AS hi FROM trade) b,
       range(b.lo, b.hi + 1) t(y)"""
)

# Fact rows per indicator and in total.
FACT_ROW_COUNT_SQL = with_trade(
    "SELECT icode, count(*) AS rows FROM trade GROUP BY icode UNION ALL SELECT NULL, count(*) FROM trade"
)


def reporters_by_type_sql(kind: int | None, partner: str | None) -> str:
    """Reporter choices for a kind and a partner, either optional."""
    kinds = {0: "NOT is_group", 1: "is_group", 2: "is_region"}
    sets = []
    if kind is not None:
        cond = kinds.get(kind, "false")
        sets.append(f"SELECT ecode FROM economies WHERE {cond}")
    if partner is not None:
        sets.append(f"SELECT rcode FROM trade WHERE pcode = '{partner}'")
    if not sets:
        return with_trade("SELECT ecode FROM economies WHERE false", dims=True)
    return with_trade("SELECT DISTINCT ecode FROM (" + " INTERSECT ".join(sets) + ") s(ecode)", dims=True)


# Labels of every code the fact table uses.
LOOKUP_LABELS_SQL = with_trade(
    """, el AS (SELECT ecode AS code, min(ename) AS label FROM economies GROUP BY ecode),
       il AS (SELECT icode AS code, min(indicator) AS label FROM indicators GROUP BY icode),
       pl AS (SELECT procode AS code, min(product) AS label FROM products GROUP BY procode)
    SELECT 'economy' AS kind, c.code, el.label FROM
      (SELECT rcode AS code FROM trade UNION SELECT pcode FROM trade) c LEFT JOIN el ON el.code = c.code
    UNION ALL SELECT 'indicator', c.code, il.label FROM (SELECT DISTINCT icode AS code FROM trade) c
      LEFT JOIN il ON il.code = c.code
    UNION ALL SELECT 'product', c.code, pl.label FROM (SELECT DISTINCT procode AS code FROM trade) c
      LEFT JOIN pl ON pl.code = c.code""",
    dims=True,
)

# Ordinary economies that report trade with the world.
REPORTERS_BY_TYPE_SQL = reporters_by_type_sql(0, "0")

# Series with missing years between their first and last year.
SERIES_GAPS_SQL = with_trade(
    """SELECT icode, rcode, pcode, procode, year + 1 AS from_year, following - 1 AS to_year
       FROM (SELECT *, lead(year) OVER (PARTITION BY icode, rcode, pcode, procode ORDER BY year) AS following
             FROM (SELECT DISTINCT icode, rcode, pcode, procode, year FROM trade WHERE year IS NOT NULL))
       WHERE following > year + 1"""
)
