"""Reference statements for the warehouse checks."""

from __future__ import annotations

from tradelake.operators.facets_sql import with_trade

_UNIQUE = """
uq AS (
  SELECT 'indicators' AS table_name, 'icode' AS key_columns, coalesce(icode, '') AS key_value, count(*) AS n
    FROM indicators GROUP BY icode HAVING count(*) > 1
  UNION ALL SELECT 'products', 'procode', coalesce(procode, ''), count(*) FROM products GROUP BY procode HAVING count(*) > 1
  UNION ALL SELECT 'economies', 'ecode', coalesce(ecode, ''), count(*) FROM economies GROUP BY ecode HAVING count(*) > 1
  UNION ALL SELECT 'economies', 'ename', coalesce(ename, ''), count(*) FROM economies GROUP BY ename HAVING count(*) > 1
  UNION ALL SELECT 'trade', 'icode,rcode,pcode,procode,year',
    concat_ws('|', coalesce(icode, ''), coalesce(rcode, ''), coalesce(pcode, ''), coalesce(procode, ''),
              coalesce(CAST(year AS VARCHAR), '')), count(*)
    FROM trade GROUP BY icode, rcode, pcode, procode, year HAVING count(*) > 1)
"""

_NOT_NULL = """
nn AS (
  SELECT 'indicators' AS table_name, c AS column_name, n AS nulls FROM (
    SELECT count(*) - count(icode) AS icode, count(*) - count(category) AS category FROM indicators)
    UNPIVOT (n FOR c IN (icode, category))
  UNION ALL SELECT 'products', c, n FROM (
    SELECT count(*) - count(procode) AS procode, count(*) - count(product) AS product,
           count(*) - count(classification_code) AS classification_code FROM products)
    UNPIVOT (n FOR c IN (procode, product, classification_code))
  UNION ALL SELECT 'economies', c, n FROM (
    SELECT count(*) - count(ecode) AS ecode, count(*) - count(ename) AS ename,
           count(*) - count(is_reporter) AS is_reporter, count(*) - count(is_partner) AS is_partner,
           count(*) - count(is_region) AS is_region, count(*) - count(is_group) AS is_group FROM economies)
    UNPIVOT (n FOR c IN (ecode, ename, is_reporter, is_partner, is_region, is_group))
  UNION ALL SELECT 'trade', c, n FROM (
    SELECT count(*) - count(icode) AS icode, count(*) - count(rcode) AS rcode, count(*) - count(pcode) AS pcode,
           count(*) - count(procode) AS procode, count(*) - count(year) AS year,
           count(*) - count(frequency) AS frequency, count(*) - count(unitcode) AS unitcode,
           count(*) - count(unit) AS unit, count(*) - count(tradevalue) AS tradevalue FROM trade)
    UNPIVOT (n FOR c IN (icode, rcode, pcode, procode, year, frequency, unitcode, unit, tradevalue)))
"""

_FOREIGN = """
fk AS (
  SELECT 'icode' AS column_name, icode AS code, count(*) AS n FROM trade
    WHERE icode IS NOT NULL AND icode NOT IN (SELECT icode FROM indicators WHERE icode IS NOT NULL) GROUP BY icode
  UNION ALL SELECT 'rcode', rcode, count(*) FROM trade
    WHERE rcode IS NOT NULL AND rcode NOT IN (SELECT ecode FROM economies WHERE ecode IS NOT NULL) GROUP BY rcode
  UNION ALL SELECT 'pcode', pcode, count(*) FROM trade
    WHERE pcode IS NOT NULL AND pcode NOT IN (SELECT ecode FROM economies WHERE ecode IS NOT NULL) GROUP BY pcode
  UNION ALL SELECT 'procode', procode, count(*) FROM trade
    WHERE procode IS NOT NULL AND procode NOT IN (SELECT procode FROM products WHERE procode IS NOT NULL) GROUP BY procode)
"""


def _width(table: str, col: str, limit: int) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'width' AS rule, count(*) AS n "
        f"FROM {table} WHERE length({col}) > {limit}"
    )


_WIDTHS = {
    "indicators": {"icode": 10, "category": 60, "indicator": 100},
    "products": {"procode": 10, "product": 70, "classification_code": 10, "classification": 70},
    "economies": {"ecode": 5, "ename": 100, "iso3a": 6},
    "trade": {"icode": 10, "rcode": 5, "pcode": 5, "procode": 10, "frequency": 6, "unitcode": 5,
              "unit": 20, "valueflagcode": 5, "valueflag": 20},
}

_DOMAIN = (
    "dm AS (SELECT * FROM ("
    + " UNION ALL ".join(_width(t, c, n) for t, cols in _WIDTHS.items() for c, n in cols.items())
    + " UNION ALL SELECT 'trade', 'year', 'range', count(*) FROM trade WHERE year < 1951 OR year > 2049"
    + " UNION ALL SELECT 'trade', 'tradevalue', 'range', count(*) FROM trade"
    + " WHERE tradevalue < -2147483648 OR tradevalue > 2147483647"
    + " UNION ALL SELECT 'trade', 'growthrate', 'range', count(*) FROM trade"
    + " WHERE growthrate < -9999.9999 OR growthrate > 9999.9999"
    + ") WHERE n > 0)"
)


def _checks(select: str) -> str:
    return with_trade(f", {_UNIQUE}, {_NOT_NULL}, {_FOREIGN}, {_DOMAIN} {select}", dims=True)


# Repeated key values of the four tables.
CHECK_UNIQUE_SQL = _checks("SELECT table_name, key_columns, key_value, n FROM uq")

# NULL counts of the required columns.
CHECK_NOT_NULL_SQL = _checks("SELECT table_name, column_name, nulls FROM nn")

# Fact codes missing from their dimension.
CHECK_FOREIGN_KEYS_SQL = _checks("SELECT column_name, code, n FROM fk")

# Width and range breaches.
CHECK_DOMAINS_SQL = _checks("SELECT table_name, column_name, rule, n FROM dm")

# All findings in one report.
QUALITY_REPORT_SQL = _checks(
    """SELECT 'unique' AS "check", table_name, key_columns AS column_name, count(*) AS n FROM uq GROUP BY table_name, key_columns
    UNION ALL SELECT 'not_null', table_name, column_name, nulls FROM nn WHERE nulls > 0
    UNION ALL SELECT 'foreign_key', 'trade', column_name, sum(n)::BIGINT FROM fk GROUP BY column_name
    UNION ALL SELECT rule, table_name, column_name, n FROM dm"""
)

# Findings that stop a load: keys, required values and references.
LOAD_WAREHOUSE_SQL = _checks(
    """SELECT 'unique' AS "check", table_name, key_columns AS column_name, count(*) AS n FROM uq GROUP BY table_name, key_columns
    UNION ALL SELECT 'not_null', table_name, column_name, nulls FROM nn
      WHERE nulls > 0 AND column_name NOT IN ('is_reporter', 'is_partner', 'is_region', 'is_group')
    UNION ALL SELECT 'foreign_key', 'trade', column_name, sum(n)::BIGINT FROM fk GROUP BY column_name"""
)
