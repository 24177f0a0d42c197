"""Reference statements for the measures derived from the loaded facts."""

from __future__ import annotations

from tradelake.operators.dimensions_sql import BUILD_ECONOMIES_SQL
from tradelake.operators.facts_sql import LOAD_WAREHOUSE_QUARANTINE_SQL

_LOADED = f"""WITH loaded AS ({LOAD_WAREHOUSE_QUARANTINE_SQL}),
groups AS (SELECT ecode FROM ({BUILD_ECONOMIES_SQL}) WHERE is_group)"""

# Share of a product group in an economy's exports against its share in all exports.
COMPARATIVE_ADVANTAGE_SQL = f"""{_LOADED},
x AS (SELECT * FROM loaded WHERE icode = 'ITS_MTV_AX' AND pcode = '0' AND rcode NOT IN (SELECT ecode FROM groups)),
w AS (SELECT procode, year, sum(tradevalue::HUGEINT) AS v FROM x GROUP BY ALL),
s AS (
  SELECT x.rcode AS ecode, x.procode, x.year, x.tradevalue AS exports,
         CASE WHEN t.tradevalue > 0 THEN x.tradevalue::DOUBLE / t.tradevalue END AS share,
         CASE WHEN wt.v > 0 THEN w.v::DOUBLE / wt.v::DOUBLE END AS world_share
  FROM x JOIN w USING (procode, year)
  LEFT JOIN x t ON t.rcode = x.rcode AND t.year = x.year AND t.procode = 'TO'
  LEFT JOIN w wt ON wt.year = x.year AND wt.procode = 'TO'
  WHERE x.procode <> 'TO')
SELECT *, CASE WHEN world_share > 0 THEN share / world_share END AS advantage FROM s
"""

# Number of suppliers, the main one and the concentration of imports.
SUPPLY_DEPENDENCE_SQL = f"""{_LOADED},
m AS (
  SELECT rcode AS ecode, procode, year, pcode, tradevalue,
         tradevalue / sum(tradevalue::HUGEINT) OVER (PARTITION BY rcode, procode, year)::DOUBLE AS share
  FROM loaded WHERE icode = 'ITS_MTV_AM' AND tradevalue > 0 AND pcode <> rcode AND pcode NOT IN (SELECT ecode FROM groups))
SELECT ecode, procode, year, count(*) AS suppliers, first(pcode ORDER BY tradevalue DESC, pcode) AS main_supplier,
       max(share) AS main_share, sum(share * share) AS concentration
FROM m GROUP BY ecode, procode, year
"""

# Yearly growth of every series from the slope of its logarithms, 1949 to 2019.
TREND_GROWTH_SQL = f"""{_LOADED},
y AS (SELECT *, CASE WHEN tradevalue > 0 THEN year END AS used FROM loaded WHERE year BETWEEN 1949 AND 2019)
SELECT icode, rcode, pcode, procode, count(used) AS n_years, min(used) AS first_year, max(used) AS last_year,
       CASE WHEN count(used) > 1 THEN exp(regr_slope(CASE WHEN tradevalue > 0 THEN ln(tradevalue) END, used)) END AS growth_factor
FROM y GROUP BY icode, rcode, pcode, procode
"""

# Figures that are negative, stand out from their neighbours tenfold or exceed their total.
FIND_SUSPECT_VALUES_SQL = f"""{_LOADED},
n AS (
  SELECT *, lag(tradevalue) OVER s AS previous, lead(tradevalue) OVER s AS next
  FROM loaded WINDOW s AS (PARTITION BY icode, rcode, pcode, procode ORDER BY year)),
r AS (
  SELECT *, 'negative' AS reason FROM n WHERE tradevalue < 0
  UNION ALL
  SELECT *, 'spike' FROM n WHERE least(previous, next) > 0 AND previous IS NOT NULL AND next IS NOT NULL
    AND tradevalue >= 10 * greatest(previous, next)::HUGEINT
  UNION ALL
  SELECT *, 'drop' FROM n WHERE previous IS NOT NULL AND next IS NOT NULL AND least(previous, next) > 0
    AND tradevalue >= 0 AND 10 * tradevalue::HUGEINT <= least(previous, next)
  UNION ALL
  SELECT *, 'above_total' FROM n WHERE percentage > 1)
SELECT icode, rcode, pcode, procode, year, reason, tradevalue, previous, next, percentage FROM r
"""
