"""Reference statements for the dimension queries.

The preference rules are restated with ``row_number`` and the role merge
with a full outer join, the formulation the Spark plan replaces with
aggregates.
"""

from __future__ import annotations

from tradelake.functions.sql_fragments import RAW_CTES, sql_norm

# CTEs roles, cand, dedup, merged, economies, indicators and products; they
# follow RAW_CTES in a WITH list.
DIM_CTES = f"""
roles AS (
  SELECT DISTINCT feed, role, ecode, ename, iso3a FROM (
    SELECT 'merchandise' AS feed, 'reporter' AS role, ReporterCode AS ecode, Reporter AS ename, ReporterISO3A AS iso3a FROM rm
    UNION ALL SELECT 'merchandise', 'partner', PartnerCode, Partner, PartnerISO3A FROM rm
    UNION ALL SELECT 'services', 'reporter', ReporterCode, Reporter, ReporterISO3A FROM rs
    UNION ALL SELECT 'services', 'partner', PartnerCode, Partner, PartnerISO3A FROM rs)),
cand AS (SELECT DISTINCT feed, role, {sql_norm('ecode')} AS ecode, ename, iso3a FROM roles),
dedup AS (
  SELECT role, ecode, ename, iso3a, feed AS source FROM (
    SELECT *, row_number() OVER (PARTITION BY role, ecode
      ORDER BY CASE WHEN feed = 'merchandise' THEN 0 ELSE 1 END, ename ASC NULLS LAST, iso3a ASC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1),
merged AS (
  SELECT coalesce(r.ecode, p.ecode) AS ecode, coalesce(r.ename, p.ename) AS ename,
         CASE WHEN r.ecode IS NOT NULL THEN r.iso3a ELSE p.iso3a END AS iso3a,
         r.ecode IS NOT NULL AS is_reporter, p.ecode IS NOT NULL AS is_partner
  FROM (SELECT * FROM dedup WHERE role = 'reporter') r
  FULL OUTER JOIN (SELECT * FROM dedup WHERE role = 'partner') p ON r.ecode = p.ecode),
grp AS (SELECT name, bool_or(coalesce(is_region, false)) AS reg FROM economy_groups GROUP BY name),
economies AS (
  SELECT m.ecode, m.ename, m.iso3a, m.is_reporter, m.is_partner,
         coalesce(g.reg, false) AS is_region, g.name IS NOT NULL AS is_group
  FROM merged m LEFT JOIN grp g ON g.name = m.ename),
indicators AS (
  SELECT DISTINCT IndicatorCode AS icode, IndicatorCategory AS category, Indicator AS indicator
  FROM (SELECT * FROM rm UNION ALL SELECT * FROM rs)),
products AS (
  SELECT DISTINCT ProductCode AS procode, Product AS product,
         ProductClassificationCode AS classification_code, ProductClassification AS classification
  FROM (SELECT * FROM rm UNION ALL SELECT * FROM rs))
"""


def with_dims(select: str) -> str:
    return f"WITH {RAW_CTES}, {DIM_CTES} {select}"


# The economy dimension.
BUILD_ECONOMIES_SQL = with_dims("SELECT * FROM economies")

# The indicator dimension.
BUILD_INDICATORS_SQL = with_dims("SELECT * FROM indicators")

# The product dimension.
BUILD_PRODUCTS_SQL = with_dims("SELECT * FROM products")

# Distinct spellings per feed and role.
PROJECT_ECONOMY_ROLES_SQL = with_dims("SELECT feed, role, ecode, ename, iso3a FROM roles")

# One spelling per role and normalised code.
DEDUP_ECONOMIES_BY_ROLE_SQL = with_dims("SELECT role, ecode, ename, iso3a, source FROM dedup")

# Reporter and partner rows merged per code.
MERGE_ECONOMY_ROLES_SQL = with_dims("SELECT ecode, ename, iso3a, is_reporter, is_partner FROM merged")

# Region and group flags per distinct name.
FLAG_REGION_GROUP_SQL = with_dims(
    """SELECT n.ename, coalesce(g.reg, false) AS is_region, g.name IS NOT NULL AS is_group
    FROM (SELECT DISTINCT ename FROM roles WHERE ename IS NOT NULL) n
    LEFT JOIN grp g ON g.name = n.ename"""
)

# One row per code by source rank.
ECONOMY_DIRECTORY_SQL = with_dims(
    """SELECT ecode, ename, iso3a, source_rank FROM (
      SELECT ecode, ename, iso3a,
        CASE WHEN feed = 'merchandise' AND role = 'reporter' THEN 1 WHEN feed = 'merchandise' THEN 2
             WHEN role = 'reporter' THEN 3 ELSE 4 END AS source_rank,
        row_number() OVER (PARTITION BY ecode ORDER BY
          CASE WHEN feed = 'merchandise' AND role = 'reporter' THEN 1 WHEN feed = 'merchandise' THEN 2
               WHEN role = 'reporter' THEN 3 ELSE 4 END, ename ASC NULLS LAST, iso3a ASC NULLS LAST) AS rn
      FROM cand) WHERE rn = 1"""
)

# Indicator triples per feed.
DISTINCT_INDICATORS_SQL = f"""
WITH {RAW_CTES}
SELECT DISTINCT 'merchandise' AS feed, IndicatorCode AS icode, IndicatorCategory AS category, Indicator AS indicator FROM rm
UNION
SELECT DISTINCT 'services', IndicatorCode, IndicatorCategory, Indicator FROM rs
"""

# Product tuples per feed.
DISTINCT_PRODUCTS_SQL = f"""
WITH {RAW_CTES}
SELECT DISTINCT 'merchandise' AS feed, ProductCode AS procode, Product AS product,
       ProductClassificationCode AS classification_code, ProductClassification AS classification FROM rm
UNION
SELECT DISTINCT 'services', ProductCode, Product, ProductClassificationCode, ProductClassification FROM rs
"""

def _order(*cols: str) -> str:
    """Display order: all columns without regard to case, then as they are."""
    return ", ".join(f"{c} ASC NULLS FIRST" for c in (*(f"lower({c})" for c in cols), *cols))


_ECON_ORDER = _order("ename", "ecode")


# Reporters in display order.
LIST_REPORTERS_SQL = with_dims(
    f"SELECT row_number() OVER (ORDER BY {_ECON_ORDER})::INTEGER AS pos, ecode, ename FROM economies WHERE is_reporter"
)

# Partners in display order.
LIST_PARTNERS_SQL = with_dims(
    f"SELECT row_number() OVER (ORDER BY {_ECON_ORDER})::INTEGER AS pos, ecode, ename FROM economies WHERE is_partner"
)

# Products in display order.
LIST_PRODUCTS_SQL = with_dims(
    "SELECT row_number() OVER (ORDER BY "
    + _order("product", "procode", "classification_code", "classification")
    + ")::INTEGER AS pos, procode, product FROM products"
)

# The economy table of the information page.
CATALOG_ECONOMIES_SQL = with_dims(
    f"SELECT row_number() OVER (ORDER BY {_ECON_ORDER})::INTEGER AS pos, * FROM economies"
)

# The indicator table of the information page.
CATALOG_INDICATORS_SQL = with_dims(
    "SELECT row_number() OVER (ORDER BY "
    + _order("category", "indicator", "icode")
    + ")::INTEGER AS pos, * FROM indicators"
)

# The product table of the information page.
CATALOG_PRODUCTS_SQL = with_dims(
    "SELECT row_number() OVER (ORDER BY "
    + _order("classification_code", "procode", "product", "classification")
    + ")::INTEGER AS pos, * FROM products"
)

# Economies per kind of the filter screen.
FILTER_ECONOMY_TYPE_SQL = with_dims(
    """SELECT 0 AS kind, ecode, ename FROM economies WHERE NOT is_group
    UNION ALL SELECT 1, ecode, ename FROM economies WHERE is_group
    UNION ALL SELECT 2, ecode, ename FROM economies WHERE is_region"""
)
