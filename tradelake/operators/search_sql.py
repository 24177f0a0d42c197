"""Reference statements for the search queries.

Slot filling is restated as a recursive walk over each request's tokens in
position order, one token per step, exactly as a sequential reader would
fill the slots; the Spark plan instead uses running counts over a window.
"""

from __future__ import annotations

from tradelake.functions.expressions import UNICODE_WHITE_SPACE
from tradelake.operators.dimensions_sql import DIM_CTES
from tradelake.operators.facts_sql import LOADED_ONLY, _facts_body

_WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITE_SPACE) + "]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(col: str) -> str:
    t = f"trim({col}, ' \t\n\x0b\f\r')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)"


_TOKENS = f"""
tok AS (
  SELECT r.request_id, (t.i - 1)::INTEGER AS pos, {_strip('string_split(r.text, \';\')[t.i]')} AS token
  FROM search_requests r,
       LATERAL (SELECT unnest(generate_series(1, len(string_split(r.text, ';')))) AS i) t
  WHERE r.text IS NOT NULL AND r.text <> '')
"""

_MATCH = """
ea AS (
  SELECT key, arg_min(ecode, rk || '|' || ecode) AS ecode, min(rk) AS rk FROM (
    SELECT lower(ecode) AS key, ecode, '1' AS rk FROM economies
    UNION ALL SELECT lower(ename), ecode, '2' FROM economies WHERE ename IS NOT NULL
    UNION ALL SELECT lower(iso3a), ecode, '3' FROM economies WHERE iso3a IS NOT NULL) GROUP BY key),
ia AS (SELECT lower(icode) AS key, min(icode) AS icode FROM indicators GROUP BY lower(icode)),
pa AS (SELECT lower(procode) AS key, min(procode) AS procode FROM products GROUP BY lower(procode)),
mt AS (
  SELECT t.request_id, t.pos, t.token, ea.ecode, ia.icode, pa.procode,
    CASE WHEN regexp_full_match(t.token, '[+-]?[0-9]+') AND try_cast(t.token AS INTEGER) BETWEEN 1949 AND 2019
         THEN try_cast(t.token AS INTEGER) END AS yr
  FROM tok t LEFT JOIN ea ON ea.key = lower(t.token) LEFT JOIN ia ON ia.key = lower(t.token)
  LEFT JOIN pa ON pa.key = lower(t.token))
"""

_E = "(s.ne < 2 AND t.ecode IS NOT NULL)"
_Y = f"(NOT {_E} AND s.ny < 2 AND t.yr IS NOT NULL)"
_I = f"(NOT {_E} AND NOT {_Y} AND s.ic IS NULL AND t.icode IS NOT NULL)"
_P = f"(NOT {_E} AND NOT {_Y} AND NOT {_I} AND s.pc IS NULL AND t.procode IS NOT NULL)"

_WALK = f"""
st AS (
  SELECT request_id, -1 AS pos, 0 AS ne, NULL::VARCHAR AS rid, NULL::VARCHAR AS pid, 0 AS ny,
         NULL::INTEGER AS y1, NULL::INTEGER AS y2, NULL::VARCHAR AS ic, NULL::VARCHAR AS pc
  FROM search_requests
  UNION ALL
  SELECT s.request_id, t.pos,
    CASE WHEN {_E} THEN s.ne + 1 ELSE s.ne END,
    CASE WHEN {_E} AND s.ne = 0 THEN t.ecode ELSE s.rid END,
    CASE WHEN {_E} AND s.ne = 1 THEN t.ecode ELSE s.pid END,
    CASE WHEN {_Y} THEN s.ny + 1 ELSE s.ny END,
    CASE WHEN {_Y} AND s.ny = 0 THEN t.yr ELSE s.y1 END,
    CASE WHEN {_Y} AND s.ny = 1 THEN t.yr ELSE s.y2 END,
    CASE WHEN {_I} THEN t.icode ELSE s.ic END,
    CASE WHEN {_P} THEN t.procode ELSE s.pc END
  FROM st s JOIN mt t ON t.request_id = s.request_id AND t.pos = s.pos + 1),
fin AS (SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pos DESC) = 1),
res AS (
  SELECT f.request_id, f.rid, f.pid,
    CASE WHEN f.y2 IS NOT NULL THEN least(f.y1, f.y2) ELSE f.y1 END AS syear,
    CASE WHEN f.y2 IS NOT NULL THEN greatest(f.y1, f.y2) END AS eyear,
    f.ic AS icode, f.pc AS procode, f.ne,
    nullif(nullif(r.rid, '-1'), '') AS f_rid, nullif(r.pid, '-1') AS f_pid,
    nullif(r.icode, '-1') AS f_icode, nullif(r.procode, '-1') AS f_procode,
    {_int("nullif(r.syear, '-1')")} AS f_syear, {_int("nullif(r.eyear, '-1')")} AS f_eyear
  FROM fin f JOIN search_requests r ON r.request_id = f.request_id),
yrs AS (
  SELECT request_id,
    CASE WHEN syear IS NOT NULL THEN syear ELSE coalesce(nullif(f_syear, -1), 1949) END AS syear,
    CASE WHEN syear IS NOT NULL THEN coalesce(eyear, syear) ELSE coalesce(nullif(f_eyear, -1), 2019) END AS eyear
  FROM res),
el AS (SELECT ecode AS code, arg_min(ename, CASE WHEN ename IS NULL THEN 1 ELSE 0 END || ename) AS label FROM economies GROUP BY ecode),
il AS (SELECT icode AS code, min(indicator) AS label FROM indicators GROUP BY icode),
pl AS (SELECT procode AS code, min(product) AS label FROM products GROUP BY procode),
filled AS (
  SELECT r.request_id,
    CASE WHEN r.ne >= 1 THEN r.rid ELSE nullif(r.f_rid, '') END AS rid,
    CASE WHEN r.ne = 2 THEN r.pid ELSE r.f_pid END AS pid,
    coalesce(r.icode, r.f_icode) AS icode, coalesce(r.procode, r.f_procode) AS procode,
    y.syear, y.eyear
  FROM res r JOIN yrs y ON y.request_id = r.request_id),
chk AS (
  SELECT f.*, e1.label AS reporter, e2.label AS partner, i.label AS indicator, p.label AS category,
    CASE WHEN e1.code IS NULL THEN 'missing_reporter' WHEN e2.code IS NULL THEN 'missing_partner'
         WHEN i.code IS NULL THEN 'missing_indicator' WHEN p.code IS NULL THEN 'missing_category' END AS error
  FROM filled f LEFT JOIN el e1 ON e1.code = f.rid LEFT JOIN el e2 ON e2.code = f.pid
  LEFT JOIN il i ON i.code = f.icode LEFT JOIN pl p ON p.code = f.procode),
done AS (
  SELECT request_id,
    CASE WHEN error IS NULL THEN rid END AS rid, CASE WHEN error IS NULL THEN pid END AS pid,
    CASE WHEN error IS NULL THEN icode END AS icode, CASE WHEN error IS NULL THEN procode END AS procode,
    CASE WHEN error IS NULL THEN syear END AS syear, CASE WHEN error IS NULL THEN eyear END AS eyear,
    CASE WHEN error IS NULL THEN reporter END AS reporter, CASE WHEN error IS NULL THEN partner END AS partner,
    CASE WHEN error IS NULL THEN indicator END AS indicator, CASE WHEN error IS NULL THEN category END AS category,
    error
  FROM chk)
"""


def _search(select: str, walk: str = _WALK, qualify: str | None = None) -> str:
    body = f", {DIM_CTES}, {_TOKENS}, {_MATCH}, {walk} {select}"
    return _facts_body(body, qualify).replace("WITH rm AS", "WITH RECURSIVE rm AS", 1)


# Tokens of every non-empty search text.
TOKENIZE_REQUESTS_SQL = _search("SELECT request_id, pos, token FROM tok")

# Each distinct token that names an economy.
MATCH_ECONOMY_SQL = _search(
    """SELECT t.token, ea.ecode, CASE ea.rk WHEN '1' THEN 'code' WHEN '2' THEN 'name' ELSE 'iso' END AS matched_by
       FROM (SELECT DISTINCT token FROM tok) t JOIN ea ON ea.key = lower(t.token)"""
)

# Each distinct token equal to an indicator code.
MATCH_INDICATOR_SQL = _search(
    "SELECT t.token, ia.icode FROM (SELECT DISTINCT token FROM tok) t JOIN ia ON ia.key = lower(t.token)"
)

# Each distinct token equal to a product code.
MATCH_PRODUCT_SQL = _search(
    "SELECT t.token, pa.procode FROM (SELECT DISTINCT token FROM tok) t JOIN pa ON pa.key = lower(t.token)"
)

# Slots filled from the text of each search.
RESOLVE_REQUESTS_SQL = _search("SELECT request_id, rid, pid, syear, eyear, icode, procode FROM res")

# The year range of each search.
REQUEST_YEAR_RANGE_SQL = _search("SELECT request_id, syear, eyear FROM yrs")

# Completed slots, labels and the first missing slot.
COMPLETE_REQUESTS_SQL = _search(
    "SELECT request_id, rid, pid, icode, procode, syear, eyear, reporter, partner, indicator, category, error FROM done"
)

_ANSWER = """
SELECT d.request_id,
  coalesce(len(list_filter(s.facts, lambda x: x.year BETWEEN d.syear AND d.eyear)), 0)::BIGINT AS num,
  d.indicator, d.reporter, d.partner, d.category,
  CASE WHEN d.error IS NULL THEN coalesce(list_sort(list_filter(s.facts, lambda x: x.year BETWEEN d.syear AND d.eyear)), [])
       ELSE [] END AS rows,
  d.error
FROM done d LEFT JOIN (
  SELECT icode, rcode, pcode, procode,
         list({'year': year, 'tradevalue': tradevalue, 'percentage': percentage, 'growthrate': growthrate}) AS facts
  FROM trade GROUP BY icode, rcode, pcode, procode) s
  ON d.error IS NULL AND s.icode = d.icode AND s.rcode = d.rid AND s.pcode = d.pid AND s.procode = d.procode
"""

# One response per search.
SEARCH_BATCH_SQL = _search(_ANSWER)

# One response per search from the facts that a load keeps; a single year means from that year on.
SEARCH_STORED_WAREHOUSE_SQL = _search(_ANSWER, _WALK.replace("coalesce(eyear, syear)", "coalesce(eyear, 2147483647)"), LOADED_ONLY)

# One JSON response per search.
SEARCH_BATCH_JSON_SQL = _search(
    "SELECT request_id, to_json({'num': num, 'indicator': indicator, 'reporter': reporter, 'partner': partner, "
    "'category': category, 'rows': rows, 'error': error})::VARCHAR AS response FROM (" + _ANSWER + ")"
)
