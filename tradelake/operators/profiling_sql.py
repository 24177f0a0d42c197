"""Reference statements for the feed profiles."""

from __future__ import annotations

from tradelake.functions.sql_fragments import RAW_CTES, RAW_COLUMNS, sql_int, sql_measure, sql_norm


def _raw(select: str) -> str:
    return f"WITH {RAW_CTES} {select}"


def _profile(feed: str, src: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, count(DISTINCT {{'v': ReporterCode}}) AS reporter_codes, "
        f"count(DISTINCT {{'v': Reporter}}) AS reporter_names, count(DISTINCT {{'v': ReporterISO3A}}) AS reporter_isos, "
        f"count(DISTINCT {{'v': PartnerCode}}) AS partner_codes, "
        f"count(DISTINCT {{'a': ProductClassificationCode, 'b': ProductClassification, 'c': ProductCode, 'd': Product}}) "
        f"AS product_tuples FROM {src}"
    )


# Exact distinct counts per feed.
CARDINALITY_PROFILE_SQL = _raw(_profile("merchandise", "rm") + " UNION ALL " + _profile("services", "rs"))

# ISO codes per feed and role.
ISO_CODE_DOMAIN_SQL = _raw(
    """SELECT DISTINCT 'merchandise' AS feed, 'reporter' AS role, ReporterISO3A AS iso3a FROM rm
    UNION SELECT DISTINCT 'merchandise', 'partner', PartnerISO3A FROM rm
    UNION SELECT DISTINCT 'services', 'reporter', ReporterISO3A FROM rs
    UNION SELECT DISTINCT 'services', 'partner', PartnerISO3A FROM rs"""
)

# Reporter and partner names of all-products rows with a partner other than World.
BILATERAL_TOTAL_PAIRS_SQL = _raw(
    "SELECT DISTINCT Reporter AS reporter, Partner AS partner FROM rm "
    "WHERE ProductCode = 'TO' AND Partner IS DISTINCT FROM 'World'"
)

# Distinct economy codes per indicator.
ECONOMY_CODE_COUNT_SQL = _raw(
    """SELECT icode, count(DISTINCT code) AS n_codes FROM (
      SELECT IndicatorCode AS icode, ReporterCode AS code FROM (SELECT * FROM rm UNION ALL SELECT * FROM rs)
      UNION ALL SELECT IndicatorCode, PartnerCode FROM (SELECT * FROM rm UNION ALL SELECT * FROM rs)) GROUP BY icode"""
)

# Partners of ITS_MTV_AX that never report there.
PARTNERS_NEVER_REPORTING_SQL = _raw(
    """SELECT DISTINCT Partner AS partner FROM rm WHERE IndicatorCode = 'ITS_MTV_AX' AND Partner IS NOT NULL
    EXCEPT SELECT Reporter FROM rm WHERE IndicatorCode = 'ITS_MTV_AX' AND Reporter IS NOT NULL"""
)

# Services reporter names never used by merchandise.
SERVICE_ONLY_REPORTERS_SQL = _raw(
    """SELECT DISTINCT Reporter AS reporter FROM rs WHERE Reporter IS NOT NULL
    EXCEPT SELECT Reporter FROM rm WHERE Reporter IS NOT NULL"""
)

_NUMERIC_CODE = (
    "(CASE WHEN regexp_full_match(trim(ReporterCode, ' \t\n\x0b\f\r'), '[+-]?[0-9]+') "
    "THEN CAST(try_cast(trim(ReporterCode, ' \t\n\x0b\f\r') AS DECIMAL(38,0)) AS VARCHAR) END)"
)

# Numeric services reporter codes missing from the register.
UNKNOWN_REPORTER_CODES_SQL = _raw(
    f"""SELECT DISTINCT {_NUMERIC_CODE} AS code FROM rs WHERE {_NUMERIC_CODE} IS NOT NULL
    EXCEPT SELECT CAST(ecode AS VARCHAR) FROM reporter_registry WHERE ecode IS NOT NULL"""
)

_ALL = ", ".join(f'"{c}"' for c in RAW_COLUMNS)

# Disagreement measures between the feeds and the register.
FEED_RECONCILIATION_REPORT_SQL = _raw(
    f"""SELECT 'merchandise_rows' AS measure, count(*)::BIGINT AS value FROM rm
    UNION ALL SELECT 'services_rows', count(*) FROM rs
    UNION ALL SELECT 'service_only_reporters', count(*) FROM (
      SELECT DISTINCT Reporter FROM rs WHERE Reporter IS NOT NULL EXCEPT SELECT Reporter FROM rm WHERE Reporter IS NOT NULL)
    UNION ALL SELECT 'unknown_reporter_codes', count(*) FROM (
      SELECT DISTINCT {_NUMERIC_CODE} FROM rs WHERE {_NUMERIC_CODE} IS NOT NULL
      EXCEPT SELECT CAST(ecode AS VARCHAR) FROM reporter_registry WHERE ecode IS NOT NULL)
    UNION ALL SELECT 'partners_never_reporting', count(*) FROM (
      SELECT DISTINCT Partner FROM rm WHERE IndicatorCode = 'ITS_MTV_AX' AND Partner IS NOT NULL
      EXCEPT SELECT Reporter FROM rm WHERE IndicatorCode = 'ITS_MTV_AX' AND Reporter IS NOT NULL)
    UNION ALL SELECT 'bilateral_total_pairs', count(*) FROM (
      SELECT DISTINCT Reporter, Partner FROM rm WHERE ProductCode = 'TO' AND Partner IS DISTINCT FROM 'World')
    UNION ALL SELECT 'economy_codes_ax', count(DISTINCT code) FROM (
      SELECT ReporterCode AS code FROM rm WHERE IndicatorCode = 'ITS_MTV_AX'
      UNION ALL SELECT PartnerCode FROM rm WHERE IndicatorCode = 'ITS_MTV_AX')
    UNION ALL SELECT 'merchandise_repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM merchandise_feed)) FROM merchandise_feed
    UNION ALL SELECT 'services_repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM services_feed)) FROM services_feed"""
)

# Every economy code with its normalised form.
NORMALIZE_CODES_SQL = _raw(
    f"""SELECT raw_code, {sql_norm('raw_code')} AS code FROM (
      SELECT ReporterCode AS raw_code FROM rm UNION SELECT PartnerCode FROM rm
      UNION SELECT ReporterCode FROM rs UNION SELECT PartnerCode FROM rs) WHERE raw_code IS NOT NULL"""
)

# Every value text with its integer.
PARSE_VALUES_SQL = _raw(
    f"""SELECT value_text, {sql_measure('value_text')} AS tradevalue FROM (
      SELECT Value AS value_text FROM merchandise_feed UNION SELECT Value FROM services_feed) WHERE value_text IS NOT NULL"""
)


def find_value_outliers_sql(value: int) -> str:
    """Raw rows whose parsed value equals a number."""
    cols = "IndicatorCode, ReporterCode, Reporter, PartnerCode, Partner, ProductCode, Year, Value"
    return _raw(
        f"SELECT 'merchandise' AS feed, {cols} FROM rm WHERE {sql_measure('Value')} = {int(value)} "
        f"UNION ALL SELECT 'services', {cols} FROM rs WHERE {sql_measure('Value')} = {int(value)}"
    )


# The merchandise feed with typed year and value.
RETYPE_COLUMNS_SQL = _raw(
    "SELECT "
    + ", ".join(
        sql_int('"Year"') + ' AS "Year"' if c == "Year" else sql_measure('"Value"') + ' AS "Value"' if c == "Value" else f'"{c}"'
        for c in RAW_COLUMNS
    )
    + " FROM rm"
)

# The raw merchandise feed by column name.
SCAN_MERCHANDISE_SQL = _raw(f"SELECT {_ALL} FROM rm")

# The raw services feed by column name.
SCAN_SERVICES_SQL = _raw(f"SELECT {_ALL} FROM rs")

# Raw rows valued -5, the default value under study.
FIND_VALUE_OUTLIERS_SQL = find_value_outliers_sql(-5)
