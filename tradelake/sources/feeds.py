"""Readers for the two raw statistical feeds.

Both feeds are delivered as text with a header row. Columns are bound by
header name, never by position, so a feed with reordered or additional
columns reads the same. Every field stays text; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.expressions import empty_to_null
from tradelake.sources.text_records import read_records

# The twenty raw columns the load uses, in the order this library outputs them.
RAW_COLUMNS = (
    "IndicatorCode",
    "IndicatorCategory",
    "Indicator",
    "ReporterCode",
    "Reporter",
    "ReporterISO3A",
    "PartnerCode",
    "Partner",
    "PartnerISO3A",
    "ProductCode",
    "Product",
    "ProductClassificationCode",
    "ProductClassification",
    "Year",
    "Frequency",
    "UnitCode",
    "Unit",
    "ValueFlagCode",
    "ValueFlag",
    "Value",
)

MERCHANDISE = "merchandise"
SERVICES = "services"

_CP1252_NAMES = {"cp1252", "windows-1252", "windows1252", "win1252"}


def _cp1252_upper_block() -> tuple[str, str]:
    """Characters that cp1252 and ISO-8859-1 decode differently.

    Bytes 0x80-0x9F are C1 controls in ISO-8859-1 but mostly punctuation and
    letters in cp1252; the pairs come from Python's own codec.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


def _decode_cp1252(col: Column) -> Column:
    src, dst = _cp1252_upper_block()
    return F.translate(col, src, dst)


def select_raw(df: DataFrame, where: Column | None = None) -> DataFrame:
    """The twenty raw columns by name, as text, with empty fields as NULL.

    ``where`` picks rows of the feed as it is read, so that a Parquet scan can
    apply it; on the resulting columns no condition could get that far.
    """
    if where is not None:
        df = df.where(where)
    missing = [c for c in RAW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"feed lacks columns: {', '.join(missing)}")
    return df.select([empty_to_null(F.col(c).cast("string")).alias(c) for c in RAW_COLUMNS])


def scan_text_feed(spark: SparkSession, path: str, *, multiline: bool, encoding: str = "UTF-8") -> DataFrame:
    """A feed delivered as CSV, one file or a folder of files that share one header.

    Padded codes such as ``007`` keep their zeros. ``multiline`` says whether
    quoted fields may hold line breaks; finding records then takes a pass over
    the text more (``text_records``). Large files are split between tasks
    either way. A record with too few or too many fields, such as half of a
    broken row, or a file with another header stops the read with an error.
    ``cp1252`` is read as ISO-8859-1 and the 0x80-0x9F block is then mapped to
    cp1252.
    """
    cp1252 = encoding.lower() in _CP1252_NAMES
    charset = "ISO-8859-1" if cp1252 else encoding
    if multiline:
        df = read_records(spark, path, charset)
    else:
        reader = spark.read.options(
            header=True,
            inferSchema=False,
            escape='"',
            encoding=charset,
            mode="FAILFAST",
            enforceSchema=False,
            # Without pruning every line's fields are counted.
            columnPruning=False,
        )
        df = reader.csv(path)
    if cp1252:
        df = df.select([_decode_cp1252(F.col(f"`{c}`")).alias(c) for c in df.columns])
    return select_raw(df)
