"""Column expressions shared by every job.

All of them are built from Spark SQL built-ins so that they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that count as outer blanks of a numeric field: the ASCII space,
# tab, line feed, vertical tab, form feed and carriage return.
ASCII_BLANKS = " \t\n\x0b\f\r"

# Unicode White_Space characters, stripped from search tokens.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Longest integer text that can still fit in a signed 64-bit value.
_MAX_INT_DIGITS = 19

_NUMBER_PATTERN = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
_NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _char_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


def seldom(rule: Callable[[Column], Column], value: Column) -> Column:
    """``rule(value)`` for the branch of a CASE that few rows take.

    A long rule would be compiled into the same method as the common branch,
    which the JVM then no longer turns into machine code: all rows would be ten
    times slower. As the function of an array of one value it stays outside.
    """
    return F.transform(F.array(value), rule)[0]


def strip_chars(col: Column, chars: str) -> Column:
    """Remove leading and trailing characters of the given set."""
    cls = _char_class(chars)
    return F.regexp_replace(col, rf"^{cls}+|{cls}+\z", "")


def empty_to_null(col: Column) -> Column:
    """An empty text field means a missing value, as a CSV reader gives it."""
    return F.nullif(col, F.lit(""))


def normalize_code(col: Column) -> Column:
    """Drop leading zeros of an all-digit code, keeping one zero for '000'.

    Codes with any non-digit character (``RG1``, ``004A``, blanks) are left
    as they are, so the rule is idempotent. Only codes starting with a zero
    reach the regular expression.
    """
    return F.when(col.startswith("0"), F.regexp_replace(col, r"^0+(?=[0-9]+\z)", "")).otherwise(col)


def parse_int(col: Column, data_type: str = "int") -> Column:
    """Text read as an optional sign and ASCII digits, outer blanks ignored.

    Anything else, or a value outside ``data_type``, gives NULL.
    """
    t = F.btrim(col, F.lit(ASCII_BLANKS))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast(data_type))


_PLAIN_NUMBER = r"^[+-]?[0-9]{1,18}(\.[0-9]*)?\z"


def _exact_measure(t: Column) -> Column:
    """The general parse of stripped text: sign, digits, point and exponent.

    The decimal point is shifted by the exponent on the digit string itself,
    so no floating-point or fixed-scale rounding ever touches the value.
    """
    sign = F.regexp_extract(t, _NUMBER_PATTERN, 1)
    int_part = F.regexp_extract(t, _NUMBER_PATTERN, 2)
    frac_part = F.regexp_extract(t, _NUMBER_PATTERN, 3)
    exp_text = F.regexp_extract(t, _NUMBER_PATTERN, 4)
    digits = F.concat(int_part, frac_part)
    significant = F.ltrim(digits, F.lit("0"))
    exp_digits = F.ltrim(F.regexp_replace(exp_text, "^[+-]", ""), F.lit("0"))
    exp_negative = exp_text.startswith("-")
    # Exponents of more than nine digits cannot be held in an int; they push
    # every digit behind the point or far beyond 64 bits.
    exp_huge = F.length(exp_digits) > 9
    exponent = F.coalesce(F.nullif(exp_digits, F.lit("")), F.lit("0")).try_cast("int")
    exponent = F.when(exp_negative, -exponent).otherwise(exponent)
    point = F.length(int_part) - (F.length(digits) - F.length(significant)) + exponent
    magnitude = F.rpad(significant, F.greatest(point, F.lit(0)), "0").cast("decimal(20,0)")
    signed = F.when(sign == "-", -magnitude).otherwise(magnitude)
    return (
        F.when(~t.rlike(_NUMBER_SHAPE), F.lit(None).cast("bigint"))
        .when(significant == "", F.lit(0).cast("bigint"))
        .when(exp_huge & exp_negative, F.lit(0).cast("bigint"))
        .when(exp_huge, F.lit(None).cast("bigint"))
        .when(point <= 0, F.lit(0).cast("bigint"))
        .when(point > _MAX_INT_DIGITS, F.lit(None).cast("bigint"))
        .otherwise(signed.try_cast("bigint"))
    )


def with_measure(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the text of ``source`` as an exact signed 64-bit value.

    Accepted after stripping outer ASCII blanks: an optional sign, digits with
    at most one decimal point (at least one digit) and an optional exponent.
    The value is truncated toward zero; malformed text and results beyond
    64 bits give NULL.

    Plain decimals of up to 18 integer digits, nearly every value, are read
    by cutting at the point and casting; only the rest goes through the
    general parse, evaluated lazily inside its branch of the CASE.
    """
    t = f"__{target}_text"
    stripped = df.withColumn(t, F.btrim(F.col(source), F.lit(ASCII_BLANKS)))
    text = F.col(t)
    value = F.when(
        text.rlike(_PLAIN_NUMBER), F.substring_index(text, ".", 1).try_cast("bigint")
    ).otherwise(seldom(_exact_measure, text))
    return stripped.withColumn(target, value).drop(t)


def parse_measure(col: Column) -> Column:
    """Column form of ``with_measure`` for a single expression."""
    t = F.btrim(col, F.lit(ASCII_BLANKS))
    return F.when(t.rlike(_PLAIN_NUMBER), F.substring_index(t, ".", 1).try_cast("bigint")).otherwise(
        seldom(_exact_measure, t)
    )


# Below this magnitude a quotient is rounded in exact 64-bit arithmetic;
# every intermediate stays under 2**53, so it is also exact as a double.
_FAST_LIMIT = 10**10
_FAST_MAX_DIGITS = 5


def rounded_ratio(
    num: Column, den: Column, digits: int | Column, subtract: Column | None = None
) -> Column:
    """``(num - subtract) / den`` rounded half away from zero to ``digits``.

    The exact quotient is rounded, never an intermediate floating-point
    value: ``floor((2|a|s + |b|) / 2|b|) / s`` with ``s = 10**digits``, then
    signed. Values below 10**10 take a 64-bit integer path; larger ones use
    38-digit decimals. A NULL or zero divisor, or a NULL dividend, gives NULL.
    """
    d = F.lit(digits) if isinstance(digits, int) else digits
    # Not by absolute value: the smallest 64-bit integer has none.
    near = lambda v: (v > -_FAST_LIMIT) & (v < _FAST_LIMIT)
    small = near(num) & near(den) & (d <= _FAST_MAX_DIGITS)
    if subtract is not None:
        small = small & near(subtract)

    # 64-bit path.
    a = num.cast("bigint") if subtract is None else num.cast("bigint") - subtract.cast("bigint")
    b = den.cast("bigint")
    s = F.pow(F.lit(10), d).cast("bigint")
    n = F.abs(a) * 2 * s + F.abs(b)
    m = F.abs(b) * 2
    q = (n - n % m) / m
    fast = F.when((a < 0) != (b < 0), -q).otherwise(q) / s

    def in_decimals(x: Column) -> Column:
        da = x["num"].cast("decimal(20,0)")
        if subtract is not None:
            da = da - x["subtract"].cast("decimal(20,0)")
        db = x["den"].cast("decimal(21,0)")
        ds = F.pow(F.lit(10), x["digits"]).cast("decimal(7,0)")
        dn = F.abs(da) * F.lit(2).cast("decimal(1,0)") * ds + F.abs(db)
        dm = F.abs(db) * F.lit(2).cast("decimal(1,0)")
        dq = ((dn - dn % dm) / dm).cast("decimal(38,0)")
        return (F.when((da < 0) != (db < 0), -dq).otherwise(dq) / ds).cast("double")

    terms = {"num": num, "den": den, "digits": d} | ({} if subtract is None else {"subtract": subtract})
    slow = seldom(in_decimals, F.struct(*(term.alias(name) for name, term in terms.items())))

    return F.when(den != 0, F.when(small, fast).otherwise(slow))

