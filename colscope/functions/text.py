"""Render any column as text and round count ratios exactly.

Profiles compare and rank values as text so that every column type goes through
one aggregation.  The rendering is fixed so that the same value always gives the
same text regardless of session settings:

* strings unchanged, integers and decimals in plain decimal;
* doubles in shortest round-trip decimal, never in scientific notation;
* booleans ``true`` / ``false``;
* timestamps ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC (computed from epoch
  microseconds, so the session time zone does not matter);
* arrays, maps and structs as compact JSON with null fields kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DAY_US = 86_400_000_000

# Java prints doubles below 1e-3 or from 1e7 up in scientific form: 1.2345E7.
_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def idiv(a: Column, b: Column | int) -> Column:
    """Integral division (SQL ``div``) of two integral columns."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` rounded half up on the exact rational.

    Works in integer arithmetic so ties such as 0.125 round up and no binary
    floating point error can move a value across a rounding boundary.  Null when
    ``den`` is 0 or null.
    """
    factor = scale * (10**places)
    n = num.cast("long")
    d = den.cast("long")
    q = idiv(n * F.lit(2 * factor) + d, d * F.lit(2))
    return F.when(d > 0, q.cast("double") / F.lit(float(10**places)))


def _sci_to_plain(s: Column) -> Column:
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    point = exp + F.lit(1)
    big = F.when(
        n <= point,
        F.concat(F.rpad(digits, point, "0"), F.lit(".0")),
    ).otherwise(
        F.concat(
            F.substring(digits, F.lit(1), point),
            F.lit("."),
            F.substring(digits, point + F.lit(1), n),
        )
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    return F.concat(sign, F.when(exp >= 0, big).otherwise(small))


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, with at least one fractional digit."""
    s = c.cast("string")
    # Only magnitudes Java prints in scientific form need rewriting; the cheap
    # range test keeps the regex off the common path.
    sci = ((F.abs(c) >= 1e7) | (F.abs(c) < 1e-3)) & s.rlike(_SCI)
    plain = F.when(sci, _sci_to_plain(s)).otherwise(s)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == 0.0, F.lit("0.0")).otherwise(plain)


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of a timestamp in UTC, independent of the session zone."""
    us = F.unix_micros(c)
    tod = F.pmod(us, F.lit(_DAY_US))
    day = idiv(us - tod, _DAY_US).cast("int")
    def two(x: Column, width: int = 2) -> Column:
        return F.lpad(x.cast("string"), width, "0")

    # Built from parts with concat/lpad, which run in generated code (format_string does not).
    text = F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit(" "),
        two(idiv(tod, 3_600_000_000)),
        F.lit(":"),
        two(F.pmod(idiv(tod, 60_000_000), F.lit(60))),
        F.lit(":"),
        two(F.pmod(idiv(tod, 1_000_000), F.lit(60))),
        F.lit("."),
        two(F.pmod(tod, F.lit(1_000_000)), 6),
    )
    return F.when(c.isNotNull(), text)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a value of type ``dtype`` per the module rules; null stays null."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double") if isinstance(dtype, T.DoubleType) else c)
    if isinstance(dtype, T.TimestampType):
        return timestamp_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def text_columns(df) -> list[Column]:
    """Every column of ``df`` rendered as text under its own name."""
    return [value_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]


# Cell classes of text values, in the order they are tested.
INTEGER_PATTERN = r"^[0-9]+\z"
# Text that Python's float() accepts: optional surrounding white space, sign,
# digits with single underscores, optional fraction and exponent, or nan/inf.
FLOAT_PATTERN = (
    r"(?U)^\s*[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)"
    r"(?:[eE][+-]?\d(?:_?\d)*)?|(?i:nan|inf|infinity))\s*$"
)


def cell_type(value: Column) -> Column:
    """Classify a text cell as ``null``, ``integer``, ``float`` or ``string``."""
    return (
        F.when(value.isNull() | (value == ""), F.lit("null"))
        .when(value.rlike(INTEGER_PATTERN), F.lit("integer"))
        .when(value.rlike(FLOAT_PATTERN), F.lit("float"))
        .otherwise(F.lit("string"))
    )
