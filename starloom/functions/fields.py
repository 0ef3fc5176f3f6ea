"""Positional fields of delimited text lines and the number rules applied to them.

Lines are split on every delimiter; quotes mean nothing and fields are numbered from 1.
All helpers return Column expressions, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NaN and infinity spellings, in any case and with an optional sign.
SPECIAL_PATTERN = r"^\s*[+-]?(?i:nan|inf|infinity)\s*$"


def split_line(line: Column | str, sep: str, limit: int = -1) -> Column:
    """Split a line on every occurrence of `sep`.

    With a positive `limit` the split stops after `limit - 1` delimiters and the last
    element keeps the rest of the line, so asking for field n needs only `limit = n + 1`.
    """
    return F.split(F.col(line) if isinstance(line, str) else line, re.escape(sep), limit)


def field(parts: Column, n: int) -> Column:
    """Field n (1-based) of a split line: '' when empty, NULL when the line is shorter."""
    return F.get(parts, n - 1)


def n_fields(parts: Column) -> Column:
    return F.size(parts)


def as_long(text: Column) -> Column:
    """Text as a 64-bit integer: optional sign, leading zeros and surrounding spaces allowed.

    NULL when the text is not an integer or does not fit in 64 bits.
    """
    return text.try_cast("bigint")


def as_int(text: Column) -> Column:
    return text.try_cast("int")


def as_unsigned_long(text: Column) -> Column:
    """Digits only (leading zeros and surrounding spaces allowed, no sign) as a 64-bit integer."""
    return F.when(~text.rlike("[+-]"), text.try_cast("bigint"))


def as_unsigned_int(text: Column) -> Column:
    return F.when(~text.rlike("[+-]"), text.try_cast("int"))


def as_plus_long(text: Column) -> Column:
    """An integer with an optional leading '+' (no minus), leading zeros and spaces allowed."""
    return F.when(~text.contains("-"), text.try_cast("bigint"))


def is_long(text: Column) -> Column:
    return as_long(text).isNotNull()


# Spark's text-to-double cast follows Java and also takes type suffixes (1d, 2f) and hex
# floats (0x1p3); a number here never contains these letters.
_FOREIGN_LETTERS = "[dDfFxXpP]"


def cast_double(text: Column) -> Column:
    """try_cast to double, skipping empty text: the cast reports bad text by throwing and
    catching an exception inside Spark, which costs far more than the check."""
    return F.when(text != F.lit(""), text.try_cast("double"))


def plain_number_text(text: Column) -> Column:
    """True when the text has none of the letters Java accepts in numbers but a number
    here may not carry (type suffixes, hex floats)."""
    return ~text.rlike(_FOREIGN_LETTERS)


def _finite(value: Column) -> Column:
    """True for finite values (NaN * 0 and infinity * 0 are NaN), NULL for NULL."""
    return (value * F.lit(0.0)) == F.lit(0.0)


def broad_number(value: Column, plain: Column) -> Column:
    """A cast value that is a number in the broad sense (decimal notation, or a NaN or
    infinity spelling in any case), else NULL. `value` and `plain` come from
    `cast_double` and `plain_number_text` of the same text."""
    return F.when(~_finite(value) | plain, value)


def finite_number(value: Column, plain: Column) -> Column:
    """A cast value that is a finite decimal number, else NULL."""
    return F.when(plain & _finite(value), value)


def as_finite_double(text: Column) -> Column:
    """Text as a double when it is a finite decimal number (sign, fraction, exponent,
    surrounding spaces), else NULL; NaN, infinities, quotes and suffixes are not."""
    return finite_number(cast_double(text), plain_number_text(text))


def as_double(text: Column) -> Column:
    """Text as a double when it is a number in the broad sense, else NULL."""
    return broad_number(cast_double(text), plain_number_text(text))


def is_number_text(text: Column) -> Column:
    """A number in the broad sense: decimal notation or a NaN/infinity spelling."""
    return F.coalesce(as_double(text).isNotNull(), F.lit(False))


def is_special_text(text: Column) -> Column:
    """True for NaN or an infinity spelling, in any case."""
    return F.coalesce(text.rlike(SPECIAL_PATTERN), F.lit(False))


def empty_or(text: Column, rule: Column) -> Column:
    """Field is empty or satisfies `rule`."""
    return (text == F.lit("")) | rule


def finite_or_null(value: Column) -> Column:
    """NaN and infinities become NULL."""
    return F.when(_finite(value), value)


def with_numbers(df: DataFrame, parts: str, positions: dict[str, int]) -> DataFrame:
    """Cast fields of a split line once each, as helper columns `_t_<name>` (text),
    `_v_<name>` (double or NULL) and `_p_<name>` (no foreign letters).

    Rules then read these columns instead of repeating the cast in every expression
    that needs the number; drop them with `drop_numbers`."""
    out = df
    for name, pos in positions.items():
        text = field(F.col(parts), pos)
        out = out.withColumn(f"_t_{name}", text)
        out = out.withColumn(f"_v_{name}", cast_double(F.col(f"_t_{name}")))
        out = out.withColumn(f"_p_{name}", plain_number_text(F.col(f"_t_{name}")))
    return out


def drop_numbers(df: DataFrame, names) -> DataFrame:
    return df.drop(*[f"_{k}_{n}" for n in names for k in ("t", "v", "p")])
