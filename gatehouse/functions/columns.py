"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
)

MONEY = DecimalType(18, 2)
LINE_TOTAL = DecimalType(29, 2)
MONEY_SUM = DecimalType(38, 2)

# Wide enough to hold any price or quantity text before rounding.
TEXT_DECIMAL = DecimalType(38, 12)

# A finite decimal number written as text: optional sign, digits with an
# optional fraction, optional exponent. Rejects NaN, Infinity and suffixes
# such as 1d that a plain double cast accepts.
FINITE_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def as_text(col: Column) -> Column:
    """Text that parses back to the same value; integers as plain digits."""
    return col.cast(StringType())


def to_money(col: Column, source_type: DataType) -> Column:
    """A two-decimal amount, rounded half away from zero to the cent.

    Text is read as an exact decimal first, so '12.345' becomes 12.35; a
    double is converted from its shortest decimal form, so 1.005 becomes 1.01.
    Unparseable text gives null; see ``strict`` to fail instead.
    """
    if isinstance(source_type, StringType):
        return F.round(col.try_cast(TEXT_DECIMAL), 2).cast(MONEY)
    if isinstance(source_type, (DoubleType, FloatType)):
        return col.try_cast(MONEY)
    return F.round(col, 2).try_cast(MONEY)


def to_quantity(col: Column, source_type: DataType) -> Column:
    """A whole number of units; text is read as a decimal and rounded half away from zero."""
    if isinstance(source_type, StringType):
        return F.round(col.try_cast(TEXT_DECIMAL), 0).try_cast(IntegerType())
    return col.try_cast(IntegerType())


def to_id(col: Column, source_type: DataType) -> Column:
    """A 64-bit key; text must be an integer written in digits."""
    return col.try_cast(LongType())


def strict(converted: Column, original: Column, what: str) -> Column:
    """Fail the query when a non-null value does not convert.

    Works the same whatever the session's ANSI setting is.
    """
    return F.when(
        original.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {what}: "), original.cast(StringType()))),
    ).otherwise(converted)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Exact quantity times two-decimal unit price; null when either is null."""
    return (quantity.cast(IntegerType()) * unit_price.cast(MONEY)).cast(LINE_TOTAL)


def finite_number(col: Column, source_type: DataType) -> Column:
    """The column as a double when it holds a finite number, else null.

    Text that is not a plain decimal number (including NaN and Infinity) is
    ignored, as are non-finite doubles.
    """
    if isinstance(source_type, StringType):
        parsed = F.when(col.rlike(FINITE_NUMBER_PATTERN), col.try_cast(DoubleType()))
    elif isinstance(source_type, NumericType):
        parsed = col.cast(DoubleType())
    else:
        return F.lit(None).cast(DoubleType())
    return F.when(~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf"))), parsed)


def sum_or_zero(col: Column) -> Column:
    """Exact sum of the non-null values, 0.00 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def exact_sum(col: Column) -> Column:
    """Exact sum of the non-null values, null when there are none."""
    return F.sum(col).cast(MONEY_SUM)
