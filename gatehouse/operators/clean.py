"""Cleaning operators: column names, exact duplicates, text layer, declared types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from gatehouse.functions.columns import (
    MONEY,
    as_text,
    strict,
    to_id,
    to_money,
    to_quantity,
)


class ColumnNameCollision(ValueError):
    """Two column names became equal after normalisation."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim outer white space from every column name and lower-case it.

    Values and inner spaces are untouched. Raises if two names collide.
    """
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ColumnNameCollision(
                f"columns {seen[name]!r} and {original!r} both normalise to {name!r}"
            )
        seen[name] = original
    return df.toDF(*names)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column, nulls equal.

    Rows that share only a key all stay. Spark aggregates partially before
    the shuffle, so heavily repeated rows cost one row per task.
    """
    return df.dropDuplicates()


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as text that parses back to the same value; null stays null."""
    return df.select(*[as_text(F.col(c)).alias(c) for c in df.columns])


def remap_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping their order; a map naming an absent column is an error."""
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise KeyError(f"cannot rename absent columns: {', '.join(missing)}")
    return df.withColumnsRenamed(dict(mapping))


# Declared types of the typed layer, by column kind.
ID = LongType()
QUANTITY = IntegerType()


def convert_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Convert columns (usually text) to declared types; other columns pass through.

    ids become BIGINT; quantities INT by reading a decimal and rounding half
    away from zero (so '2.0' is 2); money a two-decimal number rounded the
    same way; dates and timestamps from their text. Any non-null value that
    does not convert fails the whole query.
    """
    cols = []
    for c in df.columns:
        target = types.get(c)
        v = F.col(c)
        if target is None:
            cols.append(v)
            continue
        src = df.schema[c].dataType
        if isinstance(target, LongType):
            converted = to_id(v, src)
        elif isinstance(target, IntegerType):
            converted = to_quantity(v, src)
        elif isinstance(target, DecimalType) and target == MONEY:
            converted = to_money(v, src)
        elif isinstance(target, (DateType, TimestampNTZType)):
            converted = v.try_cast(target)
        elif isinstance(target, StringType):
            converted = v.cast(StringType())
        else:
            converted = v.try_cast(target)
        cols.append(strict(converted, v, f"{c} to {target.simpleString()}").alias(c))
    return df.select(*cols)
