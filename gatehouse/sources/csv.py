"""Comma-separated file drops: scan with null tokens and type inference, and sink.

Files are read as text first. Fields equal to a null token become null, and
a column is given a numeric type only when every non-null value parses, so
a stray bad value keeps its column as text for the quality gate to find.
Type inference is one global aggregate over all columns: one scan, no
shuffle, one small row back.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gatehouse.functions.columns import FINITE_NUMBER_PATTERN

# Field values read as null: the empty field and the usual missing-value spellings.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# Timestamp layout used when writing and reading files, with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def _read_text(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def null_tokens_to_null(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Replace every field equal to a token with null."""
    tokens = list(tokens)
    return df.select(
        *[F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def infer_numeric_types(df: DataFrame) -> dict[str, DataType]:
    """BIGINT for columns whose non-null values are all integers, DOUBLE for
    columns of finite decimal numbers, text otherwise."""
    checks: list[Column] = []
    for c in df.columns:
        v = F.col(c)
        not_int = v.isNotNull() & (~v.rlike(_INTEGER_PATTERN) | v.try_cast(LongType()).isNull())
        not_num = v.isNotNull() & ~v.rlike(FINITE_NUMBER_PATTERN)
        checks += [
            F.count_if(not_int).alias(f"{c}\u0000int"),
            F.count_if(not_num).alias(f"{c}\u0000num"),
            F.count(v).alias(f"{c}\u0000n"),
        ]
    row = df.agg(*checks).first().asDict()
    types: dict[str, DataType] = {}
    for c in df.columns:
        if row[f"{c}\u0000n"] == 0:
            types[c] = StringType()
        elif row[f"{c}\u0000int"] == 0:
            types[c] = LongType()
        elif row[f"{c}\u0000num"] == 0:
            types[c] = DoubleType()
        else:
            types[c] = StringType()
    return types


def apply_types(df: DataFrame, types: Mapping[str, DataType], fail_on_bad: bool = True) -> DataFrame:
    """Cast text columns to the given types; a value that does not convert fails the query."""
    cols = []
    for c in df.columns:
        t = types.get(c, StringType())
        v = F.col(c)
        if isinstance(t, StringType):
            cols.append(v.alias(c))
            continue
        if isinstance(t, (TimestampNTZType, TimestampType)):
            converted = F.coalesce(
                F.try_to_timestamp(v, F.lit(TIMESTAMP_FORMAT)).cast(t), v.try_cast(t)
            )
        else:
            converted = v.try_cast(t)
        if fail_on_bad:
            converted = F.when(
                v.isNotNull() & converted.isNull(),
                F.raise_error(F.concat(F.lit(f"column {c}: cannot read as {t.simpleString()}: "), v)),
            ).otherwise(converted)
        cols.append(converted.alias(c))
    return df.select(*cols)


def csv_scan(
    spark: SparkSession,
    path: str,
    null_tokens: Iterable[str] = NULL_TOKENS,
    schema: StructType | Mapping[str, DataType] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read headed comma-separated files whole.

    With no ``schema`` the numeric columns are inferred; with one, columns
    are converted to the declared types and a value that does not convert
    fails the query. Text is kept exactly, spaces included. ``multiline``
    allows quoted line breaks but stops splitting a file across tasks, so it
    is off unless asked for.
    """
    text = null_tokens_to_null(_read_text(spark, path, multiline), null_tokens)
    if schema is None:
        types = infer_numeric_types(text)
    elif isinstance(schema, StructType):
        types = {f.name: f.dataType for f in schema.fields}
    else:
        types = dict(schema)
    return apply_types(text, types)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write headed comma-separated files with no row-number column,
    replacing the folder's earlier files. Nulls are empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        # Spark trims values when writing unless told not to; text must survive exactly.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
