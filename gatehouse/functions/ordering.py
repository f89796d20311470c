"""Numbering rows by a sort order.

Two strategies:

* ``small_ranked`` for results whose size is bounded by a dimension (a few
  categories, statuses or countries, or a top-k). A window without a
  partition key is fine there: the input is an aggregate of bounded size.
* ``ranked`` for results that grow with the data, such as a list of every
  order. It range-partitions the rows, checkpoints the sorted partitions to
  the shared checkpoint folder so the order is fixed, counts each partition,
  turns the counts into offsets (one row per partition) and adds each row's
  place inside its partition. No task ever sees more than its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from gatehouse.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def small_ranked(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1..n in ``order`` to a result of bounded size, and sort by it."""
    w = Window.orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w).cast(IntegerType()))
    return ranked.select(name, *[c for c in df.columns]).orderBy(name)


def ranked(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1..n in ``order`` to a result of any size, and sort by it.

    ``order`` must be a total order (break every tie) for the numbering to be
    deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    # Fix the range boundaries and the row order inside each partition.
    stable = sorted_df.checkpoint(eager=True)
    stable = stable.withColumn("_part", F.shiftright("_row_id", _PARTITION_SHIFT))
    counts = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is the offset of the next one.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    numbered = stable.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + 1).cast(LongType())
    )
    # Partitions are already in range order, so sorting inside each one is
    # enough for a collect to return rows in position order.
    return numbered.select(name, *df.columns).sortWithinPartitions(name)
