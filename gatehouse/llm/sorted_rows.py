"""Rows in order over many tasks, and work that streams through them without holding a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gatehouse.session import ensure_checkpoint_dir


def sorted_parts(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows range-partitioned and sorted by ``order`` and checkpointed; ``part`` numbers the partition.

    A key with very many rows spans several neighbouring partitions, so no task holds it whole.
    Narrow steps that follow see each partition's rows in order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()


def group_starts(keys: pa.Array) -> np.ndarray:
    """Places at which a new group begins in an array sorted by group; nulls form a group."""
    if len(keys) == 0:
        return np.zeros(0, np.int64)
    before, now = keys.slice(0, len(keys) - 1), keys.slice(1)
    same = pc.or_(pc.fill_null(pc.equal(before, now), False), pc.and_(pc.is_null(before), pc.is_null(now)))
    return np.concatenate(([0], np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that each table holds whole groups of ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        column = batch.column(key)
        last = int(group_starts(column)[-1])
        if last == 0 and held and held[-1].column(key)[-1].as_py() == column[0].as_py():
            held.append(batch)
            continue
        yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def fold_groups(rows: DataFrame, keys: list[str], order: list[str], begin: Callable, add: Callable, finish: Callable, schema: str) -> DataFrame:
    """One row per group of ``keys``, made by folding its rows in ``order``.

    A group's state is begin(row) for its first row, then add(state, row) for every row; finish(state)
    gives the result row. Only the state is held, never the group. Rows are tuples of the columns.
    """
    places = [rows.columns.index(k) for k in keys]
    names = DataType.fromDDL(schema).names

    def packed(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*done)], names=names)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current, done = None, None, []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                group = [row[p] for p in places]
                if group != current:
                    if current is not None:
                        done.append(finish(state))
                    state, current = begin(row), group
                add(state, row)
            if len(done) >= 10_000:
                yield packed(done)
                done = []
        if current is not None:
            yield packed([*done, finish(state)])

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(fold, schema)
