"""Meeting of stored rows and queries in blocks of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, row_key: str, n_rows: int, per_shard: int, queries: DataFrame, query_key: str, n_queries: int, per_block: int):
    """Both sides grouped by (shard, block), ready for ``cogroup``: every query meets every row once.

    Rows are dealt to shards and queries to blocks by a hash of their key; each shard is sent to all
    blocks of queries and each block to all shards, so no group holds much more than one of each.
    """
    shards, blocks = max(1, math.ceil(n_rows / per_shard)), max(1, math.ceil(n_queries / per_block))
    share = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("shard", share(row_key, shards)).withColumn("block", each(blocks))
    right = queries.withColumn("block", share(query_key, blocks)).withColumn("shard", each(shards))
    return left.groupBy("shard", "block"), right.groupBy("shard", "block")
