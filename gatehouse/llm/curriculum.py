"""Mixing sources to target weights along a training curriculum.

Each source asks for a number of words, its target, and for more of them early
or late in training. A source's documents, in a fixed random order, form a
stream that starts over when it ends; the place of each copy in that stream is
turned into a training position by inverting the source's cumulative demand.
Sorting all copies by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.ordering import ranked

#: (weight, tilt) of sources in the order of their names, repeating. A source of tilt a is drawn
#: with (1 + a) times its mean rate at the start of training and (1 - a) times at the end.
WEIGHTS = ((5, 0.5), (2, 0.0), (1, -0.5))
#: The mix holds this share of all words, and of each source this many repeats at most.
TOTAL = 1.5
MAX_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
#: The stream of a source is summed up in this many parts side by side.
_PARTS_BITS = 12


def source_targets(totals: DataFrame, weights=WEIGHTS, total: float = TOTAL, repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, tilt) from one row per source (source, source_size).

    Targets follow the weights; where one would exceed ``repeats`` times the source, it stops there
    and the others share the excess by weight. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    pick = lambda k: F.get(F.array(*[F.lit(float(w[k])) for w in weights]), turn)
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rated = totals.withColumns({"weight": pick(0), "tilt": pick(1), "cap": F.col("source_size") * float(repeats)})
    # Sources fill up in the order of cap / weight: each sees what is left when those before it are full.
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum("cap").over(filling), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    levels = rated.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return levels.withColumn("target", target).select("source", "source_size", "target", "tilt")


def training_position(demand: Column, tilt: Column) -> Column:
    """When, from 0 to 1, a source has been asked for the share ``demand`` of its target.

    The rate 1 + a - 2at adds up to (1 + a)t - at^2, whose inverse is taken in a form that also
    holds for a = 0.
    """
    return 2 * demand / (1 + tilt + F.sqrt(F.greatest(F.pow(1 + tilt, F.lit(2)) - 4 * tilt * demand, F.lit(0.0))))


def mixing_plan(docs: DataFrame, weights=WEIGHTS, total: float = TOTAL, repeats: int = MAX_REPEATS) -> DataFrame:
    """How much the mix takes of each row of ``docs`` (doc_id, text, source), and when.

    Returns row (hash of id and text), doc_id, source, start (of the row in its source's stream), size
    (words), source_size, target, taken (words, repeats counted) and copies, an array of (position, words). A source's taken words add
    up to its target, rounded: its last copy counts in part. Null and empty texts have size 0 and no
    copies. Null is a source like others, last in order. The same input gives the same plan.
    """
    sizes = docs.select(
        F.xxhash64("doc_id", "text").alias("row"),
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("part", F.shiftright("row", 64 - _PARTS_BITS).cast("int")).checkpoint()
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, total, repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(F.col("source").alias("of"), F.col("part").alias("in_part"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_start"))
    begins = begins.join(targets, begins["of"].eqNullSafe(targets["source"])).drop("source")
    placed = sizes.join(begins, sizes["source"].eqNullSafe(begins["of"]) & (sizes["part"] == begins["in_part"]))
    within = Window.partitionBy("source", "part").orderBy("row", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    copies = []
    for k in range(repeats):
        at = F.col("start") + k * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - at)).cast("long")
        copies.append(F.struct(training_position(F.least(at / F.col("target"), F.lit(1.0)), F.col("tilt")).alias("position"), words.alias("words")))
    planned = placed.withColumn("start", start).withColumn("copies", F.filter(F.array(*copies), lambda c: c["words"] > 0))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"])
    return planned.select("row", "doc_id", "source", "start", "size", "source_size", "target", taken.alias("taken"), "copies")


def in_training_order(plan: DataFrame) -> DataFrame:
    """Add ``places`` to a :func:`mixing_plan`: where each copy of a row stands among all copies of the mix, from 1.

    All copies are sorted by their training position, over many tasks; ties go by source and place in
    its stream. Rows of which nothing is taken have no places.
    """
    taken = plan.where(F.size("copies") > 0)
    each = taken.select("source", "start", F.struct(*plan.columns).alias("planned"), F.explode("copies.position").alias("position"))
    placed = ranked(each, [F.col("position"), F.col("source").asc_nulls_last(), F.col("start")], "place")
    # Rows with words begin at different places of their source's stream.
    rows = placed.groupBy("source", "start").agg(F.first("planned").alias("planned"), F.array_sort(F.collect_list("place")).alias("places"))
    left_out = plan.where(F.size("copies") == 0).withColumn("places", F.array().cast("array<long>"))
    return rows.select("planned.*", "places").unionByName(left_out)


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, once for each copy that the plan takes.

    Documents stay whole: a copy taken in part is kept if at least half of its words are. Rows that
    agree in id and text are taken alike.
    """
    whole = F.filter("copies", lambda c: 2 * c["words"] >= F.col("size"))
    places = plan.groupBy("row").agg(F.max(F.transform(whole, lambda c: c["position"])).alias("_places"))
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text")).join(places, "row")
    each = rows.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode("_places").alias("_place"))
    return each.orderBy("_place", "doc_id").drop("_place")
