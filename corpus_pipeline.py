"""From raw documents to training tokens, in five stages over the whole corpus.

Each stage takes (spark, docs, folder): the documents that its predecessor kept, and the folder of
source tables. Its result is stored as Parquet before the next stage reads it, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import bpe, curriculum, line_dedup, line_quality, simhash
from gatehouse.llm.corpus_jobs import vocabulary_path
from gatehouse.session import work_root
from gatehouse.sources.files import read_source


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects. It is fitted on the labelled source documents."""
    model = line_quality.fit_line_quality(read_source(spark, folder, "documents"), read_source(spark, folder, "labels"))
    good = line_quality.line_quality(docs, model).where(F.col("quality_score") >= line_quality.THRESHOLD)
    return good.select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines seen before; a document of which nothing else is left goes with them."""
    clean = line_dedup.dedup_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim(F.replace("text", F.lit("\n"), F.lit(" "))) == "")
    kept = clean.where(~F.coalesce(emptied, F.lit(False)))
    return kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that of the smallest id, null last, then the smallest text hash."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    groups = simhash.simhash_groups(docs.select(key.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.xxhash64("doc_id").alias("_row")).distinct()
    kept = docs.withColumn("_row", F.xxhash64(key)).hint("merge").join(first, "_row", "left_semi")
    # A row listed twice agrees with itself in id and text.
    return kept.dropDuplicates(["_row"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights, in training order."""
    return curriculum.mixed(docs, curriculum.mixing_plan(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last stage's stored result."""
    docs = read_source(spark, folder, "documents")
    root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
