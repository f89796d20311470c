"""The corpus operators as jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

Tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality), conversations
(conv_id, turn, role, text) and embeddings (vec_id, embedding), one Parquet file or folder each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import bpe, curriculum, hamming_search, licenses, line_cleaning, line_dedup, line_quality, secrets, simhash, text_search
from gatehouse.sources.files import read_source

VOCABULARY = "word_bpe_49k.json"
#: Every row whose id this divides asks for its neighbours.
QUERY_STEP = 50


def vocabulary_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def is_held_out(doc_id: str = "doc_id"):
    """One document in five never serves to fit a model, so that its score can be checked."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every document, by a model fitted on the labels that aren't held out."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    model = line_quality.fit_line_quality(docs, read_source(spark, folder, "labels").where(~is_held_out()))
    scored = line_quality.line_quality(docs, model)
    good = (F.col("quality_score") >= line_quality.THRESHOLD).cast("int")
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("quality_score").alias("score"), good.alias("predicted"), "n_lines", "n_bad_lines")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For one document in fifty, the ten documents most like it by BM25 over all its terms."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    return text_search.similar_documents(docs, docs.where(F.col("doc_id") % QUERY_STEP == 0))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    return secrets.secret_report(secrets.find_secrets(docs, secrets.fit_secret_tagger(docs)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document, and where its copies stand in training order."""
    plan = curriculum.in_training_order(curriculum.mixing_plan(read_source(spark, folder, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", "taken", F.transform("copies", lambda c: c["position"]).alias("positions"), "places")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For one vector in fifty, its five nearest others by cosine."""
    vectors = hamming_search.usable_vectors(read_source(spark, folder, "embeddings"), "vec_id", "embedding")
    found = hamming_search.nearest_vectors(vectors, vectors.where(F.col("id") % QUERY_STEP == 0), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.license_report(licenses.license_spans(read_source(spark, folder, "documents")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    groups = simhash.simhash_groups(read_source(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give length and digests of both."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    back = bpe.round_trip(docs, vocabulary_path())
    return back.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    return line_dedup.dedup_lines(read_source(spark, folder, "documents"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document after its bad lines are taken out."""
    judged = line_cleaning.clean_lines(read_source(spark, folder, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "n_lines", "kept_share")
