"""The operators of this package applied to the tables of a data folder.

Each function takes the session and a folder with one Parquet table per name
(``documents``, ``labels``, ``pages``) and returns one row per document, page
or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    pieces,
    quality_rules,
    token_files,
    toxicity,
    url_filter,
)
from cadenza.sources.tables import read_table
from cadenza.sources.workspace import remove_on_exit, work_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


#: Hosts and paths that are trusted or refused whatever their pages look like.
URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    The other quarter, chosen by a checksum of the id, is ``held_out`` to measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, data_dir)
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"),
        "lang_pred",
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each text, and how many documents share it."""
    return exact_dedup.exact_copies(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids, read them back, and place and sum up each document."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path)
    remove_on_exit(spark, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their five-word shingles."""
    groups = near_dedup.near_duplicates(documents(spark, data_dir), min_similarity_pct=85)
    return groups.withColumnRenamed("id", "doc_id")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier one holds, and how many words went."""
    return line_dedup.remove_repeated_lines(documents(spark, data_dir)).select("doc_id", "words_removed", "text")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by language model."""
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return judged.withColumnRenamed("id", "page_id")


def graded_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, and whether it is rejected."""
    docs = documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "severity", (F.col("severity") >= toxicity.REJECTED_FROM).alias("toxic"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with target weights takes."""
    mix = mixing.mix_sources(documents(spark, data_dir))
    taken = mix.rows.groupBy("id").agg(F.sum("size").alias("taken"))
    return (
        mix.sizes.join(taken, "id", "left")
        .withColumn("taken", F.coalesce("taken", F.lit(0)))
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces every document has, and digests of their ids and of the text decoded from them."""
    decoded = pieces.decode_pieces(pieces.encode_pieces(documents(spark, data_dir)))
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
