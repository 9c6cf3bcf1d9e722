"""Prepares a table of documents for training a language model.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that its predecessor kept and the folder with the other tables.  All but the
last return the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import line_dedup, mixing, near_dedup, packing, toxicity
from cadenza.llm.tables import broadcast_up_to
from cadenza.sources.tables import read_table
from cadenza.sources.workspace import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents whose expected toxicity grade is too high."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, to="toxicity_severity")
    return scored.where(F.col("toxicity_severity") < toxicity.REJECTED_FROM).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds from the texts, and count their characters anew.

    Documents of which nothing is left go.
    """
    cut = line_dedup.remove_repeated_lines(docs)
    cut = cut.where((F.col("words_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = F.when(F.col("words_removed") > 0, F.length("text").cast("long"))
    return cut.withColumn("n_chars", F.coalesce(changed, "n_chars")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_dedup.near_duplicates(docs)
    dropped = write_table(groups.where("NOT kept").select(F.col("id").alias("doc_id")), "near-duplicates")
    return docs.join(broadcast_up_to(dropped), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources are present by weight."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each on the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
