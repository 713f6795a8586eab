"""A training corpus from raw documents: drop toxic ones and near copies, hide personal data, mix, pack.

Each stage takes all documents that the one before kept and is written as Parquet before the next
begins, so a stopped run loses one stage at most. All stages but the last return documents with
their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import mixing, packing, pseudonyms, text_dedup, toxicity
from playpulse.llm.scratch import keep
from playpulse.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't count as toxic, by a model of the labelled ones.

    Null and empty texts are clean. Without labels of both kinds every document has the same
    chance, the share of toxic labels.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity.chance(docs["text"], model) < toxicity.TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 % of five-word runs.

    Every row counts by itself, so different texts under one id and texts without an id stay.
    Texts without words all stay.
    """
    rows = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = text_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=80)
    groups = found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    # Rows without an id come last in their group; the text decides between rows with one id.
    order = F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", F.xxhash64("text").alias("t"), "_row")
    ids = rows.select("_row", order.alias("_order")).join(groups.hint("merge"), "_row")
    kept = ids.groupBy("_group").agg(F.min("_order").alias("_first")).select(F.col("_first._row").alias("_row"))
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str = "replace this key") -> DataFrame:
    """All documents, with personal data in their texts under pseudonyms and n_chars to match."""
    return pseudonyms.pseudonymise(docs, key).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. Those without words are never taken."""
    rows = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    times = mixing.mix_documents(rows.withColumn("doc_id", F.col("_row"))).where("times > 0")
    taken = rows.join(times.select(F.col("doc_id").alias("_row"), F.col("times").alias("_times")).hint("merge"), "_row")
    return taken.withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Returns what the last one does."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
