"""The operators applied to the tables of a folder: each function takes (spark, base)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import collocations, extraction, mixing, neighbours, packing, passages, pseudonyms, sharding, text_dedup, toxicity, vector_dedup
from playpulse.llm.labelled_pages import labelled_pages
from playpulse.llm.token_files import SEPARATOR, write_token_files
from playpulse.llm.token_scan import count_tokens
from playpulse.plans.storage import fresh_dir
from playpulse.sources.tables import table_path


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words taken from each document so that the sources reach their target weights."""
    return mixing.mix_documents(_read(spark, base, "documents"))


def shard_documents(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Every document's shard and its place there, with shards of near equal bytes."""
    placed = sharding.shard_documents(_read(spark, base, "documents"), fresh_dir(spark, "slot-map"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def score_toxicity(spark: SparkSession, base: str, threshold: float = toxicity.TOXIC) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the ids.

    The other quarter, by a checksum of the id, is held out to measure the model on.
    """
    documents = _read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _read(spark, base, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(documents.select("doc_id", "text").join(labels, "doc_id"))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.chance(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return text_dedup.near_duplicates(_read(spark, base, "documents"), width=2, percent=80)


def pseudonymise_documents(spark: SparkSession, base: str, key: str = "replace this key") -> DataFrame:
    """Every document's text with personal numbers, dates and addresses under pseudonyms."""
    return pseudonyms.pseudonymise(_read(spark, base, "documents").select("doc_id", "text"), key)


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return vector_dedup.near_duplicates(_read(spark, base, "embeddings"))


def nearest_vectors(spark: SparkSession, base: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    embeddings = _read(spark, base, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where(F.col("vec_id") % every == 0))


def pack_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens.

    `tokenizer` is the file of a tokenizer; left out, it is a word-level one in TOKENIZER_DIR.
    """
    return packing.pack_documents(_read(spark, base, "documents"), tokenizer or _tokenizer())


def count_document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, counted in flat token files written from the whole table."""
    folder = fresh_dir(spark, "token-files")
    rows = write_token_files(_read(spark, base, "documents"), folder, tokenizer or _tokenizer())
    named = count_tokens(spark, folder, SEPARATOR).selectExpr("regexp_extract(file, '[^/]*$', 0) as name", "document", "start", "tokens")
    return rows.join(named, ["name", "document"]).select("doc_id", "name", "document", "start", "tokens")


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page, by a model trained on composed pages."""
    return extraction.extract(_read(spark, base, "pages"), extraction.train(labelled_pages()))


def find_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Phrases of two or three words that stand together more often than chance, 2000 for each language."""
    return collocations.collocations(_read(spark, base, "documents"))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents hold too."""
    cut = passages.remove_repeats(_read(spark, base, "documents"), fresh_dir(spark, "suffix-levels"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
