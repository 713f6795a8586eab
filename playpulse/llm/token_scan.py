"""Token counts of documents in flat token files without an index.

A token file is a run of ids of fixed width in which every document ends with a separator id. Files
are cut into blocks that are searched side by side for separators. A prefix scan over the blocks'
totals then tells how many documents came before each block and where its first one started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.scratch import keep

#: Tokens that one step reads and searches.
BLOCK_TOKENS = 1 << 22


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return FileSystem.from_uri(path)


def _scan(separator: int, width: int, block_tokens: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, block in zip(batch["file"], batch["length"], batch["block"]):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(block_tokens * width, block * block_tokens * width)
                tokens = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends = block * block_tokens + np.flatnonzero(tokens == separator)
                total = length // width
                closed = np.ones(len(ends), bool)
                if (block + 1) * block_tokens >= total and len(tokens) and tokens[-1] != separator:
                    ends, closed = np.append(ends, total), np.append(closed, False)  # the last document was cut off
                if len(ends):
                    yield pd.DataFrame({"file": path, "block": block, "place": np.arange(len(ends)), "end": ends, "before": np.append(-1, ends[:-1]), "closed": closed})

    return run


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every document of every token file in a folder.

    Returns file, document (its number in the file, from 0), start (its first token), tokens
    (without the separator) and closed (false for a last document without one). Two separators in
    a row enclose a document of no tokens. An empty file has no documents.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length").where(F.col("length") >= width)
    last = F.floor((F.col("length") / width - 1) / block_tokens).cast("long")
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    found = keep(
        blocks.repartition(spark.sparkContext.defaultParallelism * 4, "file", "block")
        .mapInPandas(_scan(separator, width, block_tokens), "file string, block long, place long, end long, before long, closed boolean"),
        "document-ends",
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("end")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"), F.coalesce(F.max("end").over(earlier), F.lit(-1)).alias("carry")
    )
    start = F.when(F.col("place") == 0, F.col("carry")).otherwise(F.col("before")) + 1
    return found.join(carried, ["file", "block"]).select(
        "file", (F.col("documents") + F.col("place")).alias("document"), start.alias("start"), (F.col("end") - start).alias("tokens"), "closed"
    )
