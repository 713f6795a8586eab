"""Results kept between stages, so that a lost executor costs a reread instead of a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playpulse.plans.storage import fresh_dir


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared scratch folder and return it read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
