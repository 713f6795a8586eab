"""Shared steps of the vector operators: which vectors take part, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that aren't all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    return np.array(column.tolist(), np.float64) if len(column) else np.zeros((0, 0))


def dimension(vectors: DataFrame, column: str) -> int:
    """The most common length of the vectors; 0 if there are none."""
    top = vectors.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return top[0] if top else 0
