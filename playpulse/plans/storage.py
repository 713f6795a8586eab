"""Where jobs write, and how they replace data safely.

Scratch data (staged merges, checkpoints, stream state) lives under the shared
folder the cluster names in `spark.checkpoint.dir`. Only a local session with
no such setting gets a fresh folder of its own, so tests run anywhere.

Outputs are Parquet tables partitioned by a key column. A rerun replaces what
the job covers, partitions without a new row included, and leaves the rest
alone. Rows are gathered by partition before a write, so the number of files
follows the size of the partitions, not the number of tasks.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
#: Marks a staging copy whose rows have reached their table.
APPLIED_MARKER = "_APPLIED"
#: Marks a table that a job copied whole into its working folder.
COPIED_MARKER = "_COPIED"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def mark(spark: SparkSession, path: str, marker: str) -> None:
    """Leave an empty file in a table's folder; readers skip names that start with an underscore."""
    fs, p = _hadoop_path(spark, f"{path.rstrip('/')}/{marker}")
    fs.create(p, True).close()


def is_marked(spark: SparkSession, path: str, marker: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{marker}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging data), its success marker first."""
    fs, done = _hadoop_path(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")
    fs.delete(done, False)
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder: `spark.checkpoint.dir`, made up only for local sessions without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = sc.getConf().get(CHECKPOINT_CONF, None)
    if not named:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        named = tempfile.mkdtemp(prefix="playpulse-")
    sc.setCheckpointDir(named)
    return (sc.getCheckpointDir() or named).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, path: str, mode: str, partition_cols: tuple[str, ...]) -> None:
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write `df` partitioned by `partition_cols`, replacing only the partitions it holds."""
    _write(df, path, "dynamic", partition_cols)


def overwrite_table(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace a whole partitioned table. Its success marker appears when it is complete."""
    _write(df, path, "static", partition_cols)


def overwrite_covered(df: DataFrame, path: str, column: str, covered: Iterable[int]) -> None:
    """Replace the partitions `covered`, whether or not `df` has rows for them.

    A covered partition that existed and gets no row is replaced by an empty one.
    """
    overwrite_partitions(df, path, column)
    stale = {f"{column}={v}" for v in covered} & set(list_dirs(df.sparkSession, path))
    if stale:
        stale -= {f"{column}={r[0]}" for r in df.select(column).distinct().collect()}
    for name in sorted(stale):
        overwrite(df.limit(0).drop(column), f"{path.rstrip('/')}/{name}")


def overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def merge_partitions(
    spark: SparkSession, rows: DataFrame, target: str, staging: str, column: str, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge `rows` into the partitions of `target` that they touch, surviving a stop at any point.

    `combine` turns old and new rows into merged ones; merging the same rows again must change
    nothing, and order must not matter. The merged partitions are first written whole to a copy
    under `staging` and then swapped in. A complete copy that a stopped run left there, whose
    rows may not have reached the table, is merged along with `rows`: nothing it held is lost,
    and nothing merged since is undone. Copies of earlier runs are marked as applied and kept;
    the copy of this run is removed.

    The touched partition values, at most one per day of data, steer the scan of the target as
    literals, so only those partitions are read.
    """
    staging = staging.rstrip("/")
    copies = [f"{staging}/{name}" for name in list_dirs(spark, staging)]
    left = [c for c in copies if is_complete(spark, c) and not is_marked(spark, c, APPLIED_MARKER)]
    schema = rows.schema
    incoming = rows
    for copy in left:
        incoming = incoming.unionByName(spark.read.schema(schema).parquet(copy).select(*rows.columns))
    touched = [r[0] for r in incoming.select(column).distinct().collect()]
    if path_exists(spark, target):
        current = spark.read.schema(schema).parquet(target).select(*rows.columns)
        incoming = incoming.unionByName(current.where(F.col(column).isin(touched)))
    elif not touched:
        overwrite_table(rows.limit(0), target, column)
    if touched:
        own = f"{staging}/copy-{uuid.uuid4().hex[:12]}"
        overwrite_table(combine(incoming), own, column)
        overwrite_partitions(spark.read.schema(schema).parquet(own).select(*rows.columns), target, column)
        for copy in left:
            mark(spark, copy, APPLIED_MARKER)
        remove_own(spark, own)
