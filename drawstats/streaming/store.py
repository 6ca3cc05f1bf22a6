"""Versioned result tables written by streaming refreshes.

Each refresh writes a complete new version under ``<root>/v=<epoch>`` and
only then records the epoch in its own folder ``<root>/commits/version=<epoch>``.
Readers take the newest committed version, so they never see a half-written
refresh.  A replayed micro-batch rewrites the same version, so writes are
idempotent and the streaming checkpoint makes the whole refresh exactly-once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:020d}"


def commit_path(root: str, version: int) -> str:
    return f"{root}/commits/version={version}"


def commit(spark: SparkSession, root: str, version: int) -> None:
    """Record ``version`` as complete: one small folder per version under ``<root>/commits``."""
    (spark.range(1).select(F.current_timestamp().alias("committed_at"))
     .write.mode("overwrite").parquet(commit_path(root, version)))


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    """Whether ``version`` was committed, from its own folder alone."""
    try:
        spark.read.parquet(commit_path(root, version))
    except AnalysisException:
        return False
    return True


def committed_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed version (below ``before`` when given), or None.

    Versions are consecutive (micro-batch ids, or one more than the last), so
    a refresh asking for the version before its own looks at that single
    commit first; only when it is missing are all commit records read.
    """
    if before is not None and before > 0 and is_committed(spark, root, before - 1):
        return before - 1
    try:
        commits = spark.read.parquet(f"{root}/commits")
    except AnalysisException:
        return None
    if "version" not in commits.columns:
        return None
    if before is not None:
        commits = commits.where(F.col("version") < before)
    return commits.agg(F.max("version")).first()[0]


def write_part(df: DataFrame, path: str) -> DataFrame:
    """Write a part of a version that later parts are made from, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refuse_old(spark: SparkSession, root: str, version: int) -> None:
    """Stop a stream that would write behind newer committed versions.

    That happens when it starts with a new checkpoint on an existing result
    folder: its batches count from 0 again, while readers keep the newest version.
    """
    if is_committed(spark, root, version + 1):
        raise ValueError(f"{root} already holds versions after {version}: "
                         "resume with the old checkpoint, or start on a new result folder")


def publish(df: DataFrame, root: str, version: int, fmt: str = "parquet") -> None:
    """Write one complete version of a single result table and commit it."""
    df.write.mode("overwrite").format(fmt).save(version_path(root, version))
    commit(df.sparkSession, root, version)


def read_current(spark: SparkSession, root: str, schema=None, fmt: str = "parquet", table: str = "",
                 before: int | None = None) -> DataFrame | None:
    """The newest committed version of a result table, or None before the first refresh."""
    version = committed_version(spark, root, before)
    if version is None:
        return None
    path = version_path(root, version) + (f"/{table}" if table else "")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)
