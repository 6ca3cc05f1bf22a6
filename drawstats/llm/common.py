"""Helpers shared by the text operators: reading columns and storing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.session import run_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a stored table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    This cuts the lineage on storage that outlives any executor, and gives
    Spark the table's true size for planning the joins that follow.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0
