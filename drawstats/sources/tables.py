"""Scans of the stored tables.

Each table is Parquet; jobs name only the columns they need, so the scan's
ReadSchema stays narrow and filters reach the Parquet reader.  Scans run in as
many tasks as the files have splits; no reader reshuffles its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.schema import RAW_HISTORY_SCHEMA

# New files that one micro-batch takes at most.  A longer backlog is worked off
# in several batches, so no batch grows with the backlog.
FILES_PER_TRIGGER = 100


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one stored Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appended wire history: series and the nine wire fields, all text."""
    return read_table(spark, data_dir, "draw_history").select(*RAW_HISTORY_SCHEMA.fieldNames())


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, files_per_trigger: int = FILES_PER_TRIGGER):
    """Stream of new files of table ``name``, at most ``files_per_trigger`` in a micro-batch.

    A table stored as a folder is watched as it is; a table stored as one
    Parquet file is watched through its folder, filtered to that file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_pages(spark: SparkSession, data_dir: str, streaming: bool = False,
               files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stored result pages, in batch or as a stream of newly landed files."""
    stored = read_table(spark, data_dir, "result_pages")
    return stream_table(spark, data_dir, "result_pages", stored.schema, files_per_trigger) if streaming else stored


def read_messages(spark: SparkSession, data_dir: str, streaming: bool = False,
                  files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Records of the draw topic in the layout a broker source returns."""
    stored = read_table(spark, data_dir, "draw_messages")
    return stream_table(spark, data_dir, "draw_messages", stored.schema, files_per_trigger) if streaming else stored


def read_history_stream(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The appended wire history as a stream of new files."""
    full = read_table(spark, data_dir, "draw_history").schema
    return stream_table(spark, data_dir, "draw_history", full, files_per_trigger).select(*RAW_HISTORY_SCHEMA.fieldNames())


def read_page_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Saved result pages as files, one page per file: ``page_id`` (the file path) and ``html``.

    A folder of ``.html`` files works in batch or as a stream of newly
    landed files; each file is read whole.
    """
    reader = spark.readStream if streaming else spark.read
    pages = reader.format("text").option("wholetext", True).load(path)
    return pages.select(F.col("_metadata.file_path").alias("page_id"), F.col("value").alias("html"))
