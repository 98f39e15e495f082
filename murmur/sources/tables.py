"""Landed tables, read with fixed schemas.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files). Batch reads go through ``read_table``; streaming
reads of the same datasets through ``stream_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur import schemas
from murmur.session import table_path

SCHEMAS = {
    "statuses": schemas.STATUS,
    "post_lines": schemas.POST_LINE,
    "messages": schemas.MESSAGE,
    "lexicon": schemas.LEXICON,
    "modifiers": schemas.MODIFIERS,
    "tracked_phrases": schemas.TRACKED_PHRASES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` in folder ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: every file landed in it becomes new input.

    A table stored as a single file is watched through its parent folder with a
    file-name filter, since the file source watches folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, _, base = path.rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)
