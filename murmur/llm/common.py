"""Helpers shared by the document operators: reading, staging, sampling and Arrow batches."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import run_folder, table_path

BATCH_BYTES = 2 << 20
BROADCAST_ROWS = 1_000_000
SAMPLE_SPACE = 1 << 40
SHARED_CODE: set[str] = set()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_file_order(df: DataFrame) -> DataFrame:
    """``df`` with ``file_part`` and ``file_row``: where each row stands in the files that Spark wrote.

    Sorted by them, a table that was written in some order has that order again,
    which reading alone doesn't keep. Both are null if ``df`` isn't read from files.
    """
    try:
        source = df.metadataColumn("_metadata")
        placed = df.select("*", source["file_name"].alias("_file"), source["row_index"].alias("file_row"))
    except AnalysisException:
        placed = df.select("*", F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("file_row"))
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long")
    return placed.withColumn("file_part", part).drop("_file")


def small(df: DataFrame) -> DataFrame:
    """``df``, a narrow table that is cheap to count, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    Beyond that Spark chooses the join, which then shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def held_out(key: Column, folds: int = 5) -> Column:
    """True for rows that no model may learn from: crc32 of the key as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all rows if there are no more than that."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(SAMPLE_SPACE)) < F.lit(SAMPLE_SPACE * rows // total))


def prepare_python(spark: SparkSession) -> None:
    """Make this package importable in Python workers and bound their batches in bytes.

    One text may be thousands of times longer than another, so a number of rows bounds nothing.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId not in SHARED_CODE:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="murmur-code-")) / "murmur-code.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in package.rglob("*.py"):
                out.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        SHARED_CODE.add(context.applicationId)


def map_batches(
    df: DataFrame, convert: Callable[[pa.RecordBatch], dict[str, object] | None], schema: str
) -> DataFrame:
    """Apply ``convert`` to Arrow batches of bounded size; it returns the columns of ``schema`` by name."""
    spark = df.sparkSession
    prepare_python(spark)
    arrow = to_arrow(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = convert(batch) if batch.num_rows else None
            if columns is not None:
                yield pa.RecordBatch.from_arrays(
                    [as_array(columns[field.name], field.type) for field in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)


def as_array(values: object, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def to_arrow(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow form of a DDL schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]
