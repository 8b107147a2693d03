"""Read input tables and files with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    try_validate_utf8,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardrisk.folders import Folder
from cardrisk.schemas import REPLAY_FILE_SCHEMA, TABLE_SCHEMAS

_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def trigger_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch in bytes, scaled to cluster parallelism."""
    return _BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream, for jobs that don't depend on row order."""
    table = Folder(spark, data_dir) / f"{name}.parquet"
    # The streaming file source requires a folder or a glob, so match a single file with a glob.
    path = f"{data_dir}/{{{name}}}.parquet" if table.is_file() else table.path
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", trigger_bytes(spark)).parquet(path)


def read_replay_files(folder: Folder) -> DataFrame:
    """Read the JSON files under a path, one row per file.

    ``file_id`` is a hash of the file path. A missing path yields one row with null text. A file
    that is not valid UTF-8 gets empty text and is treated as malformed.
    """
    if not folder.exists():
        missing = values_to_dataframe(folder.spark, "file_name", [folder.path])
        return conform_to_schema(
            missing.withColumn("file_id", xxhash64("file_name")), REPLAY_FILE_SCHEMA
        )
    reader = folder.spark.read.options(
        pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return reader.load(folder.path, format="binaryFile").select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        coalesce(try_validate_utf8("content"), lit("")).alias("file_text"),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    columns = {
        name: col(name) if name in existing_columns else lit(None)
        for name in schema.names
    }
    return df.select(*(columns[f.name].cast(f.dataType).alias(f.name) for f in schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)


def values_to_dataframe(
    spark: SparkSession, column_name: str, values: Sequence
) -> DataFrame:
    """Create a single-column DataFrame, for reports with one row per job parameter value."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )
