"""Readers of the engine's Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasekit import schemas

# Tables whose rows are parsed with CPU-heavy patterns, and the unique key
# that spreads them evenly.
SPREAD_KEYS = {"captures": "capture_id"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` read with the table's declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so a job that
    uses three columns of ``captures`` never reads page bodies it does not need.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    key = SPREAD_KEYS.get(name)
    return spread(df, key) if key else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan over every task slot when it has fewer splits than slots.

    A large Parquet row group is one split, so a small table of long pages
    would be parsed by a single task.  Below the slot count the rows are
    hash-partitioned on a unique key (even, and deterministic on retry);
    filters and column pruning still run below the exchange, so only the
    needed columns of the needed rows move.  A table with enough splits, as
    any large table has, is returned unchanged, with no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, key)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).captures``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def load_coordinate_index(spark: SparkSession, path: str) -> DataFrame:
    """A saved coordinate index (``api_number, latitude, longitude, row_no``); a missing path is empty."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], "api_number string, latitude double, longitude double, row_no bigint")
    return spark.read.parquet(path)
