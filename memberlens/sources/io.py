"""Writing tables and recording progress so that jobs can stop and resume.

Tables are Parquet folders. A job that rewrites some partitions uses dynamic partition
overwrite, so only the partitions present in its output are replaced. Progress is an
append-only Parquet log of finished units (delivery days or report names); a unit is logged
only after its output is committed, so a rerun after a crash redoes at most the unit in flight,
and every unit's write is idempotent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds data (works for any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Replace exactly the ``partition_col`` partitions present in ``df``; keep all others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Replace the partitions of ``values`` with the rows of ``df``, also those that have none left.

    Rows are rebalanced on the partition column first, so that a partition gets a few files
    instead of one from every task.
    """
    spark = df.sparkSession
    stored = [v for v in values if exists(spark, f"{path}/{partition_col}={v}")]
    write_partitions(df.hint("rebalance", F.col(partition_col)), path, partition_col)
    if stored:
        filled = {r[0] for r in df.select(partition_col).distinct().collect()}  # of the given values
        nothing = df.drop(partition_col).limit(0)
        for value in (v for v in stored if v not in filled):
            nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def written(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a result table to ``path`` and return it as read back, columns in their order."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", F.col(partition_by)).write.mode("overwrite").partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def move_partitions(spark: SparkSession, source: str, target: str, partition_col: str, values: list) -> None:
    """Move the partitions of ``values`` from one table folder to another, where the source has them.

    Both folders are the caller's own and lie in the same file system, so no row is copied.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target))
    for value in values:
        part = f"{partition_col}={value}"
        if fs.exists(path(source, part)) and not fs.rename(path(source, part), path(target, part)):
            raise OSError(f"can't move {part} from {source} to {target}")


def append_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Add rows to a partitioned table without touching existing files."""
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` when it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


PROGRESS_SCHEMA = T.StructType(
    [T.StructField("unit", T.StringType()), T.StructField("finished_at", T.TimestampType())]
)


def finished_units(spark: SparkSession, log_path: str) -> set[str]:
    """Units already recorded as finished. The log holds one short row per unit."""
    if not exists(spark, log_path):
        return set()
    return {r.unit for r in spark.read.schema(PROGRESS_SCHEMA).parquet(log_path).select("unit").distinct().collect()}


def record_finished(spark: SparkSession, log_path: str, units: str | list[str]) -> None:
    """Append finished units to the progress log in one small file."""
    units = [units] if isinstance(units, str) else list(units)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(u, now) for u in units], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def delivery_days(df: DataFrame, column: str = "ingest_date") -> list[_dt.date]:
    """Distinct delivery days of a table, ascending: one value per day, never the rows."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()]


def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
