"""Cutting a plan in two at a table in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberlens.session import job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet in the shared folder and read back.

    What comes after doesn't compute it again, survives lost executors, and knows its size: Spark
    then broadcasts it in joins only if it is small enough.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
