"""Row-wise text operators: computed columns beside the input's, one bounded Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Limit the bytes of one Arrow batch, so that long texts don't pile up in a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def column(df: DataFrame, name: str) -> int:
    """Position of the first column called ``name``."""
    return df.columns.index(name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def add_columns(
    df: DataFrame,
    text_col: str,
    fields: list[T.StructField],
    start: Callable[[], Callable[[list[str]], list]],
) -> DataFrame:
    """``df`` with ``fields`` computed from each text.

    ``start`` runs once per task and returns a function from a list of texts to one list (or
    Arrow array) per field. A null text is handed over as an empty one. A column of ``df`` that
    has the name of a computed one is replaced. No row moves between partitions.
    """
    bound_batches(df.sparkSession)
    new = [f.name for f in fields]
    keep = [i for i, name in enumerate(df.columns) if name not in new]
    schema = T.StructType([df.schema.fields[i] for i in keep] + fields)
    out = to_arrow_schema(schema)
    at = column(df, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            values = compute([text or "" for text in batch.column(at).to_pylist()])
            arrays = [batch.column(i) for i in keep] + [
                v if isinstance(v, pa.Array) else pa.array(v, out.field(name).type) for name, v in zip(new, values)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)
