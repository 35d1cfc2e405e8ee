"""Embeddings projected on their leading components and scaled to unit variance.

Means and covariances are exact integer sums over the distinct vectors, so that neither the order of
rows nor their partitions change the result. Only these sums, as large as the square of the
dimension, reach Spark's driver, where ``eigen`` finds the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.eigen import leading_eigenpairs
from memberlens.llm.rows import bound_batches
from memberlens.llm.tables import written
from memberlens.llm.vectors import integer_vectors, matrix

#: Products of numbers below this, summed over a batch, are exact in floating point.
SMALL = 1 << 20


def summed_products(vectors: DataFrame, size: int, prepare: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows x of y yᵀ, where y = ``prepare``(x) has ``size`` entries.

    Each batch gives one sum per pair of entries, and Spark adds them up by pair.
    """
    pairs = pa.array([f"{i} {j}" for i, j in product(range(size), repeat=2)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                y = prepare(matrix(batch.column(0)))
                total = total + (y.T @ y).ravel()
        if size and not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pairs, pa.array(total.tolist(), pa.int64() if kind == "long" else pa.float64())], names=["pair", "total"])

    sums = np.zeros((size, size), dtype=object if kind == "long" else float)
    summed = vectors.select("x").mapInArrow(run, f"pair string, total {kind}").groupBy("pair").agg(F.sum("total").alias("total"))
    for pair, total in summed.collect():  # a row for each two dimensions
        sums[tuple(map(int, pair.split()))] = total
    return sums


def exact_squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares over the rows of an integer matrix, of any size."""
    safe = np.abs(x).max(initial=0) < 2**31 / max(1, x.shape[1])
    return np.square(x if safe else x.astype(object)).sum(axis=1)


def whiten(
    df: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Vectors become integers x = floor(scale * entry) + offset. The components are unit eigenvectors of the
    covariance of the ``n`` distinct x, numbered from 1 by falling eigenvalue. ``whitened`` is x less the mean,
    projected on the component, over the root of its eigenvalue; ``explained`` the eigenvalue's share of the
    whole variance; ``deviation`` the exact sum of (n * x - sum of all x)² over the entries, as decimal(38, 0);
    ``identity_error`` the largest entry by which the whitened vectors' covariance differs from the identity.

    Vectors that are null or hold a null or a value that isn't finite are left out; repeated ones weigh once
    but each get their rows. Components without variance can't be whitened and have no rows, so one
    distinct vector alone, or an empty table, gives none. Vectors of different lengths are an error.
    """
    spark = df.sparkSession
    bound_batches(spark)
    rows = integer_vectors(df, id_col, vector_col, scale, offset)
    distinct = written(rows.select("x").distinct(), "distinct-vectors")
    entries = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    totals = sorted(entries.collect())  # a row for each dimension
    if len({r.n for r in totals}) > 1:
        raise ValueError(f"the vectors of {vector_col} differ in length")
    n, size = totals[0].n if totals else 0, len(totals)
    sums = np.array([r.total for r in totals], dtype=np.int64)

    centre = np.round(sums / max(n, 1)).astype(np.int64)  # within half a unit of the mean, so that products stay small

    def centred(x: np.ndarray) -> np.ndarray:
        y = x - centre
        return y if np.abs(y).max(initial=0) < SMALL else y.astype(object)

    products = summed_products(distinct, size, centred, "long")
    rest = [int(s) - n * int(c) for s, c in zip(sums, centre)]
    covariance = np.array([[(n * products[i, j] - rest[i] * rest[j]) / (n * n) for j in range(size)] for i in range(size)], dtype=float).reshape(size, size)
    values, vectors = leading_eigenpairs(covariance, components)
    scaled = vectors / np.sqrt(values)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n @ scaled

    found = summed_products(distinct, len(values), whitened, "double") / max(n, 1)
    error = float(np.abs(found - np.eye(len(values))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(1))
                deviation = pa.array(exact_squares(n * x - sums).tolist(), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(whitened(x)))], names=["id", "deviation", "all"])

    kind = rows.schema["id"].dataType.simpleString()
    parts = rows.mapInArrow(run, f"id {kind}, deviation decimal(38,0), all array<double>").select("id", "deviation", F.posexplode("all").alias("at", "whitened"))
    explained = F.get(F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)] or [F.lit(0.0)]), F.col("at"))
    return parts.select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
