"""Vector columns as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int, offset: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, x) with floor(scale * component) + offset for every component, as long integers, and the columns in ``keep``.

    Rows are left out if their vector is null or holds a null, an infinity or NaN. Repeated rows stay.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * scale) + offset)
    usable = df.filter(F.col(vector_col).isNotNull() & F.forall(vector_col, finite))
    return usable.select(F.col(id_col).alias("id"), whole.alias("x"), *keep)


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The lists of a column as the rows of a matrix; they must be of one length."""
    flat = lists.combine_chunks().flatten() if isinstance(lists, pa.ChunkedArray) else lists.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.empty((0, 0), dtype=np.int64)
