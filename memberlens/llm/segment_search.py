"""The exact top k of inner products, most of them ruled out by statistics of vector segments.

Cut two vectors into segments. From the segments' means and deviations follows a lower bound of
the vectors' distance, and with their lengths an upper bound of their inner product. Few long segments
rule out the hopeless candidates cheaply, more and shorter ones the next, and only those that
could still be among the best k have their products computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.tables import written
from memberlens.llm.vectors import integer_vectors, matrix

#: Numbers of segments, coarse to fine.
LEVELS = (1, 4, 16)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row, each segment's mean and deviation times the root of its length.

    The product of two rows' statistics is the greatest inner product that they allow: in each
    segment the means' product is known, and what is left can't exceed the deviations' product.
    """
    edges = np.linspace(0, x.shape[1], segments + 1).astype(int)
    parts = [x[:, a:b] for a, b in zip(edges, edges[1:]) if b > a]
    return np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)], axis=1) if parts else np.zeros((len(x), 1))


def best_of_block(queries: np.ndarray, own: np.ndarray, points: np.ndarray, ids: np.ndarray, starts: np.ndarray, k: int) -> tuple[list, list, list]:
    """For each query its k best (query's place, id, score) in a block of points.

    ``ids`` holds the rows of each point, from its place in ``starts`` to the next one's.
    """
    levels = [(segment_statistics(queries, s), segment_statistics(points, s)) for s in LEVELS]
    many = min(k + 1, len(points))  # one of them may be the query itself
    out: tuple[list, list, list] = ([], [], [])
    for at, query in enumerate(queries):
        left, least = np.arange(len(points)), -np.inf
        for own_statistics, statistics in levels:
            bounds = (statistics if len(left) == len(points) else statistics[left]) @ own_statistics[at]
            hopeful = left[np.argpartition(-bounds, min(many, len(left)) - 1)[:many]]
            if len(hopeful) == many:
                least = max(least, (points[hopeful] @ query).min())
            left = left[bounds * (1 + 1e-9 * np.sign(bounds)) + 0.5 > least]  # scores are whole numbers; rounding can't cost a tie
        scores = points[left] @ query
        if len(left) > many:
            good = scores >= np.partition(scores, -many)[-many]
            left, scores = left[good], scores[good]
        counts = starts[left + 1] - starts[left]
        rows = ids[np.repeat(starts[left] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        scores = np.repeat(scores, counts)
        other = rows != own[at]
        rows, scores = rows[other], scores[other]
        best = np.lexsort((rows, -scores))[:k]
        for part, values in zip(out, (np.full(len(best), at), rows[best], scores[best])):
            part.append(values)
    return out


def top_products(
    df: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
    block: int = 20_000, query_block: int = 5_000,
) -> DataFrame:
    """(query_id, rank, id, score): for each row with ``is_query`` the k rows of the greatest inner products.

    Entries count as floor(scale * entry); ties go to the smaller id; rows with the query's own id don't count. A
    query has fewer than k rows only if there are no more others. Vectors that are null or hold a null or a value that
    isn't finite take no part, nor do rows without an id; repeated rows count once. Vectors are compared with those of
    their own length. Scores are exact below 2^53.

    Queries and points are dealt to blocks by hash, and every two blocks meet in one task, whose size
    ``block`` and ``query_block`` bound. Equal vectors stand in the blocks once, with their k + 1 smallest ids, which
    are all that any query can need; thus large groups of copies cost no more than single rows.
    """
    named = df.withColumn("is_query", F.coalesce(is_query, F.lit(False))).filter(F.col(id_col).isNotNull())
    rows = integer_vectors(named, id_col, vector_col, scale, keep=("is_query",))
    rows = written(rows.groupBy("id", "x").agg(F.max("is_query").alias("is_query")), "integer-vectors")
    wanted = rows.filter("is_query")
    copies = Window.partitionBy("x").orderBy("id")
    first = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    points = written(first.groupBy("x").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")

    blocks = lambda n, size: -(-max(n, 1) // size)
    point_blocks, query_blocks = blocks(points.count(), block), blocks(wanted.count(), query_block)
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    keys = ["query_block", "point_block", "length"]
    asked = wanted.select("id", "x", F.size("x").alias("length"), dealt("id", query_blocks).alias(keys[0]), each(point_blocks).alias(keys[1]))
    searched = points.select("ids", "x", F.size("x").alias("length"), dealt("x", point_blocks).alias(keys[1]), each(query_blocks).alias(keys[0]))
    names = ["query_id", "id", "score"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        ids = right["ids"].combine_chunks()
        starts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        own = left["id"].to_numpy()
        found = best_of_block(matrix(left["x"]).astype(float), own, matrix(right["x"]).astype(float), ids.flatten().to_numpy(), starts, k)
        at, rows, scores = map(np.concatenate, found)
        return pa.table([own[at], rows, scores.astype(np.int64)], names=names)

    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
