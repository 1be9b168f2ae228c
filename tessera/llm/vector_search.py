"""Exact search for the vectors with the highest inner products.

Every vector is summed up at several resolutions: cut into a few segments, then
into more, each with its mean and its deviation.  By the Cauchy-Schwarz
inequality, means and deviations of two vectors bound their distance from below,
and so their inner product from above.  Each query drops the vectors that can't
be among its best, with the coarse sums first and the finer ones for what is
left, and works out exact products for the survivors only.

Vectors and queries are dealt into groups, and each pair of groups is one task of
bounded size.  The best of each task are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read, store

#: Segments at each resolution.
RESOLUTIONS = (4, 16)
#: Vectors and queries in a group, about; and the least number of groups of vectors.
GROUP_VECTORS, GROUP_QUERIES, LEAST_GROUPS = 16384, 2048, 48
_RESULT = "query_id long, query long, vec_id long, score long"


def segment_sums(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Columns whose products bound the inner products of the vectors from above: for each
    segment, its scaled mean and its scaled deviation."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    scaled = [m * p.shape[1] ** 0.5 for m, p in zip(means, parts, strict=True)]
    deviations = [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for m, p in zip(means, parts, strict=True)]
    return np.stack([*scaled, *deviations], axis=1)


def best_products(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, the rows of its k best vectors (smaller ids first among equals)
    and their products.  Vectors with the query's own id take no part."""
    levels = [(segment_sums(vectors.astype(float), s), segment_sums(queries.astype(float), s)) for s in RESOLUTIONS]
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    exact = vectors.astype(float) if largest < 2**53 else vectors  # doubles hold such products exactly
    slack = 1e-9 * largest + 1e-6
    for q, query in enumerate(queries.astype(exact.dtype)):
        left = np.flatnonzero(ids != own[q])
        least = -np.inf
        for sums, of_query in levels:
            bound = sums[left] @ of_query[q]
            if len(left) > k:
                likely = left[np.argpartition(-bound, k)[:2 * k]]
                if len(likely) >= k:
                    least = max(least, np.sort(exact[likely] @ query)[-k])
                left = left[bound + slack >= least]
        products = exact[left] @ query
        order = np.lexsort((ids[left], -products))[:k]
        yield q, left[order], products[order].astype(np.int64)


def _search(k: int):
    def pairs(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], []]
        if vectors.num_rows and queries.num_rows:
            ids, own, marks = (t[c].to_numpy() for t, c in ((vectors, "vec_id"), (queries, "vec_id"), (queries, "query")))
            values = [np.asarray(t["vector"].combine_chunks().flatten()) for t in (vectors, queries)]
            rows, asked = (v.reshape(t.num_rows, -1) for v, t in zip(values, (vectors, queries), strict=True))
            for q, found, products in best_products(rows, ids, asked, own, k):
                for column, part in zip(out, (np.full(len(found), own[q]), np.full(len(found), marks[q]), ids[found], products), strict=True):
                    column.append(part)
        return pa.table({n: np.concatenate(c).astype(np.int64) if c else pa.array([], pa.int64())
                         for n, c in zip(("query_id", "query", "vec_id", "score"), out, strict=True)})

    return pairs


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all other rows of ``vectors`` (vec_id, vector).

    ``vector`` is an array of long.  ``is_query`` picks the queries; one is not
    compared with rows of its own id.  Returns query_id, rank (from 1), vec_id
    and score; equal scores go by smaller vec_id, and a query has fewer rows if
    there are fewer others.  Rows without id, and null or empty vectors or such with a null
    component, take no part; vectors of different length aren't compared.
    Repeated rows are found as often as they occur, and asked once.
    """
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    vectors = store(vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
                    .select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.size("vector").alias("length"),
                            is_query.alias("asked")), "vectors")
    total, asked = vectors.agg(F.count(F.lit(1)), F.count(F.when(F.col("asked"), 1))).first()
    groups = max(LEAST_GROUPS, -(-total // GROUP_VECTORS))
    query_groups = max(1, -(-asked // GROUP_QUERIES))
    queries = (vectors.where("asked").select("vec_id", "vector", "length", F.xxhash64("vector").alias("query"))
               .dropDuplicates(["vec_id", "query"])
               .withColumn("query_group", F.pmod(F.xxhash64("vec_id"), F.lit(query_groups)))
               .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))))
    dealt = (vectors.select("vec_id", "vector", "length")
             .withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)))
             .withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1)).cast("array<long>"))))
    keys = ["group", "query_group", "length"]
    found = dealt.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_search(k), _RESULT)
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest products for each whose vec_id is divisible by 100.

    Components are scaled to whole numbers, floor(1024 x).
    """
    parts = F.transform("embedding", lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.floor(x.cast("double") * 1024)))
    vectors = read(spark, data_dir, "embeddings").select("vec_id", parts.alias("vector"))
    return top_products(vectors, F.col("vec_id") % 100 == 0)
