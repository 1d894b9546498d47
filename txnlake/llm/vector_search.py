"""Exact search for the largest inner products, pruned by vector length and angle.

Vectors are dealt into buckets of similar length. A first pass scores each query
against one bucket of long vectors; its k-th best score is a bound that all
results reach. The bound and the lengths give the cosine that a vector must have
with the query to matter in a bucket. If no vector can reach it, the bucket is
skipped. A high cosine narrows down one coordinate of the vector, which is then
tested first; with a low one only the length is. The inner products of the
vectors that remain are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed, small_side

#: Vectors in a bucket, about; a bucket is held in one task's memory.
BUCKET_ROWS = 4096
#: From this cosine on, testing a coordinate leaves out more vectors than it costs.
COORDINATE_COSINE = 0.5
LONG = np.iinfo(np.int64)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, dims, norm, vector) with floor(scale * x) of each component x, as packed doubles.

    Rows with a null id, a null or non-finite component, a null vector or an empty one are left out.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vec_id, embedding in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if not embedding.is_valid or embedding.values.null_count or not len(embedding.values):
                    continue
                x = np.floor(embedding.values.to_numpy().astype(np.float64) * scale)
                if np.isfinite(x).all():
                    out.append((vec_id, len(x), float(np.linalg.norm(x)), x.astype("<f8").tobytes()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.float64(), pa.binary()))],
                                             ["vec_id", "dims", "norm", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id IS NOT NULL")
    return rows.mapInArrow(packed, "vec_id long, dims int, norm double, vector binary")


def exact_products(matrix: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Inner products as longs; ``largest`` bounds their size. Those beyond a long get its smallest or largest value."""
    if largest < 2 ** 52:  # doubles hold every partial sum exactly
        return (matrix @ query).astype(np.int64)
    whole = [int(x) for x in query]
    sums = (sum(int(a) * b for a, b in zip(row, whole)) for row in matrix)
    return np.array([min(max(s, LONG.min), LONG.max) for s in sums], np.int64)


class Bucket:
    """The vectors of one bucket, longest first."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, matrix: np.ndarray):
        order = np.argsort(-norms, kind="stable")
        self.ids, self.norms, self.matrix = ids[order], norms[order], matrix[order]
        self.directions = self.matrix / np.maximum(self.norms, 1e-300)[:, None]

    def best(self, query_id: int, norm: float, query: np.ndarray, bound: float | None, k: int) -> Iterator[tuple[int, int]]:
        """(vec_id, score) of the k best vectors that reach ``bound``, ties by smaller vec_id."""
        end, chosen = len(self.ids), slice(None)
        if bound is not None and bound > 0:
            least = bound / max(norm, 1e-300) * (1 - 1e-9)
            cosine = least / max(self.norms[0], 1e-300)
            if cosine > 1:
                return
            end = int(np.searchsorted(-self.norms, -least, side="right"))
            if cosine >= COORDINATE_COSINE:
                # Directions within the angle tau of the query's have this coordinate within tau of the query's, as angles.
                focus = int(np.argmax(np.abs(query)))
                alpha, tau = np.arccos(np.clip(query[focus] / norm, -1, 1)), np.arccos(cosine)
                low, high = np.cos(min(np.pi, alpha + tau)) - 1e-9, np.cos(max(0.0, alpha - tau)) + 1e-9
                coordinate = self.directions[:end, focus]
                chosen = np.flatnonzero((coordinate >= low) & (coordinate <= high))
        ids = self.ids[:end][chosen]
        scores = exact_products(self.matrix[:end][chosen], query, norm * self.norms[0])
        keep = ids != query_id
        if bound is not None:
            keep &= scores >= bound
        ids, scores = ids[keep], scores[keep]
        if len(ids) > k:  # all that reach the k-th score, ties included
            reach = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            ids, scores = ids[reach], scores[reach]
        order = np.lexsort((ids, -scores))[:k]
        yield from zip(ids[order].tolist(), scores[order].tolist())


def search_buckets(rows: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search results from rows in the order of (bucket, dims, is_query): a bucket's vectors, then the queries for it."""
    key, parts, bucket = None, [], None
    for batch in rows:
        found = []
        names = ("bucket", "dims", "is_query", "vec_id", "norm", "vector", "bound")
        for number, dims, is_query, vec_id, norm, vector, bound in zip(*(batch.column(n).to_pylist() for n in names)):
            if (number, dims) != key:
                key, parts, bucket = (number, dims), [], None
            x = np.frombuffer(vector, "<f8")
            if not is_query:
                parts.append((vec_id, norm, x))
                continue
            if bucket is None:
                if not parts:
                    continue
                ids, norms, matrix = zip(*parts)
                bucket, parts = Bucket(np.array(ids), np.array(norms), np.stack(matrix)), []
            found.extend((vec_id, *hit) for hit in bucket.best(vec_id, norm, x, bound, k))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])


def largest_products(vectors: DataFrame, every: int, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has vec_id (unique whole numbers) and embedding (array of float
    or double); other columns are ignored. Components are taken as
    floor(``scale`` * x). Queries are the rows whose vec_id is divisible by
    ``every``; each is compared with all other rows of as many components.
    Returns query_id, rank (from 1), vec_id and score, fewer than ``k`` rows where
    there are fewer candidates, ties by smaller vec_id. Vectors that are null,
    empty, without id, or hold a null or non-finite component take no part.
    """
    whole = checkpointed(whole_vectors(vectors, scale))
    buckets = max(1, -(-whole.count() // BUCKET_ROWS))
    dealt = checkpointed(whole.repartitionByRange(buckets, F.col("dims"), F.col("norm").desc(), F.col("vec_id"))
                         .withColumn("bucket", F.spark_partition_id()))
    about = checkpointed(dealt.groupBy("dims", "bucket").agg(F.max("norm").alias("longest")))
    ranked = about.withColumn("place", F.row_number().over(Window.partitionBy("dims").orderBy(F.desc("longest"), "bucket")) - 1)
    ranked = checkpointed(ranked.withColumn("long_ones", F.ceil(F.count("*").over(Window.partitionBy("dims")) / 8)))
    queries = dealt.where(F.col("vec_id") % every == 0).drop("bucket")

    def search(asked: DataFrame) -> DataFrame:
        columns = ["bucket", "dims", "is_query", "vec_id", "norm", "vector", "bound"]
        stored = dealt.withColumns({"is_query": F.lit(False), "bound": F.lit(None).cast("double")}).select(columns)
        rows = stored.unionByName(asked.withColumn("is_query", F.lit(True)).select(columns))
        return (rows.repartition("bucket", "dims").sortWithinPartitions("bucket", "dims", "is_query")
                .mapInArrow(lambda batches: search_buckets(batches, k), "query_id long, vec_id long, score long"))

    # Each query starts in one of the buckets of long vectors, chosen by its id so that they share the work.
    first_bucket = F.pmod(F.xxhash64("vec_id"), F.col("long_ones")) == F.col("place")
    started = queries.join(small_side(ranked), "dims").where(first_bucket)
    first = checkpointed(search(started.withColumn("bound", F.lit(None).cast("double"))))
    bounds = first.groupBy("query_id").agg(F.min("score").cast("double").alias("bound"), F.count("*").alias("n"))
    bounds = bounds.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") == k, F.col("bound")).alias("bound"))
    others = (queries.join(bounds, "vec_id", "left").join(small_side(ranked), "dims").where(~first_bucket)
              .where("bound IS NULL OR bound <= 0 OR norm * longest * 1.000001 >= bound"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(search(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
