"""Mine hard negatives: rows that score nearly as high as an anchor's own positives but have another label.

All rows above a threshold are found with an inverted index, dimension by dimension.
A row is listed only for the dimensions that it needs: what is left of it, by its
length, can't lift any anchor's score to the threshold. Scores add up over the
listed dimensions; rows that can't reach the threshold with the rest drop out, and the
others are scored exactly. Thresholds start high and fall for the anchors whose
windows aren't full yet. Each task searches one part of the rows for all anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed
from txnlake.llm.vector_search import exact_products

#: Rows that are indexed together, anchors that are searched together, and dimensions whose lists are read together.
TILE, GROUP, STEP = 8192, 128, 8
#: Rows and anchors of a task at most; below, tasks and rows in each grow alike, so that anchors are sent to few tasks.
PART, SMALLEST = 400_000, 2048
#: Thresholds by their share of the window's upper end, or of the longest vectors' product where it has none.
FALLING = (0.8, 0.6, 0.4)

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_rows(rows: DataFrame, label: Column, scale: int) -> DataFrame:
    """(vec_id, label, vector, dims) of the rows that take part; vector: floor(``scale`` * x) of each component x."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    found = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"),
                         F.col("embedding").cast("array<double>").alias("embedding"))
             .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(finite))
    vector = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    return (found.select("vec_id", F.struct("label", vector.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("dims")))


class Index:
    """An inverted index of some rows of as many dimensions, for thresholds of at least a given one."""

    def __init__(self, matrix: np.ndarray):
        # The dimensions that carry most come first, so that what is left of a row shrinks early.
        self.dimensions = np.argsort(-(matrix * matrix).sum(axis=0), kind="stable")
        self.matrix = matrix[:, self.dimensions]
        self.left = self.remainders(self.matrix)

    @staticmethod
    def remainders(vectors: np.ndarray) -> np.ndarray:
        """The length of what is left of each vector before each step, and 0 after the last."""
        squares = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], STEP), axis=1)
        left = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
        return np.hstack([left, np.zeros((len(vectors), 1))])

    def candidates(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[np.ndarray]:
        """For each anchor the rows that may score ``least`` or more; none that does is missing."""
        wanted = anchors[:, self.dimensions]
        left = self.remainders(wanted)
        slack = 1e-9 * (1 + left[:, :1] * self.left[:, 0].max())
        # A row is listed for a step if what is left of it there could make up a whole score.
        listed = ((left / np.maximum(least, 1e-300)[:, None]).max(axis=0) * self.left >= 1 - 1e-9) if least.min() > 0 \
            else np.ones(self.left.shape, bool)
        steps = listed[:, :-1].sum(axis=1)
        rows = np.flatnonzero(steps)
        rows = rows[np.argsort(-steps[rows], kind="stable")]
        scores = np.zeros((len(anchors), len(rows)))
        for step in range(self.left.shape[1] - 1):
            n = int(np.searchsorted(-steps[rows], -step, side="left"))  # the list of this step
            if not n:
                break
            at = slice(step * STEP, (step + 1) * STEP)
            scores[:, :n] += wanted[:, at] @ self.matrix[rows[:n], at].T
            if step % 2:
                rest = left[:, step + 1, None] * self.left[rows[:n], step + 1]
                alive = (scores[:, :n] + rest + slack >= least[:, None]).any(axis=0)
                keep = np.concatenate([np.flatnonzero(alive), np.arange(n, len(rows))])
                if len(keep) < 0.7 * len(rows):
                    rows, scores = rows[keep], scores[:, keep]
        rest = np.stack([line[steps[rows]] for line in left]) * self.left[rows, steps[rows]]
        for line in scores + rest + slack >= least[:, None]:
            yield rows[line]


class Windows:
    """The best rows found so far for an anchor in each of its windows: scores from ``low`` to ``high``, ``k`` at most."""

    def __init__(self, bounds: list[tuple[int, int]], k: int):
        self.bounds, self.k = bounds, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in bounds]

    def floor(self, i: int) -> int:
        """The score that a row must have to count in a window."""
        return max(self.bounds[i][0], -self.best[i][-1][0] if len(self.best[i]) == self.k else LOWEST)

    def needed(self) -> float:
        return min(self.floor(i) for i in range(len(self.bounds)))

    def found(self, scores: np.ndarray, ids: np.ndarray) -> list[list[tuple[int, int]]]:
        """The windows' best rows with these added, as (-score, vec_id) in order."""
        merged = []
        for i, (_, high) in enumerate(self.bounds):
            at = np.flatnonzero((scores >= self.floor(i)) & (scores <= high))
            if len(at) > self.k:
                reach = np.partition(scores[at], len(at) - self.k)[len(at) - self.k]
                at = at[scores[at] >= reach]
                at = at[np.lexsort((ids[at], -scores[at]))[: self.k]]
            merged.append(sorted([*self.best[i], *zip((-scores[at]).tolist(), ids[at].tolist())])[: self.k])
        return merged


def arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, labels and vectors of rows of as many dimensions, in the order of their ids."""
    order = np.argsort(rows["vec_id"].to_numpy())
    matrix = rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    return rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order], matrix[order]


def search(rows: pa.Table, anchors: pa.Table, same: bool, k: int) -> Iterator[tuple[int, Windows]]:
    """The id and windows of each anchor, filled from rows of the same label, or of others."""
    ids, labels, matrix = arrays(rows)
    anchors = anchors.sort_by("vec_id")
    anchor_ids, anchor_labels, anchor_vectors = arrays(anchors)
    windows = [Windows([(b["low"], b["high"]) for b in bounds], k) for bounds in anchors["bounds"].to_pylist()]
    lengths, anchor_lengths = np.linalg.norm(matrix, axis=1), np.linalg.norm(anchor_vectors, axis=1)
    for first in range(0, len(ids), TILE):
        tile = slice(first, first + TILE)
        index, longest = Index(matrix[tile]), float(lengths[tile].max())
        for start in range(0, len(windows), GROUP):
            waiting = np.arange(start, min(start + GROUP, len(windows)))
            for share in (*FALLING, None):
                needed = np.array([windows[i].needed() for i in waiting], float)
                tops = np.minimum([max(high for _, high in windows[i].bounds) for i in waiting], anchor_lengths[waiting] * longest)
                least = needed if share is None else np.maximum(needed, share * tops)
                full = np.zeros(len(waiting), bool)
                for n, near in enumerate(index.candidates(anchor_vectors[waiting], least)):
                    anchor = waiting[n]
                    near = near + first
                    near = near[((labels[near] == anchor_labels[anchor]) == same) & (ids[near] != anchor_ids[anchor])]
                    scores = exact_products(matrix[near], anchor_vectors[anchor], anchor_lengths[anchor] * longest)
                    found = windows[anchor].found(scores[scores >= least[n]], ids[near][scores >= least[n]])
                    # Full down to this threshold: nothing below it can count any more.
                    full[n] = least[n] <= needed[n] or all(len(b) == k and -b[-1][0] >= least[n] for b in found)
                    if full[n]:
                        windows[anchor].best = found
                waiting = waiting[~full]
                if not len(waiting):
                    break
    yield from zip(anchor_ids.tolist(), windows)


def best_in_windows(rows: DataFrame, anchors: DataFrame, parts: int, blocks: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, number, rank, vec_id, score) of the best ``k`` rows in each window of each anchor; number: the window's.

    Each of ``parts`` parts of the rows meets each of ``blocks`` blocks of anchors in one task.
    """
    def searched(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            found = [(anchor, i, vec_id, -score) for anchor, windows in search(rows, asked, same, k)
                     for i, best in enumerate(windows.best, 1) for score, vec_id in best]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], ["anchor_id", "number", "vec_id", "score"])

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        renamed = df.select(*(F.col(c).alias(c) for c in df.columns))  # both sides come from one table, whose columns Spark would mix up
        return renamed.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))})

    keys = ("part", "block", "dims")
    hits = (dealt(rows, "part", parts, "block", blocks).groupBy(*keys).cogroup(dealt(anchors, "block", blocks, "part", parts).groupBy(*keys))
            .applyInArrow(searched, "anchor_id long, number long, vec_id long, score long"))
    best = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, label: Column | None = None) -> DataFrame:
    """For each anchor and each of its positives the best rows of another label that score ``low`` to ``high`` % of the positive.

    ``rows`` has vec_id, label and embedding (array of float or double); other
    columns are ignored, and ``label`` may replace the label. Components are taken as
    floor(``scale`` * x), scores are inner products. Anchors are the rows whose vec_id
    is divisible by ``every``; an anchor's positives are the ``positives`` other rows of its
    label with the highest scores. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score, higher scores first, ties by
    smaller vec_id, and fewer rows where fewer fit; a positive below zero has none.
    Rows with a null id, label or vector, an empty vector, or a null or non-finite
    component take no part. Rows are compared with those of as many components. Of
    rows with the same vec_id the one with the smallest label counts, then the
    smallest vector.
    """
    whole = checkpointed(whole_rows(rows, F.col("label") if label is None else label, scale))
    n = whole.count()
    parts, blocks = max(int((n / SMALLEST) ** 0.5), n // PART) + 1, n // every // PART + 1
    anchors = whole.where(F.col("vec_id") % every == 0)
    any_score = F.array(F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    near = checkpointed(best_in_windows(whole, anchors.withColumn("bounds", any_score), parts, blocks, True, positives)
                        .select("anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Rounded towards the inside of the window; whole numbers of any size.
    bounds = near.where("positive_score >= 0").select(
        F.col("anchor_id").alias("vec_id"), "number",
        F.expr(f"({low} * CAST(positive_score AS DECIMAL(20, 0)) + 99) div 100").alias("low"),
        F.expr(f"({high} * CAST(positive_score AS DECIMAL(20, 0))) div 100").alias("high"))
    windows = bounds.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("number", "low", "high"))).alias("bounds"))
    hits = best_in_windows(whole, anchors.join(windows, "vec_id"), parts, blocks, False, negatives)
    return (hits.join(near, ["anchor_id", "number"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
