"""Judge documents by co-training two classifiers on few labels.

One classifier sees a document's words and signs, the other what surrounds them:
source, language, length and layout. In each round both are fitted, then each
passes the unlabelled documents of the whole corpus that it is sure about to the
other one, as examples. Labelled documents held out of the training calibrate how
sure each classifier is, and their combination, which scores all documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed

SIGNS = re.compile(r"[^\W\d_]+|[^\w\s]+")
#: Letters of a word's beginning that count as a feature of its own, which inflected forms and compounds share.
STEM = 4
#: A classifier passes on the documents whose calibrated probability of being good, or bad, is at least this.
SURE = 0.98
#: Features of fewer labelled documents than this can't stand out from chance.
LEAST_SEEN = 5
#: Weight of a pseudo-labelled document beside a labelled one.
PSEUDO_WEIGHT = 0.1


class Hashes(dict):
    """Maps a string to its 32-bit hash, remembering up to 200,000."""

    def __missing__(self, name: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[name] = found = zlib.crc32(name.encode())
        return found


HASHES = Hashes()


def text_features(text: str) -> set[int]:
    """Hashes of the distinct words, of their beginnings, and of the runs of signs."""
    words = set(SIGNS.findall(text.lower()))
    return set(map(HASHES.__getitem__, words | {f"{w[:STEM]}-" for w in words}))


def metadata_features(text: str, source: str | None, lang: str | None) -> set[int]:
    """Hashes of the source and language, and of measures of length and layout in steps."""
    kinds = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size, words, lines = max(1, int(kinds.sum())), text.split(), text.count("\n") + 1
    share = {"capitals": kinds[65:91].sum(), "digits": kinds[48:58].sum(), "spaces": kinds[32],
             "signs": kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()}
    found = [f"source {source}", f"lang {lang}", f"size {size.bit_length()}", f"line {(size // lines).bit_length()}"]
    found += [f"{name} {round(25 * float(n / size))}" for name, n in share.items()]
    # Long texts repeat more words, so the share of distinct words means something only together with the length.
    distinct = round(10 * len(set(words)) / max(1, len(words)))
    found += [f"distinct {distinct}", f"distinct {distinct} of {len(words).bit_length()}"]
    return set(map(HASHES.__getitem__, found))


class Rows(NamedTuple):
    """Feature sets of documents: ``features`` of row i from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, sets: list[bytes]) -> Rows:
        return cls(np.concatenate([[0], np.cumsum([len(s) // 4 for s in sets])]).astype(np.int64), np.frombuffer(b"".join(sets), "<u4"))

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))

    def numbered(self, vocabulary: np.ndarray) -> Rows:
        """These sets with places in the sorted ``vocabulary`` instead of hashes, without the features that it lacks."""
        if not len(vocabulary):
            return Rows(np.zeros_like(self.starts), np.zeros(0, "<u4"))
        at = np.minimum(np.searchsorted(vocabulary, self.features), len(vocabulary) - 1)
        known = vocabulary[at] == self.features
        return Rows(np.concatenate([[0], np.cumsum(known)])[self.starts], at[known].astype("<u4"))

    def sets(self) -> list[bytes]:
        return [self.features[a:b].tobytes() for a, b in zip(self.starts[:-1], self.starts[1:])]

    def totals(self, values: np.ndarray, size: int) -> np.ndarray:
        """For each of ``size`` features the sum of ``values`` over the rows with it, and last the sum over all rows."""
        return np.append(np.bincount(self.features, values[self.row_numbers()], size), values.sum())

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each row's sum of its features' ``weights`` and of the last weight, the bias."""
        return weights[-1] + np.bincount(self.row_numbers(), weights[self.features], len(self.starts) - 1)


def chance_of(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def lessons(rows: Rows, scores: np.ndarray, verdicts: np.ndarray, size: int) -> np.ndarray:
    """What a view learns from documents that the other view finds surely good (1) or surely bad (-1).

    For bad and for good documents, three sums per feature: the documents, the slope of
    their logistic loss at the view's present ``scores``, and a bound of its curvature.
    Sums of parts of the corpus add up to those of the whole.
    """
    features = np.diff(rows.starts) + 1
    return np.array([[rows.totals(np.where(verdicts == sign, x, 0.0), size) for x in (1.0, chance_of(scores) - good, features / 4)]
                     for good, sign in ((0, -1), (1, 1))])


def fitted(rows: Rows, good: np.ndarray, start: np.ndarray, taught: np.ndarray, steps: int = 120, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression, by gradient descent with adaptive steps from ``start``.

    It learns from the labelled ``rows`` and from ``taught``, the sums of ``lessons``:
    slope and curvature bound the loss over all those documents from above, so
    that lowering the bound lowers the loss without another look at them.
    """
    size = len(start) - 1
    labelled = np.array([(good == c).sum() for c in (0, 1)])
    # Pseudo-labels count less than labels, and together never more than half as much, however large the corpus is.
    each = np.minimum(PSEUDO_WEIGHT, 0.5 * labelled / np.maximum(taught[:, 0, -1], 1))
    with_good = rows.totals(good, size)[:-1] + each[1] * taught[1, 0, :-1]
    seen = with_good + rows.totals(1 - good, size)[:-1] + each[0] * taught[0, 0, :-1]
    rate = labelled[1] / labelled.sum()
    # How far the share of good documents with a feature is from the overall share, in standard errors.
    apart = np.abs(with_good - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 0.5)
    # Of so many features, the most striking one gets about this far by chance alone; the others say nothing.
    chosen = np.append((apart > np.sqrt(2 * np.log(size + 1))) | (start[:-1] != 0), True)
    keep = chosen[rows.features]
    rows = Rows(np.concatenate([[0], np.cumsum(keep)])[rows.starts], rows.features[keep])
    balance = 0.5 / labelled
    weight = balance[good.astype(int)]
    slopes, curves = np.einsum("c,ckf->kf", each * balance, taught[:, 1:])
    w = start.copy()
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        slope = rows.totals(weight * (chance_of(rows.scores(w)) - good), size) + slopes + curves * (w - start)
        slope[:-1] += penalty * w[:-1]
        slope *= chosen
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return w


def calibrated(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights and, last, a bias that turn columns of scores into log-odds of being good (Newton's method)."""
    x = np.column_stack([scores, np.ones(len(good))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = 0.05 * np.eye(len(w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (good - p) - ridge @ w)
    return w


class Judge(NamedTuple):
    """The weights of both classifiers, the calibration of each, and that of the two together."""

    views: tuple[np.ndarray, np.ndarray]
    alone: tuple[np.ndarray, np.ndarray]
    joint: np.ndarray

    @classmethod
    def of(cls, views: tuple[np.ndarray, np.ndarray], held: tuple[Rows, Rows], good: np.ndarray) -> Judge:
        """Calibrate the classifiers on documents that they haven't learnt from."""
        scores = np.column_stack([r.scores(w) for r, w in zip(held, views)])
        return cls(views, tuple(calibrated(scores[:, [i]], good) for i in (0, 1)), calibrated(joint_features(scores), good))

    def __call__(self, rows: tuple[Rows, Rows]) -> np.ndarray:
        """Columns: probability of being good by text, by metadata and by both."""
        scores = np.column_stack([r.scores(w) for r, w in zip(rows, self.views)])
        odds = [scores[:, i] * a[0] + a[1] for i, a in enumerate(self.alone)] + [joint_features(scores) @ self.joint[:-1] + self.joint[-1]]
        return chance_of(np.column_stack(odds))

    def teach(self, rows: tuple[Rows, Rows]) -> list[np.ndarray]:
        """The lessons of unlabelled ``rows`` for each view: what the other is sure about, unless the view is sure of the opposite."""
        sure = [np.where(p >= SURE, 1, np.where(p <= 1 - SURE, -1, 0)) for p in self(rows).T[:2]]
        return [lessons(r, r.scores(w), np.where(own == -other, 0, other), len(w) - 1)
                for r, w, own, other in zip(rows, self.views, sure, sure[::-1])]


def joint_features(scores: np.ndarray) -> np.ndarray:
    """Both scores, bounded so that no view outweighs a clear verdict of the other, and the lower one."""
    bounded = np.clip(scores, -6, 6)
    return np.column_stack([bounded, bounded.min(axis=1)])


def both_views(texts: list[str | None], sources: list[str | None], langs: list[str | None]) -> tuple[list[bytes], list[bytes]]:
    pack = lambda found: np.fromiter(found, "<u4", len(found)).tobytes()
    return ([pack(text_features(t or "")) for t in texts],
            [pack(metadata_features(t or "", s, g)) for t, s, g in zip(texts, sources, langs)])


def featured(rows: DataFrame, vocabularies: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """doc_id, good, and the features of both views: hashes, or places in the ``vocabularies`` if given."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                views = both_views(*(part.column(c).to_pylist() for c in ("text", "source", "lang")))
                if vocabularies is not None:
                    views = [Rows.of(v).numbered(names).sets() for v, names in zip(views, vocabularies)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("good"), *(pa.array(v, pa.binary()) for v in views)],
                                                 ["doc_id", "good", "text", "metadata"])

    return rows.mapInArrow(found, "doc_id long, good double, text binary, metadata binary")


def view_rows(batch: pa.RecordBatch | pa.Table) -> tuple[Rows, Rows]:
    return Rows.of(batch["text"].to_pylist()), Rows.of(batch["metadata"].to_pylist())


def corpus_lessons(unlabelled: DataFrame, judge: Judge) -> list[np.ndarray]:
    """The lessons of all ``unlabelled`` documents for each view, summed by Spark."""
    shapes = [(2, 3, len(w)) for w in judge.views]
    ends = np.cumsum([0] + [int(np.prod(s)) for s in shapes])

    def taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(ends[-1])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                sums += np.concatenate([x.ravel() for x in judge.teach(view_rows(batch.slice(at, 1000)))])
        place = np.flatnonzero(sums)
        # Whole numbers add up to the same sum in any order.
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.rint(sums[place] * 1024).astype(np.int64))], ["place", "part"])

    total = (unlabelled.select("text", "metadata").mapInArrow(taught, "place long, part long")
             .groupBy("place").agg(F.sum(F.col("part").cast("double")).alias("total")).toArrow())
    sums = np.zeros(ends[-1])
    sums[total["place"].to_numpy()] = total["total"].to_numpy() / 1024
    return [sums[a:b].reshape(s) for a, b, s in zip(ends[:-1], ends[1:], shapes)]


def score_quality(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000, rounds: int = 2,
                  least_score: float = 0.5) -> DataFrame:
    """The quality of every document.

    ``documents`` has doc_id, text, source and lang, ``labels`` has doc_id and good
    (boolean); other columns are ignored. Returns doc_id, text_score,
    metadata_score, score (probabilities of being good) and accepted (score at
    least ``least_score``) for each document. Null texts count as empty. Labels
    that are null or of no document are ignored, and a document with several is
    good if all say so. With under two good or bad labelled documents to learn
    or to calibrate from, all scores are null and every document is accepted.

    The classifiers learn from about ``most_labelled`` labelled documents, chosen
    by a hash of their ids, and in each of the ``rounds`` from all other documents
    that one of them is sure about. Features in fewer than ``LEAST_SEEN`` of the
    labelled documents are ignored.
    """
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    known = checkpointed(labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id")
                         .agg(F.min("good").cast("double").alias("good")))
    chosen = F.broadcast(checkpointed(known.where(chance < most_labelled / max(1, known.count()))))  # at most the bound, give or take chance
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                            F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"))
    sample = featured(rows.join(chosen, "doc_id")).toArrow().sort_by("doc_id")
    good = sample["good"].to_numpy()
    held = np.random.default_rng(0).random(len(good)) < 0.25
    if min((good[s] == c).sum() for s in (held, ~held) for c in (0, 1)) < 2:
        none = F.lit(None).cast("double")
        return rows.select("doc_id", none.alias("text_score"), none.alias("metadata_score"), none.alias("score"), F.lit(True).alias("accepted"))
    hashed = view_rows(sample)
    vocabularies = tuple(names[n >= LEAST_SEEN] for names, n in (np.unique(v.features, return_counts=True) for v in hashed))
    split = [tuple(Rows.of(v).numbered(names) for v, names in zip((part["text"].to_pylist(), part["metadata"].to_pylist()), vocabularies))
             for part in (sample.filter(pa.array(~held)), sample.filter(pa.array(held)))]
    del sample, hashed

    corpus = checkpointed(featured(rows.join(chosen, "doc_id", "left"), vocabularies))
    weights = [np.zeros(len(names) + 1) for names in vocabularies]
    taught = [np.zeros((2, 3, len(w))) for w in weights]
    for turn in range(rounds + 1):
        weights = [fitted(r, good[~held], w, t) for r, w, t in zip(split[0], weights, taught)]
        judge = Judge.of(tuple(weights), split[1], good[held])
        if turn < rounds:
            taught = corpus_lessons(corpus.where("good IS NULL"), judge)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, judge(view_rows(part)).T)],
                                                 ["doc_id", "text_score", "metadata_score", "score"])

    return (corpus.select("doc_id", "text", "metadata").mapInArrow(scored, "doc_id long, text_score double, metadata_score double, score double")
            .withColumn("accepted", F.col("score") >= least_score))
