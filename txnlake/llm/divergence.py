"""Audit how much the sources of a language differ in their use of words.

A source's words give each term a share of a billion. Two sources are compared by
the chi-square distance of their shares, summed over all terms of the language.
A share depends only on how often the source has the term, so terms needn't be
compared one by one: for each source and count a bitmap tells which terms occur that
often, and the bits that two bitmaps have in common count the terms with that pair of
counts. Terms that a source lacks follow by subtraction. Bitmaps with few bits are
kept as lists of their terms. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed

#: What the shares of a source add up to, about.
WHOLE = 1_000_000_000
#: Distinct terms that a task counts before it passes them on.
HELD = 1_000_000
#: Counts of terms in sources that one task compares.
CHUNK = 1_000_000
#: Letters, A-Z lower-cased, and all bytes of characters beyond ASCII; the rest parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def source_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, documents, occurrences), counted by each task on its own."""
    names = ["lang", "source", "term", "documents", "occurrences"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (docs, times) in found.items():
                n = len(times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(times.keys(), pa.binary()).cast(pa.string()),
                     pa.array([docs[term] for term in times], pa.int64()), pa.array(times.values(), pa.int64())], names)
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                terms = text.as_py().translate(TERM_BYTES).split()
                docs, times = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                docs.update(set(terms))
                times.update(terms)
            if sum(len(times) for _, times in found.values()) > HELD:
                yield from passed_on()
        yield from passed_on()

    return documents.mapInArrow(counted, "lang string, source string, term string, documents long, occurrences long")


def share(count: str, total: str, terms: str) -> Column:
    """A term's share of ``WHOLE``, one more than rounded down, with one occurrence added to each term."""
    return F.expr(f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * {WHOLE}) div CAST({total} + {terms} AS DECIMAL(20, 0))")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    return np.array([1 + WHOLE * (count + 1) // max(1, total + terms) for count in counts.tolist()], np.int64)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squares stay below 2**63, since shares don't exceed ``WHOLE`` by more than one."""
    return (p - q) * (p - q) // q


class Levels:
    """The terms of a source by how often it has them: bitmaps of the counts with many terms, a list of the other terms."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, size: int, total: int, vocabulary: int):
        levels, at, often = np.unique(counts, return_inverse=True, return_counts=True)
        level_shares = shares(levels, total, vocabulary)
        many = often * 64 >= size
        self.shares, self.none = level_shares[many], int(shares(np.zeros(1, np.int64), total, vocabulary)[0])
        bits = np.zeros((int(many.sum()), -(-size // 64) * 64), bool)
        inside = many[at]
        bits[(np.cumsum(many) - 1)[at[inside]], terms[inside]] = True
        self.bitmaps = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
        order = np.argsort(terms[~inside])
        self.rare, self.rare_shares = terms[~inside][order], level_shares[at[~inside]][order]
        #: Every count's share, and how many terms have it.
        self.all_shares, self.often, self.terms = level_shares, often, len(terms)

    def has(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which bitmaps have which of the terms: pairs of numbers."""
        return np.nonzero(self.bitmaps[:, terms >> 6] >> (terms & 63).astype(np.uint64) & np.uint64(1))


def joint_cells(a: Levels, b: Levels) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(share in a, share in b, number of terms) of the terms that both have."""
    common = np.stack([np.bitwise_count(bitmap & b.bitmaps).sum(axis=1, dtype=np.int64) for bitmap in a.bitmaps]) \
        if len(a.bitmaps) else np.zeros((0, len(b.bitmaps)), np.int64)
    i, j = np.nonzero(common)
    in_b, of_a = b.has(a.rare)
    in_a, of_b = a.has(b.rare)
    _, x, y = np.intersect1d(a.rare, b.rare, assume_unique=True, return_indices=True)
    return (np.concatenate([a.shares[i], a.rare_shares[of_a], a.shares[in_a], a.rare_shares[x]]),
            np.concatenate([b.shares[j], b.shares[in_b], b.rare_shares[of_b], b.rare_shares[y]]),
            np.concatenate([common[i, j], np.ones(len(of_a) + len(of_b) + len(x), np.int64)]))


def distance(a: Levels, b: Levels, p: np.ndarray, q: np.ndarray, n: np.ndarray, size: int) -> int:
    """The divergence of ``a`` from ``b`` over ``size`` terms; p, q, n: the terms that both have.

    Terms that only one has are all of its terms less the common ones. Steps may
    overflow, but then do so modulo 2**64, and the sum is right again.
    """
    common = n * (divergence(p, q) - divergence(p, b.none) - divergence(a.none, q) + divergence(a.none, b.none))
    return int(common.sum() + (a.often * divergence(a.all_shares, b.none)).sum() + (b.often * divergence(a.none, b.all_shares)).sum()
               + (size - a.terms - b.terms) * divergence(np.int64(a.none), np.int64(b.none)))


def compare(rows: pa.Table, groups: pa.Table) -> pa.Table:
    """(lang, source, other, value) of all pairs of sources, over some terms of one language."""
    terms = rows["term"].combine_chunks().dictionary_encode()
    codes, size = terms.indices.to_numpy().astype(np.int64), len(terms.dictionary)
    owners = rows["source"].to_numpy()
    order = np.argsort(owners, kind="stable")
    names, starts = np.unique(owners[order], return_index=True)
    at = dict(zip(names, np.split(order, starts[1:])))
    counts, none = rows["occurrences"].to_numpy(), np.empty(0, np.int64)
    levels = {g["source"]: Levels(codes[at.get(g["source"], none)], counts[at.get(g["source"], none)], size, g["total"], g["terms"])
              for g in groups.to_pylist()}
    found, sources = [], sorted(levels)
    for i, one in enumerate(sources):
        for other in sources[:i]:
            a, b = levels[one], levels[other]
            p, q, n = joint_cells(a, b)
            found += [(one, other, distance(a, b, p, q, n, size)), (other, one, distance(b, a, q, p, n, size))]
    lang = groups["lang"][0].as_py()
    columns = zip(*found) if found else [[]] * 3
    return pa.table([pa.array([lang] * len(found), pa.string()), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64())))],
                    ["lang", "source", "item", "value"])


def audit_sources(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How far the sources of each language lie apart, and which terms mark each source.

    ``documents`` has text, lang and source, null ones taken as empty; other
    columns are ignored. Terms are runs of letters and of characters beyond ASCII, with
    A-Z lower-cased; those in fewer than ``min_documents`` documents of the language
    are left out. Returns lang, source, part, item, value and rank (from 1, highest value
    first, ties by item). Part ``pair`` has a row for each other source of the
    language, item, with the divergence from it. Part ``term`` has the
    ``top_terms`` terms that the source uses more than its language does. A
    repeated row counts as a document of its own.
    """
    named = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    of_term = Window.partitionBy("lang", "term")
    kept = checkpointed(source_terms(named.withColumn("text", F.col("text").cast("binary"))).repartition("lang", "term")
                        .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
                        .withColumns({"in_documents": F.sum("documents").over(of_term), "in_lang": F.sum("occurrences").over(of_term),
                                      "is_first": F.row_number().over(of_term.orderBy("source")) == 1})
                        .where(F.col("in_documents") >= min_documents).drop("documents", "in_documents"))
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"), F.count_if("is_first").alias("terms"))
    of_lang = Window.partitionBy("lang")
    groups = checkpointed(named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0)
                          .withColumns({"lang_total": F.sum("total").over(of_lang), "terms": F.sum("terms").over(of_lang)}))

    chunks = kept.count() // CHUNK + 1
    dealt = kept.select("lang", "source", "term", "occurrences", F.pmod(F.xxhash64("term"), F.lit(chunks)).alias("chunk"))
    everywhere = groups.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    pairs = (dealt.groupBy("lang", "chunk").cogroup(everywhere.groupBy("lang", "chunk"))
             .applyInArrow(compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    terms = (kept.join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), share("occurrences", "total", "terms").alias("p"),
                     share("in_lang", "lang_total", "terms").alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(best)}).select(columns)
            .unionByName(terms.withColumns({"part": F.lit("term"), "rank": F.row_number().over(best)})
                         .where(F.col("rank") <= top_terms).select(columns)))
