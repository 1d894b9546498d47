"""Remove lines that repeat across sites, such as licence notes, menus and shared passages.

What marks such a line is not how often it occurs but on how many sites. That
number is estimated for every line with a HyperLogLog sketch of its sites; the
sketches merge in the aggregation, so that a line on millions of pages costs no
more than any other. Only lines whose estimate lies within the sketch's error
of the threshold get an exact distinct count. One copy of each line stays, so
no text is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed, free_name, small_side

#: log2 of the sketch's registers; its relative standard error is 1.04 / sqrt(2 ** SKETCH_BITS), here 3.3 %.
SKETCH_BITS = 10
#: Estimates off the threshold by more than this share (four standard errors) are taken as they are.
SKETCH_MARGIN = 0.13


def line_key(line: Column) -> Column:
    """96 bits that identify a line without regard to case and outer blanks; null if it is blank."""
    plain = F.lower(F.btrim(line, F.lit(" \t\r")))
    return F.when(plain != "", F.struct(F.xxhash64(plain).alias("a"), F.hash(plain).alias("b")))


def document_lines(documents: DataFrame, site: str) -> DataFrame:
    """(doc_id, version, site, position, key) of each line that isn't blank; version tells texts of the same doc_id apart.

    A null site counts as a site of its own.
    """
    return (documents.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                             F.posexplode(F.split("text", "\n")).alias("position", "line"))
            .select("doc_id", "version", "site", "position", line_key(F.col("line")).alias("key"))
            .where("key IS NOT NULL"))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(key, first) of the lines on at least ``min_sites`` sites; first: doc_id, version and position of the copy that stays."""
    spread = checkpointed(
        lines.groupBy("key").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"),
                                 F.min(F.struct("doc_id", "version", "position")).alias("first"))
        .select("key", "first", F.hll_sketch_estimate("sites").alias("estimate"))
        .where(F.col("estimate") >= min_sites * (1 - SKETCH_MARGIN)))
    unsure = spread.where(F.col("estimate") <= min_sites * (1 + SKETCH_MARGIN))
    counted = (lines.join(small_side(unsure.select("key")), "key", "left_semi").select("key", "site").distinct()
               .groupBy("key").count().where(F.col("count") >= min_sites).select("key"))
    sure = spread.where(F.col("estimate") > min_sites * (1 + SKETCH_MARGIN))
    return checkpointed(sure.select("key", "first").unionByName(unsure.join(counted, "key").select("key", "first")))


def remove_shared_lines(documents: DataFrame, min_sites: int = 5, site: str = "source") -> DataFrame:
    """``documents`` without the lines that occur on at least ``min_sites`` sites, but for each line's first copy.

    The first copy is the one in the document of smallest doc_id. Returns one row
    for each document with all its columns, text being the lines that are left,
    and a last column ``lines_removed``. Texts without such lines, null ones
    included, stay as they are; a text of nothing else becomes empty. Blank
    lines are never removed. Rows with the same doc_id but other texts are documents of
    their own; wholly repeated rows are treated alike. A null doc_id comes before all others. If ``documents`` has a column ``lines_removed``,
    the new one gets underscores in front.
    """
    lines = checkpointed(document_lines(documents, site))
    removed = (lines.join(small_side(shared_lines(lines, min_sites)), "key")
               .where(~F.struct("doc_id", "version", "position").eqNullSafe(F.col("first")))
               .groupBy("doc_id", "version").agg(F.collect_set("position").alias("removed")))
    name, gone, split, owner, version = (free_name(documents, c) for c in ("lines_removed", "removed", "split_lines", "owner", "version"))
    removed = removed.select(F.col("doc_id").alias(owner), F.col("version").alias(version), F.col("removed").alias(gone))
    marked = (documents.join(removed, F.col("doc_id").eqNullSafe(F.col(owner)) & (F.xxhash64("text") == F.col(version)), "left")
              .withColumn(split, F.when(F.col(gone).isNotNull(), F.split("text", "\n"))))
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
    kept = F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept)
    return marked.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns],
                         F.coalesce(F.size(gone), F.lit(0)).alias(name))
