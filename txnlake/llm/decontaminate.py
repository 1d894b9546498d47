"""Find benchmark items that leaked into documents.

An item of a few dozen words is a tiny part of a long document, so the two
texts' similarity says nothing; what counts is how much of the item the
document contains. Items are put into size classes, and each keeps a MinHash
sketch, its shingles of smallest hash, as long as its class needs: one more than
the shingles that a matching document may lack. Every match therefore shares a
sketch shingle. Documents are probed with all their shingles, as a sketch of a
long document would hold nothing of a short item. Each candidate is then
verified by exact containment over the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed, small_side


def words(text: Column) -> Column:
    """The lower-cased runs of letters and digits of ``text``; none for null."""
    return F.array_remove(F.split(F.coalesce(F.lower(text), F.lit("")), r"[^\p{L}\p{N}]+"), "")


def shingles(column: str, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words in the array ``column``, repeats included."""
    run = ", ".join(f"{column}[i + {k}]" for k in range(size))
    return F.expr(f"IF(size({column}) < {size}, CAST(array() AS ARRAY<BIGINT>), "
                  f"transform(sequence(0, size({column}) - {size}), i -> xxhash64({run})))")


def item_sketches(items: DataFrame, size: int, containment: float) -> DataFrame:
    """(item_id, item_shingles, sketch) of each item with at least ``size`` words.

    Size classes double: 1, 2-3, 4-7, ... distinct shingles.
    """
    found = (items.select("item_id", words(F.col("text")).alias("w"))
             .select("item_id", F.array_sort(F.array_distinct(shingles("w", size))).alias("item_shingles"))
             .where("size(item_shingles) > 0"))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("item_shingles"))) + 1) - 1
    # The small addend keeps a product such as 0.2 * 15 from falling below the whole number it stands for.
    length = F.floor((1 - containment) * largest + 1e-9).cast("int") + 1
    return found.withColumn("sketch", F.slice("item_shingles", F.lit(1), length))


def find_leaks(documents: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8) -> DataFrame:
    """The pairs of a document and an item of which it contains at least ``containment``.

    ``documents`` has doc_id and text, ``items`` has item_id and text; other
    columns are ignored. Words are compared without case and punctuation.
    Returns doc_id, item_id, shared (distinct item shingles in the document),
    item_size (distinct shingles of the item) and containment, once for each
    pair. Null and empty texts, and items under ``size`` words, never match;
    equal items each match.
    """
    sketches = checkpointed(item_sketches(items, size, containment))
    probes = small_side(checkpointed(sketches.select("item_id", F.explode("sketch").alias("shingle"))))
    hashed = (documents.select("doc_id", words(F.col("text")).alias("w"))
              .select("doc_id", F.explode(shingles("w", size)).alias("shingle")))
    candidates = checkpointed(hashed.join(probes, "shingle").select("doc_id", "item_id").distinct())
    wanted = small_side(candidates)
    checked = (documents.join(wanted, "doc_id").select("doc_id", "item_id", words(F.col("text")).alias("w"))
               .select("doc_id", "item_id", shingles("w", size).alias("found"))
               .join(small_side(sketches.select("item_id", "item_shingles"), 100_000), "item_id")
               .select("doc_id", "item_id", F.size(F.array_intersect("item_shingles", "found")).alias("shared"),
                       F.size("item_shingles").alias("item_size"))
               .withColumn("containment", F.col("shared") / F.col("item_size")))
    return checked.where(F.col("containment") >= containment).distinct()


def remove_leaks(documents: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8) -> DataFrame:
    """``documents``, with all its columns, without those in which ``find_leaks`` finds an item."""
    leaked = checkpointed(find_leaks(documents, items, size, containment).select("doc_id").distinct())
    return documents.join(small_side(leaked), "doc_id", "left_anti")
