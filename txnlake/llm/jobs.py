"""The text operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import (decontaminate, divergence, extraction, hard_negatives, language_model, line_dedup, packing, quality, repeats,
                         simhash, token_counts, url_reputation, vector_search)
from txnlake.llm.common import table

#: Hand-written decisions on urls: verdict, then host and path.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def good_labels(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, good) of the labelled documents; good: of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return table(spark, root, "labels").select("doc_id", good.alias("good"))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_dedup.remove_shared_lines(table(spark, root, "documents"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on every page's url.

    A page's outcome is that of the document it was cut into, whose id is the
    number after the language in the page's path; pages without such a number or
    label have no outcome.
    """
    pages = table(spark, root, "pages").select("page_id", "url")
    labels = good_labels(spark, root).select("doc_id", (~F.col("good")).alias("bad"))
    number = F.expr(r"try_cast(regexp_extract(url, '(?s)^.*?://[^/?#]*/[a-z]{2}/([0-9]+)', 1) AS BIGINT)")
    outcomes = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", "bad")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.largest_products(table(spark, root, "embeddings"), every=50)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The size of every document in bytes and tokens."""
    return token_counts.count_tokens(table(spark, root, "documents"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack(table(spark, root, "documents"))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_text(table(spark, root, "pages"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document."""
    return quality.score_quality(table(spark, root, "documents"), good_labels(spark, root))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document is like the documents labelled good than like the corpus."""
    return language_model.loss_difference(table(spark, root, "documents"), good_labels(spark, root).where("good").select("doc_id"))


def hard_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector's label is moved on by one first, as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, root, "embeddings"), label=label)


def repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the text that is left."""
    return (repeats.remove_repeats(table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed"))


def source_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words."""
    return divergence.audit_sources(table(spark, root, "documents"))
