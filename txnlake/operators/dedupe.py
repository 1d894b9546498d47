"""Removing resent payments and finding late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.calendar import seconds_between


#: What the features and fraud rules read of a payment.
EVENT_COLUMNS = ["transaction_id", "user_id", "transaction_timestamp", "amount", "source", "location_city"]


def dedupe_payments(silver_df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``transaction_id``: the first-ingested copy, then the smallest amount.

    With ``columns`` (``transaction_id`` among them) only those are read, shuffled and
    returned, beside what picks the copy.

    A ``min`` over a struct led by ``(ingested_at, amount)`` picks the survivor whole.
    It is an ordinary aggregate, so every map task first reduces its own copies of
    an id (partial aggregation) before the shuffle: an id resent millions of times
    costs one row per task on the wire, not one giant group.
    """
    cols = columns or silver_df.columns
    rest = [c for c in cols if c not in ("transaction_id", "ingested_at", "amount")]
    best = F.min(F.struct(F.col("ingested_at").alias("__i"), F.col("amount").alias("__a"),
                          *[F.col(c) for c in rest])).alias("__best")
    return (silver_df.groupBy("transaction_id").agg(best)
            .select(*[F.col("transaction_id") if c == "transaction_id"
                      else F.col("__best.__i").alias(c) if c == "ingested_at"
                      else F.col("__best.__a").alias(c) if c == "amount"
                      else F.col(f"__best.{c}").alias(c) for c in cols]))


def watermarks(silver_df: DataFrame, delay_seconds: int = 900, buckets: int | None = None) -> DataFrame:
    """(ingested_at, watermark) of each instant of arrival, for an event-time watermark of ``delay_seconds``.

    The watermark before a row is the largest event time among rows ingested
    strictly earlier, minus the delay. It is a running maximum over ingestion
    instants: first the per-instant maximum (a partial aggregate, so a burst of
    rows at one instant is one row), then a prefix maximum over the instants.
    The instants are split into ``buckets`` ranges at approximate quantiles
    (balanced whatever the arrival pattern); each range takes its own running
    maximum, and the maxima of all earlier ranges (one row per range) are added.
    """
    from pyspark.ml.feature import Bucketizer

    spark = silver_df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_instant = (silver_df.where("ingested_at IS NOT NULL").groupBy("ingested_at")
                   .agg(F.max("transaction_timestamp").alias("__inst_max"))
                   .withColumn("__us", F.unix_micros("ingested_at").cast("double")))
    probs = [i / n for i in range(1, n)]
    cuts = per_instant.agg(F.percentile_approx("__us", probs, 10_000).alias("q")).first()["q"] if n > 1 else []
    splits = [float("-inf")] + sorted(set(cuts or [0.0])) + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="__us", outputCol="__part").transform(per_instant)
    w_in = Window.partitionBy("__part").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__run", F.max("__inst_max").over(w_in))
    part_max = ranged.groupBy("__part").agg(F.max("__inst_max").alias("__pmax"))
    w_parts = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a table bounded by ``buckets``, safe to broadcast.
    carry = part_max.withColumn("__carry", F.max("__pmax").over(w_parts)).select("__part", "__carry")
    return (local.join(F.broadcast(carry), "__part")
            .select("ingested_at",
                    (F.greatest("__run", "__carry") - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
                    .alias("watermark")))


def late_payments(silver_df: DataFrame, delay_seconds: int = 900, buckets: int | None = None) -> DataFrame:
    """Rows that an event-time watermark of ``delay_seconds`` would drop when rows
    arrive in ``ingested_at`` order."""
    marks = watermarks(silver_df, delay_seconds, buckets)
    return (silver_df.select("transaction_id", "user_id", "transaction_timestamp", "ingested_at")
            .join(marks, "ingested_at")
            .where(F.col("transaction_timestamp") < F.col("watermark"))
            .select("transaction_id", "user_id", "transaction_timestamp", "ingested_at", "watermark",
                    seconds_between(F.col("transaction_timestamp"), F.col("watermark"))
                    .alias("lateness_seconds")))


DEDUPE_PAYMENTS_SQL = """
SELECT transaction_id, user_id, amount, timezone('UTC', transaction_timestamp) AS transaction_timestamp,
       location_city, source, schema_version, transaction_type, no_rekening, bca_terminal_id,
       mandiri_channel, gopay_merchant_id, payment_method, ovo_merchant_name, cashback_amount,
       card_last_four, merchant_category_code, merchant_name,
       timezone('UTC', ingested_at) AS ingested_at, merchant_category
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, amount,
             user_id, transaction_timestamp, location_city, source, schema_version,
             transaction_type, no_rekening, bca_terminal_id, mandiri_channel, gopay_merchant_id,
             payment_method, ovo_merchant_name, cashback_amount, card_last_four,
             merchant_category_code, merchant_name, merchant_category) AS rn
      FROM payments) p
WHERE rn = 1
"""

LATE_PAYMENTS_SQL = """
WITH inst AS (
  SELECT ingested_at, max(transaction_timestamp) AS m FROM payments GROUP BY ingested_at
), marks AS (
  SELECT ingested_at,
         max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 15 MINUTE AS watermark
  FROM inst
)
SELECT p.transaction_id, p.user_id, timezone('UTC', p.transaction_timestamp) AS transaction_timestamp,
       timezone('UTC', p.ingested_at) AS ingested_at, timezone('UTC', k.watermark) AS watermark,
       (epoch_us(k.watermark) - epoch_us(p.transaction_timestamp)) / 1e6 AS lateness_seconds
FROM payments p JOIN marks k USING (ingested_at)
WHERE p.transaction_timestamp < k.watermark
"""
