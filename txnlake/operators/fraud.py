"""Fraud rules: velocity windows, single high amounts and impossible travel.

All three emit the Gold alert shape (``GOLD_ALERT_COLUMNS``). The clock is an
argument (a Column) so that tests and replays can pin ``detected_at``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.text import norm_city
from txnlake.operators.dedupe import EVENT_COLUMNS, dedupe_payments
from txnlake.sources.tables import GOLD_ALERT_COLUMNS, TOTAL

WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "1 minute"
#: Payments are gathered by user and spans of this length to cut windows from; at least a window's size.
GATHERED = "1 hour"
MAX_TXN_PER_WINDOW = 5
HIGH_AMOUNT_LIMIT = 10_000_000
MAX_TRAVEL_KMH = 900.0
#: The city reference list is broadcast only up to this many rows; a larger list
#: is joined by a shuffle instead.
MAX_BROADCAST_CITIES = 100_000
#: What an alert's columns hold of its payments, beside their user and time.
HELD = {"total_amount": "amount", "transaction_ids": "transaction_id", "sources": "source", "cities": "location_city"}


def _clock(clock: Column | None) -> Column:
    return clock if clock is not None else F.current_timestamp()


def _evidence(collected: Column) -> list[Column]:
    """Project the three evidence lists from one array of structs sorted by
    ``(transaction_timestamp, transaction_id)``, so the lists line up."""
    ordered = F.array_sort(collected)
    return [F.transform(ordered, lambda e: e["transaction_id"]).alias("transaction_ids"),
            F.transform(ordered, lambda e: e["source"]).alias("sources"),
            F.transform(ordered, lambda e: e["location_city"]).alias("cities")]


def _evidence_item() -> Column:
    return F.struct(F.col("transaction_timestamp"), F.col("transaction_id"), F.col("source"),
                    F.col("location_city"))


def _gathered_windows(silver_df: DataFrame, least: int, size: str, slide: str, columns: Collection[str] = tuple(HELD)) -> DataFrame:
    """Windows with at least ``least`` payments, with those of their evidence and total that ``columns`` names,
    from one shuffle of what these need of the payments.

    Payments are gathered by user and span of ``GATHERED``, each also in the span before
    if a window that starts there holds it, and the windows are cut from each span's sorted
    list. A busy user still spreads over many spans and tasks.
    """
    size_us, slide_us = _micros(size), _micros(slide)
    span_us = -(-max(_micros(GATHERED), size_us) // slide_us) * slide_us

    def down(us: Column, step: int) -> Column:
        return us - F.pmod(us, F.lit(step))

    def first_start(us: Column) -> Column:
        return down(us - F.lit(size_us), slide_us) + F.lit(slide_us)

    us = F.unix_micros("transaction_timestamp")
    spans = F.sequence(down(first_start(us), span_us), down(us, span_us), F.lit(span_us))
    evidence = [c for c in ("transaction_ids", "sources", "cities") if c in columns]
    # Evidence is in the order of time and id.
    read = dict.fromkeys(["transaction_timestamp", *(["transaction_id"] if evidence else []), *[HELD[c] for c in evidence],
                          *(["amount"] if "total_amount" in columns else [])])
    gathered = (silver_df.select("user_id", F.explode(spans).alias("__span"), F.struct(*read).alias("__item"))
                .groupBy("user_id", "__span").agg(F.array_sort(F.collect_list("__item")).alias("__items"))
                .where(F.size("__items") >= least))
    at = lambda i: F.unix_micros(F.element_at("__items", i)["transaction_timestamp"])
    starts = F.sequence(F.greatest("__span", first_start(at(1))), F.least(F.col("__span") + F.lit(span_us - slide_us), down(at(-1), slide_us)),
                        F.lit(slide_us))

    def held(start: Column) -> Column:
        return F.filter("__items", lambda e: (F.unix_micros(e["transaction_timestamp"]) >= start)
                        & (F.unix_micros(e["transaction_timestamp"]) < start + F.lit(size_us)))

    windows = F.filter(F.transform(starts, lambda s: F.struct(s.alias("start"), held(s).alias("held"))), lambda w: F.size(w["held"]) >= least)
    found = []
    if "total_amount" in columns:
        amounts = F.filter("w.held.amount", lambda a: a.isNotNull())
        total = F.aggregate(amounts, F.lit(0).cast(TOTAL), lambda so_far, a: (so_far + a).cast(TOTAL))
        found = [F.when(F.size(amounts) > 0, total).alias("total_amount")]
    return (gathered.select("user_id", F.explode(windows).alias("w"))
            .select("user_id", F.timestamp_micros("w.start").alias("window_start"), F.timestamp_micros(F.col("w.start") + F.lit(size_us)).alias("window_end"),
                    F.size("w.held").cast("long").alias("txn_count"), *found, *[F.col(f"w.held.{HELD[c]}").alias(c) for c in evidence]))


def velocity_windows(silver_df: DataFrame, size: str = WINDOW_SIZE,
                     slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per user and sliding event-time window: count, total and ordered evidence lists.

    Works on batch and streaming inputs alike (streams add a watermark first); a
    stream keeps its state by window.
    """
    if not silver_df.isStreaming:
        return _gathered_windows(silver_df, 1, size, slide)
    return (silver_df.groupBy("user_id", F.window("transaction_timestamp", size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("amount").cast(TOTAL).alias("total_amount"),
                 F.collect_list(_evidence_item()).alias("__ev"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "txn_count", "total_amount",
                    *_evidence(F.col("__ev"))))


def near_payments(silver_df: DataFrame, new: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """The payments of ``silver_df`` that share a velocity window with one of ``new``: same user, less than a window apart by the minute."""
    reach = F.expr(f"INTERVAL {_minutes(size)} MINUTES")
    minute = F.date_trunc("minute", "transaction_timestamp")
    minutes = new.select("user_id", F.explode(F.sequence(minute - reach, minute + reach, F.expr("INTERVAL 1 MINUTE"))).alias("__near")).distinct()
    return silver_df.withColumn("__near", minute).join(minutes, ["user_id", "__near"], "left_semi").select(*silver_df.columns)


def velocity_alerts(silver_df: DataFrame, max_count: int = MAX_TXN_PER_WINDOW,
                    size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                    clock: Column | None = None, columns: Collection[str] = tuple(GOLD_ALERT_COLUMNS)) -> DataFrame:
    """Windows with **more than** ``max_count`` payments, as Gold alerts (batch).

    Only what ``columns`` need of the payments is read and shuffled.
    """
    return (_gathered_windows(silver_df, max_count + 1, size, slide, columns)
            .withColumn("txn_count", F.col("txn_count").cast("int"))
            .withColumns({"alert_type": F.lit("velocity"), "detected_at": _clock(clock)}).select(*columns))


def _micros(duration: str) -> int:
    """Microseconds in a duration such as '10 minutes' or '1 hour'."""
    n, unit = duration.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.removesuffix("s")]
    return int(n) * seconds * 1_000_000


def _minutes(duration: str) -> int:
    """Whole minutes that cover a duration."""
    return -(-_micros(duration) // 60_000_000)


def busy_payments(payments: DataFrame, max_count: int = MAX_TXN_PER_WINDOW, size: str = WINDOW_SIZE) -> DataFrame:
    """The payments that can share a window with more than ``max_count`` payments.

    A window lies within two neighbouring spans of its size, so its user has more than
    ``max_count`` payments in such a pair.
    """
    size_us = F.lit(_micros(size))
    us = F.unix_micros("transaction_timestamp")
    span = us - F.pmod(us, size_us)
    busy = (payments.select("user_id", F.explode(F.array(span - size_us, span)).alias("__pair"))
            .groupBy("user_id", "__pair").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > max_count)
            .select("user_id", F.explode(F.array(F.col("__pair"), F.col("__pair") + size_us)).alias("__span")))
    return payments.withColumn("__span", span).join(busy, ["user_id", "__span"], "left_semi").select(*payments.columns)


def crowded_windows(payments: DataFrame, max_count: int = MAX_TXN_PER_WINDOW, size: str = WINDOW_SIZE,
                    slide: str = WINDOW_SLIDE) -> DataFrame:
    """Windows with more than ``max_count`` payments, with their count and total alone."""
    return (payments.select("user_id", "amount", F.window("transaction_timestamp", size, slide).alias("w")).groupBy("user_id", "w")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(TOTAL).alias("total_amount"))
            .where(F.col("txn_count") > max_count)
            .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "txn_count", "total_amount"))


def with_evidence(windows: DataFrame, silver_df: DataFrame, clock: Column | None = None) -> DataFrame:
    """``crowded_windows`` as Gold alerts, their payments looked up in Silver.

    A window's payments are the first ``txn_count`` to arrive: a stream counts what
    arrives until the window closes, and Silver also has what came too late.
    """
    minutes = F.sequence(F.date_trunc("minute", "window_start"), F.date_trunc("minute", F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")),
                         F.expr("INTERVAL 1 MINUTE"))
    payments = silver_df.select("user_id", F.date_trunc("minute", "transaction_timestamp").alias("__minute"), "ingested_at",
                                _evidence_item().alias("__item"))
    keys = ["user_id", "window_start", "window_end"]
    found = (windows.withColumn("__minute", F.explode(minutes)).join(payments, ["user_id", "__minute"])
             .where("__item.transaction_timestamp >= window_start AND __item.transaction_timestamp < window_end")
             .groupBy(*keys, "txn_count", "total_amount").agg(F.array_sort(F.collect_list(F.struct("ingested_at", "__item"))).alias("__arrived")))
    counted = F.transform(F.slice("__arrived", 1, F.col("txn_count").cast("int")), lambda x: x["__item"])
    return found.select(*keys, F.col("txn_count").cast("int").alias("txn_count"), "total_amount", *_evidence(counted),
                        F.lit("velocity").alias("alert_type"), _clock(clock).alias("detected_at"))


def high_amount_alerts(silver_df: DataFrame, limit=HIGH_AMOUNT_LIMIT,
                       clock: Column | None = None) -> DataFrame:
    """One alert per payment strictly above ``limit``; stateless, so it streams as is."""
    ts = F.col("transaction_timestamp")
    return (silver_df.where(F.col("amount") > F.lit(limit).cast("decimal(20,2)"))
            .select("user_id", ts.alias("window_start"), ts.alias("window_end"),
                    F.lit(1).alias("txn_count"), F.col("amount").cast(TOTAL).alias("total_amount"),
                    F.array("transaction_id").alias("transaction_ids"),
                    F.array("source").alias("sources"), F.array("location_city").alias("cities"),
                    F.lit("high_amount").alias("alert_type"), _clock(clock).alias("detected_at")))


def with_city_coords(df: DataFrame, cities: DataFrame, city_col: str = "location_city",
                     prefix: str = "") -> DataFrame:
    """Attach ``lat``/``lon`` by case- and space-insensitive city name.

    The city table is a small reference list (one row per city); it is reduced
    to one row per normalised name and broadcast after its row count is checked.
    """
    coords = (cities.select(norm_city(F.col("city")).alias("__ck"), "lat", "lon")
              .groupBy("__ck").agg(F.first("lat").alias(f"{prefix}lat"),
                                   F.first("lon").alias(f"{prefix}lon")))
    if cities.count() <= MAX_BROADCAST_CITIES:
        coords = F.broadcast(coords)
    return (df.withColumn("__ck", norm_city(F.col(city_col)))
            .join(coords, "__ck", "left").drop("__ck"))


def geo_anomaly_alerts(silver_df: DataFrame, cities: DataFrame, kmh: float = MAX_TRAVEL_KMH,
                       clock: Column | None = None, bucket_seconds: int | None = None,
                       columns: Collection[str] = tuple(GOLD_ALERT_COLUMNS)) -> DataFrame:
    """Consecutive payments of a user (after dedup) whose cities imply travel
    faster than ``kmh``, or any distance at a zero time gap.

    Only what ``columns`` need of the payments is read and shuffled.
    """
    from txnlake.operators.features import DEFAULT_BUCKET_SECONDS, previous_payment

    held = [HELD[c] for c in columns if c in HELD]
    read = [c for c in EVENT_COLUMNS if c in held or c not in ("amount", "source")]
    # A table without arrival times is deduplicated already.
    payments = dedupe_payments(silver_df, read) if "ingested_at" in silver_df.columns else silver_df.select(*read)
    pairs = previous_payment(payments, cities, bucket_seconds or DEFAULT_BUCKET_SECONDS)
    gap_h = F.col("gap_seconds") / F.lit(3600.0)
    d = F.col("distance_km")
    fire = (d > 0) & ((F.col("gap_seconds") == 0) | (F.try_divide(d, gap_h) > F.lit(kmh)))
    alert = {"user_id": F.col("user_id"), "window_start": F.col("prev_transaction_timestamp"),
             "window_end": F.col("transaction_timestamp"), "txn_count": F.lit(2),
             "total_amount": (F.col("prev_amount") + F.col("amount")).cast(TOTAL),
             "transaction_ids": F.array("prev_transaction_id", "transaction_id"), "sources": F.array("prev_source", "source"),
             "cities": F.array("prev_location_city", "location_city"), "alert_type": F.lit("geo_anomaly"), "detected_at": _clock(clock)}
    return pairs.where(d.isNotNull() & fire).select(*[alert[c].alias(c) for c in columns])


def all_fraud_alerts(silver_df: DataFrame, cities: DataFrame, clock: Column | None = None,
                     columns: Collection[str] = tuple(GOLD_ALERT_COLUMNS), deduped: DataFrame | None = None) -> DataFrame:
    """The three rules with their defaults, every row kept (no merging across rules).

    Only what ``columns`` need of the payments is read and shuffled. ``deduped`` may pass
    the payments without resends and arrival times, if the caller needs them as well:
    Spark then shuffles them once for both.
    """
    return (velocity_alerts(silver_df, clock=clock, columns=columns)
            .unionByName(high_amount_alerts(silver_df, clock=clock).select(*columns))
            .unionByName(geo_anomaly_alerts(silver_df if deduped is None else deduped, cities, clock=clock, columns=columns)))


# ---- cross-check SQL (DuckDB). Windows are listed by joining each payment to its
# ten window starts; detected_at is the job clock and is not compared. -----------------

_PAY_MINUTES = """
  SELECT user_id, amount, transaction_id, transaction_timestamp AS ts, source, location_city,
         date_trunc('minute', timezone('UTC', transaction_timestamp)) - k * INTERVAL 1 MINUTE AS ws
  FROM payments, range(10) r(k)
"""

VELOCITY_WINDOWS_SQL = """
WITH x AS (""" + _PAY_MINUTES + """)
SELECT user_id, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       list(transaction_id ORDER BY ts, transaction_id) AS transaction_ids,
       list(source ORDER BY ts, transaction_id) AS sources,
       list(location_city ORDER BY ts, transaction_id) AS cities
FROM x GROUP BY user_id, ws
"""

VELOCITY_ALERTS_BATCH_SQL = """
SELECT user_id, window_start, window_end, CAST(txn_count AS INTEGER) AS txn_count, total_amount,
       transaction_ids, sources, cities, 'velocity' AS alert_type
FROM (""" + VELOCITY_WINDOWS_SQL + """) v
WHERE txn_count > 5
"""

HIGH_AMOUNT_ALERTS_SQL = """
SELECT user_id, timezone('UTC', transaction_timestamp) AS window_start,
       timezone('UTC', transaction_timestamp) AS window_end, 1 AS txn_count,
       CAST(amount AS DECIMAL(28,2)) AS total_amount, [transaction_id] AS transaction_ids,
       [source] AS sources, [location_city] AS cities, 'high_amount' AS alert_type
FROM payments WHERE amount > 10000000
"""

GEO_ANOMALY_ALERTS_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                   ORDER BY ingested_at, amount) AS rn FROM payments) WHERE rn = 1
), c AS (
  SELECT lower(trim(city, ' \t\n\r')) AS ck, any_value(lat) AS lat, any_value(lon) AS lon
  FROM city_coords GROUP BY 1
), s AS (
  SELECT d.*, c.lat, c.lon,
         lag(transaction_id) OVER w AS p_id, lag(transaction_timestamp) OVER w AS p_ts,
         lag(amount) OVER w AS p_amount, lag(source) OVER w AS p_source,
         lag(location_city) OVER w AS p_city, lag(c.lat) OVER w AS p_lat, lag(c.lon) OVER w AS p_lon,
         lag(transaction_id) OVER w IS NOT NULL AS has_prev
  FROM d LEFT JOIN c ON lower(trim(d.location_city, ' \t\n\r')) = c.ck
  WINDOW w AS (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id)
), g AS (
  SELECT *, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(lat - p_lat) / 2), 2)
            + cos(radians(p_lat)) * cos(radians(lat)) * pow(sin(radians(lon - p_lon) / 2), 2)))) AS km,
         (epoch_us(transaction_timestamp) - epoch_us(p_ts)) / 1e6 AS gap
  FROM s WHERE has_prev
)
SELECT user_id, timezone('UTC', p_ts) AS window_start, timezone('UTC', transaction_timestamp) AS window_end,
       2 AS txn_count, CAST(p_amount + amount AS DECIMAL(28,2)) AS total_amount,
       [p_id, transaction_id] AS transaction_ids, [p_source, source] AS sources,
       [p_city, location_city] AS cities, 'geo_anomaly' AS alert_type
FROM g
WHERE km IS NOT NULL AND km > 0 AND (gap = 0 OR km / (gap / 3600.0) > 900)
"""
