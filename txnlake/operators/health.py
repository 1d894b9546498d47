"""Pipeline health: ingest error rate, ingest latency and Silver writer lag per
5-minute window, and the hold rule that turns breaches into alerts.

Windows are epoch-aligned tumbling windows. Resent log lines are collapsed by
``request_id`` first, with a partial aggregate so that an id repeated many times
costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.calendar import seconds_between

WINDOW = "5 minutes"
WINDOW_SECONDS = 300


def distinct_requests(log: DataFrame) -> DataFrame:
    """One line per ``request_id`` (resent lines are copies of each other)."""
    cols = [c for c in log.columns if c != "request_id"]
    return log.groupBy("request_id").agg(*[F.first(c, ignorenulls=False).alias(c) for c in cols])


def _windowed(log: DataFrame) -> DataFrame:
    """``log`` with its window ``w``, unless it comes with one."""
    return log if "w" in log.columns else log.withColumn("w", F.window("received_at", WINDOW))


def error_rate(log: DataFrame, limit: float = 0.05) -> DataFrame:
    """Per source and window: requests, failed requests (status >= 400), their share
    and whether it breaches ``limit``. Works on streams after a watermark."""
    return (_windowed(log)
            .groupBy("source", "w")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status_code") >= 400, 1)).alias("errors"))
            .select("source", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "requests", "errors",
                    (F.col("errors").cast("double") / F.col("requests")).alias("error_rate"))
            .withColumn("breach", F.col("error_rate") > F.lit(limit)))


def quantile_by_counts(df: DataFrame, keys: list[str], value: str, share: float) -> DataFrame:
    """Per group of ``keys``: ``samples`` (non-null values) and their exact ``quantile``.

    Equal values are counted before the groups are put together, and the ranks
    follow from running counts over the sorted values. Spark can spill these, so a
    busy group needs no more memory than any other. A group of nulls only has 0
    samples and a null quantile.
    """
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.lit(share) * (F.col("samples") - 1)
    counts = (df.groupBy(*keys, value).agg(F.count(value).alias("n"))
              .select(*keys, value, F.sum("n").over(running).alias("up_to"), F.sum("n").over(group).alias("samples")))
    return (counts.groupBy(*keys, "samples")
            .agg(F.min(F.when(F.col("up_to") > F.floor(place), F.col(value))).alias("below"),
                 F.min(F.when(F.col("up_to") > F.ceil(place), F.col(value))).alias("above"))
            .select(*keys, "samples", (F.col("below") + (F.col("above") - F.col("below")) * (place - F.floor(place)))
                    .alias("quantile")))


def latency_p95(log: DataFrame, limit: float = 2.0, exact: bool = True,
                accuracy: int = 10_000) -> DataFrame:
    """Per source and window: the 0.95 quantile of handling time.

    ``exact`` interpolates linearly between order statistics (``quantile_by_counts``).
    Otherwise ``percentile_approx`` (a Greenwald-Khanna sketch, ``accuracy`` sets
    rank error to 1/accuracy) returns one of the observed durations and merges
    map-side, which suits very large logs.
    """
    if exact:
        found = quantile_by_counts(_windowed(log), ["source", "w"], "duration_s", 0.95)
    else:
        found = (_windowed(log).groupBy("source", "w")
                 .agg(F.count("duration_s").alias("samples"),
                      F.percentile_approx("duration_s", F.lit(0.95), F.lit(accuracy)).alias("quantile")))
    return (found.withColumn("p95_s", F.col("quantile").cast("double"))
            .select("source", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "samples", "p95_s",
                    F.coalesce(F.col("p95_s") > F.lit(limit), F.lit(False)).alias("breach")))


def writer_lag(silver_df: DataFrame, limit_seconds: float = 600.0) -> DataFrame:
    """Per window of ``ingested_at``: rows written and the largest event-to-landing delay."""
    lag_s = seconds_between(F.col("transaction_timestamp"), F.col("ingested_at"))
    return (silver_df.withColumn("w", F.window("ingested_at", WINDOW))
            .groupBy("w")
            .agg(F.count(F.lit(1)).alias("rows"), F.max(lag_s).alias("max_lag_s"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "rows", "max_lag_s", (F.col("max_lag_s") > F.lit(limit_seconds)).alias("breach")))


def quarantine_summary(parsed: DataFrame) -> DataFrame:
    """Rejected payment messages per UTC day of broker time, route and error code,
    with the share of that day's messages on the route (from ``parse_messages``)."""
    day = F.to_date("broker_ts").alias("day")
    g = (parsed.groupBy(day, F.col("route"), "error_code")
         .agg(F.count(F.lit(1)).alias("n"),
              F.count(F.when(F.col("error_code").isNotNull(), 1)).alias("rejected")))
    per_route = F.sum("n").over(Window.partitionBy("day", "route"))
    return (g.withColumn("messages", per_route)
            .where(F.col("rejected") > 0)
            .select("day", "route", "error_code", "rejected", "messages",
                    (F.col("rejected").cast("double") / F.col("messages")).alias("reject_share")))


def alert_delivery_lag(decoded_alerts: DataFrame, limit_seconds: float = 600.0) -> DataFrame:
    """Per 5-minute window of broker time: alerts delivered and the largest delay
    from detection to the broker, flagged above ``limit_seconds``."""
    lag_s = seconds_between(F.col("detected_at"), F.col("broker_ts"))
    return (decoded_alerts.where(F.col("detected_at").isNotNull())
            .withColumn("w", F.window("broker_ts", WINDOW))
            .groupBy("w")
            .agg(F.count(F.lit(1)).alias("alerts"), F.max(lag_s).alias("max_delay_s"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "alerts", "max_delay_s", (F.col("max_delay_s") > F.lit(limit_seconds)).alias("breach")))


def sustained(series: DataFrame, keys: list[str], hold_seconds: int,
              window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Maximal runs of consecutive breaching windows per series key that last
    longer than ``hold_seconds``; a missing or non-breaching window ends a run.

    Runs are found with the gaps-and-islands trick on breaching windows only:
    window index minus row number is constant within a run. The window is
    partitioned by series key; series are few (sources) and each holds one row
    per breaching 5-minute window, bounded by the calendar.
    """
    idx = F.floor(F.unix_micros("window_start") / F.lit(window_seconds * 1_000_000)).cast("long")
    order = Window.partitionBy(*keys).orderBy("__idx")
    runs = (series.where(F.col("breach"))
            .withColumn("__idx", idx)
            .withColumn("__grp", F.col("__idx") - F.row_number().over(order))
            .groupBy(*keys, "__grp")
            .agg(F.count(F.lit(1)).alias("__n"), F.min("window_start").alias("run_start"),
                 F.max("window_end").alias("run_end")))
    return (runs.where(F.col("__n") * window_seconds > hold_seconds)
            .select(*keys, "run_start",
                    (F.col("run_start") + F.make_dt_interval(secs=F.lit(hold_seconds + window_seconds)))
                    .alias("fired_at"), "run_end"))


def health_alerts(log: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Sustained alerts for error rate (hold 5 min, warning), p95 latency (10 min,
    warning) and Silver lag (15 min, critical)."""
    log = distinct_requests(log)
    er = sustained(error_rate(log), ["source"], 300).select(
        F.lit("error_rate").alias("rule"), F.col("source").alias("series"),
        F.lit("warning").alias("severity"), "run_start", "fired_at", "run_end")
    lat = sustained(latency_p95(log), ["source"], 600).select(
        F.lit("latency_p95").alias("rule"), F.col("source").alias("series"),
        F.lit("warning").alias("severity"), "run_start", "fired_at", "run_end")
    lag = sustained(writer_lag(silver_df).withColumn("series", F.lit("all")), ["series"], 900).select(
        F.lit("silver_lag").alias("rule"), "series", F.lit("critical").alias("severity"),
        "run_start", "fired_at", "run_end")
    return er.unionByName(lat).unionByName(lag)


# ---- cross-check SQL (DuckDB) -----------------------------------------------------------

_LOG = """
  SELECT request_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(status_code) AS status_code, any_value(duration_s) AS duration_s
  FROM ingest_log GROUP BY request_id
"""
_W = "time_bucket(INTERVAL 5 MINUTE, timezone('UTC', received_at))"

INGEST_ERROR_RATE_SQL = f"""
WITH l AS ({_LOG})
SELECT source, {_W} AS window_start, {_W} + INTERVAL 5 MINUTE AS window_end,
       count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors,
       (count(*) FILTER (WHERE status_code >= 400))::DOUBLE / count(*) AS error_rate,
       (count(*) FILTER (WHERE status_code >= 400))::DOUBLE / count(*) > 0.05 AS breach
FROM l GROUP BY source, {_W}
"""

INGEST_LATENCY_P95_SQL = f"""
WITH l AS ({_LOG})
SELECT source, {_W} AS window_start, {_W} + INTERVAL 5 MINUTE AS window_end,
       count(duration_s) AS samples, quantile_cont(duration_s, 0.95) AS p95_s,
       coalesce(quantile_cont(duration_s, 0.95) > 2.0, false) AS breach
FROM l GROUP BY source, {_W}
"""

SILVER_WRITER_LAG_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', ingested_at)) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timezone('UTC', ingested_at)) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS rows,
       max((epoch_us(ingested_at) - epoch_us(transaction_timestamp)) / 1e6) AS max_lag_s,
       max((epoch_us(ingested_at) - epoch_us(transaction_timestamp)) / 1e6) > 600 AS breach
FROM payments GROUP BY 1
"""

ALERT_DELIVERY_LAG_SQL = """
WITH a AS (
  SELECT broker_ts, TRY_CAST(json_extract_string(TRY(json(msg_value)), '$.detected_at') AS TIMESTAMPTZ) AS d,
         json_type(TRY(json(msg_value)), '$.detected_at') AS t
  FROM alert_messages
)
SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', broker_ts)) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timezone('UTC', broker_ts)) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS alerts, max((epoch_us(broker_ts) - epoch_us(d)) / 1e6) AS max_delay_s,
       max((epoch_us(broker_ts) - epoch_us(d)) / 1e6) > 600 AS breach
FROM a WHERE d IS NOT NULL AND t = 'VARCHAR' GROUP BY 1
"""

SUSTAINED_HEALTH_ALERTS_SQL = f"""
WITH er AS ({INGEST_ERROR_RATE_SQL}), lat AS ({INGEST_LATENCY_P95_SQL}), lag AS ({SILVER_WRITER_LAG_SQL}),
s AS (
  SELECT 'error_rate' AS rule, source AS series, 'warning' AS severity, 300 AS hold, window_start, window_end
  FROM er WHERE breach
  UNION ALL
  SELECT 'latency_p95', source, 'warning', 600, window_start, window_end FROM lat WHERE breach
  UNION ALL
  SELECT 'silver_lag', 'all', 'critical', 900, window_start, window_end FROM lag WHERE breach
), g AS (
  SELECT *, epoch(window_start)::BIGINT // 300
            - row_number() OVER (PARTITION BY rule, series ORDER BY window_start) AS grp
  FROM s
), r AS (
  SELECT rule, series, severity, any_value(hold) AS hold, count(*) AS n,
         min(window_start) AS run_start, max(window_end) AS run_end
  FROM g GROUP BY rule, series, severity, grp
)
SELECT rule, series, severity, run_start, run_start + to_seconds(hold + 300) AS fired_at, run_end
FROM r WHERE n * 300 > hold
"""
