"""Table maintenance: compaction planning and rewriting, and snapshot expiry.

These are user-level Spark jobs over a table's file and commit metadata; no
table format is implemented here. With an Iceberg catalog the same decisions
map to its ``rewrite_data_files`` and ``expire_snapshots`` procedures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIB = 1024 * 1024
TARGET_BYTES = 512 * MIB
DEFAULT_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MAX_AGE = dt.timedelta(days=7)


def compaction_candidates(files: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Files under ``target/2`` or over ``2*target`` bytes."""
    size = F.col("file_size_in_bytes")
    return files.where((size < F.lit(target_bytes // 2)) | (size > F.lit(2 * target_bytes)))


def compaction_plan(files: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Per table partition with candidates: their count, bytes, records and the
    number of files to write (nearest whole number of targets, halves up, at least 1)."""
    return (compaction_candidates(files, target_bytes)
            .groupBy("table_name", "partition_date")
            .agg(F.count(F.lit(1)).alias("candidate_files"),
                 F.sum("file_size_in_bytes").alias("candidate_bytes"),
                 F.sum("record_count").alias("candidate_records"))
            .withColumn("target_files",
                        F.greatest(F.lit(1).cast("bigint"),
                                   F.floor((F.col("candidate_bytes") + F.lit(target_bytes // 2))
                                           / F.lit(target_bytes)).cast("bigint"))))


def expirable_snapshots(snapshots: DataFrame, now: dt.datetime = DEFAULT_NOW,
                        max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Commits older than ``now - max_age`` that are not their table's current commit
    (the current one is spared whatever its age, even after a rollback)."""
    cutoff = F.lit(now - max_age).cast("timestamp")
    return (snapshots.where((F.col("committed_at") < cutoff) & ~F.col("is_current"))
            .select("table_name", "snapshot_id", "committed_at").dropDuplicates(["snapshot_id"]))


def retained_history(snapshots: DataFrame, expired: DataFrame) -> DataFrame:
    """The commit history with the expired commits removed (current ones always stay)."""
    return snapshots.join(expired.select("snapshot_id"), "snapshot_id", "left_anti").select(*snapshots.columns)


def maintenance_report(files: DataFrame, snapshots: DataFrame, target_bytes: int = TARGET_BYTES,
                       now: dt.datetime = DEFAULT_NOW, max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Per table: files and bytes compaction rewrites, then commits expiry removes."""
    comp = (compaction_candidates(files, target_bytes).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("compacted_files"),
                 F.sum("file_size_in_bytes").alias("compacted_bytes")))
    exp = (expirable_snapshots(snapshots, now, max_age).groupBy("table_name")
           .agg(F.count(F.lit(1)).alias("expired_snapshots")))
    tables = files.select("table_name").union(snapshots.select("table_name")).distinct()
    return (tables.join(comp, "table_name", "left").join(exp, "table_name", "left")
            .select("table_name",
                    F.coalesce("compacted_files", F.lit(0)).cast("bigint").alias("compacted_files"),
                    F.coalesce("compacted_bytes", F.lit(0)).cast("bigint").alias("compacted_bytes"),
                    F.coalesce("expired_snapshots", F.lit(0)).cast("bigint").alias("expired_snapshots"))
            .orderBy("table_name"))


def current_history(snapshots: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(table_name, snapshot_id) of each table's current commits and all their ancestors; every commit of a table without a current one.

    Each turn doubles how far back it looks, so a history of a million commits takes
    some 20 turns. Loops among parents end the search like a first commit does.
    ``stored`` writes a frame and reads it back, which cuts its lineage.
    """
    commit = ["table_name", "snapshot_id"]
    commits = snapshots.select(*commit, "parent_id", F.coalesce("is_current", F.lit(False)).alias("is_current"))
    headless = commits.groupBy("table_name").agg(F.max("is_current").alias("any")).where("NOT any").select("table_name")
    reached = stored(commits.where("is_current").select(*commit)
                     .unionByName(commits.join(headless, "table_name", "left_semi").select(*commit)).distinct())
    known = commits.select("table_name", F.col("snapshot_id").alias("parent_id"))
    back = stored(commits.select(*commit, "parent_id").join(known, ["table_name", "parent_id"], "left_semi").select(*commit, "parent_id").distinct())
    count = reached.count()
    while True:
        older = reached.join(back, commit).select("table_name", F.col("parent_id").alias("snapshot_id"))
        reached = stored(reached.unionByName(older).distinct())
        before, count = count, reached.count()
        if count == before:
            return reached
        onward = back.select("table_name", F.col("snapshot_id").alias("parent_id"), F.col("parent_id").alias("older"))
        back = stored(back.join(onward, ["table_name", "parent_id"]).select(*commit, F.col("older").alias("parent_id")).distinct())


def abandoned_files(files: DataFrame, snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """The data files that only commits outside of ``history`` added; files of unlisted commits stay."""
    commit = ["table_name", "snapshot_id"]
    abandoned = snapshots.select(*commit).distinct().join(history, commit, "left_anti")
    return files.join(abandoned, commit, "left_semi").select(*files.columns)


def rollback_report(snapshots: DataFrame, history: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Per table: commits in its history, abandoned ones, and the files and bytes that only these added."""
    commit = ["table_name", "snapshot_id"]
    kept = history.withColumn("kept", F.lit(True))
    commits = (snapshots.select(*commit).distinct().join(kept, commit, "left").groupBy("table_name")
               .agg(F.count("kept").alias("history_commits"), F.count(F.when(F.col("kept").isNull(), 1)).alias("abandoned_commits")))
    sizes = abandoned.groupBy("table_name").agg(F.count(F.lit(1)).alias("files"), F.sum("file_size_in_bytes").alias("bytes"))
    return (commits.join(sizes, "table_name", "left")
            .select("table_name", "history_commits", "abandoned_commits",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(f"abandoned_{c}") for c in ("files", "bytes")]))


class MaintenanceFailed(RuntimeError):
    """Maintenance stopped at one table; the tables after it were left alone."""


def maintain(tables: Iterable[str], compact: Callable[[str], object], expire: Callable[[str], object]) -> None:
    """Compact each table and then expire its old commits, one table at a time, up to the first failure."""
    for name in tables:
        for step, act in (("compaction", compact), ("expiry", expire)):
            try:
                act(name)
            except Exception as error:
                raise MaintenanceFailed(f"{step} of {name} failed: {error}") from error


def rewrite_files(files: DataFrame, out_path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite the files of one table that ``compaction_plan`` chooses into ``out_path``.

    Each partition date is read and written by itself, so the driver holds one
    date's file names at a time. Rows are dealt evenly over the planned number of
    files and stay as they are. The old files are left for the table's owner to
    drop once readers have moved.
    """
    spark = files.sparkSession
    paths = (compaction_candidates(files, target_bytes).groupBy("partition_date")
             .agg(F.collect_list("file_path").alias("paths")))
    for part in compaction_plan(files, target_bytes).join(paths, "partition_date").toLocalIterator():
        (spark.read.option("mergeSchema", "true").parquet(*part["paths"]).repartition(part["target_files"])
         .write.mode("errorifexists").parquet(f"{out_path}/partition_date={part['partition_date']}"))


def compact_by_date(df: DataFrame, out_path: str, input_bytes: int, ts_col: str = "transaction_timestamp",
                    target_bytes: int = TARGET_BYTES, partition_col: str = "event_date") -> None:
    """Rewrite ``df`` into ``out_path`` partitioned by UTC event date, with files near
    ``target_bytes``. Never writes in place.

    Sizes come from the input's own files: bytes per row = ``input_bytes`` (the
    table folder's size from file system metadata) / rows. Each date gets ``ceil(rows * bytes_per_row / target)`` file slots; rows are
    spread over the slots by hash and range-partitioned on the global slot number,
    and ``maxRecordsPerFile`` caps any file at one and a half targets, which a
    slot exceeds only if hashing spreads rows very unevenly.
    """
    spark = df.sparkSession
    day = F.to_date(F.col(ts_col))
    per_day = df.groupBy(day.alias(partition_col)).count()
    total_rows = per_day.agg(F.sum("count")).first()[0] or 0
    if total_rows == 0:
        df.withColumn(partition_col, day).write.mode("errorifexists").partitionBy(partition_col) \
            .parquet(out_path)
        return
    bytes_per_row = max(1.0, float(input_bytes) / total_rows)
    rows_per_file = max(1, int(target_bytes / bytes_per_row))
    # One row per date: its slot count and the first global slot number.
    slots = (per_day.withColumn("__n", F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(rows_per_file))))
             .withColumn("__first", F.sum("__n").over(
                 Window.orderBy(partition_col).rowsBetween(Window.unboundedPreceding, -1)))
             .select(partition_col, "__n", F.coalesce("__first", F.lit(0)).alias("__first")))
    n_slots = slots.agg(F.sum("__n")).first()[0]
    cols = df.columns
    slotted = (df.withColumn(partition_col, day)
               .join(F.broadcast(slots), partition_col)
               .withColumn("__slot", F.col("__first") + F.pmod(F.xxhash64(*cols), F.col("__n"))))
    (slotted.repartitionByRange(int(n_slots), "__slot")
     .select(*cols, partition_col)
     .write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file * 3 // 2 + 1)
     .partitionBy(partition_col).parquet(out_path))


COMPACTION_PLAN_SQL = """
SELECT table_name, partition_date, count(*) AS candidate_files,
       sum(file_size_in_bytes)::BIGINT AS candidate_bytes, sum(record_count)::BIGINT AS candidate_records,
       greatest(1, (sum(file_size_in_bytes) + 268435456) // 536870912)::BIGINT AS target_files
FROM data_files
WHERE file_size_in_bytes < 268435456 OR file_size_in_bytes > 1073741824
GROUP BY table_name, partition_date
"""

EXPIRE_SNAPSHOTS_SQL = """
SELECT DISTINCT table_name, snapshot_id, timezone('UTC', committed_at) AS committed_at
FROM table_snapshots
WHERE committed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY AND NOT is_current
"""

TABLE_MAINTENANCE_SQL = """
WITH t AS (SELECT table_name FROM data_files UNION SELECT table_name FROM table_snapshots),
c AS (SELECT table_name, count(*) AS n, sum(file_size_in_bytes) AS b FROM data_files
      WHERE file_size_in_bytes < 268435456 OR file_size_in_bytes > 1073741824 GROUP BY 1),
e AS (SELECT table_name, count(DISTINCT snapshot_id) AS n FROM table_snapshots
      WHERE committed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY AND NOT is_current
      GROUP BY 1)
SELECT t.table_name, coalesce(c.n, 0)::BIGINT AS compacted_files, coalesce(c.b, 0)::BIGINT AS compacted_bytes,
       coalesce(e.n, 0)::BIGINT AS expired_snapshots
FROM t LEFT JOIN c USING (table_name) LEFT JOIN e USING (table_name)
ORDER BY t.table_name
"""

ROLLBACK_CLEANUP_SQL = """
WITH RECURSIVE history AS (
    SELECT table_name, snapshot_id FROM table_snapshots s
    WHERE is_current OR NOT EXISTS (SELECT 1 FROM table_snapshots c WHERE c.table_name = s.table_name AND c.is_current)
    UNION
    SELECT p.table_name, p.snapshot_id
    FROM history h JOIN table_snapshots c USING (table_name, snapshot_id)
    JOIN table_snapshots p ON p.table_name = c.table_name AND p.snapshot_id = c.parent_id),
commits AS (
    SELECT DISTINCT table_name, snapshot_id, (table_name, snapshot_id) IN (SELECT (table_name, snapshot_id) FROM history) AS kept
    FROM table_snapshots),
files AS (
    SELECT f.table_name, count(*) AS n, sum(file_size_in_bytes) AS b
    FROM data_files f JOIN commits c USING (table_name, snapshot_id) WHERE NOT c.kept GROUP BY 1)
SELECT c.table_name, count(*) FILTER (kept) AS history_commits, count(*) FILTER (NOT kept) AS abandoned_commits,
       coalesce(any_value(f.n), 0)::BIGINT AS abandoned_files, coalesce(any_value(f.b), 0)::BIGINT AS abandoned_bytes
FROM commits c LEFT JOIN files f USING (table_name)
GROUP BY c.table_name
"""


def catalog_compact(spark, catalog: str, table: str, target_bytes: int = TARGET_BYTES):
    """With an Iceberg catalog: rewrite files under half or over twice the target."""
    opts = (f"map('target-file-size-bytes', '{target_bytes}', 'min-file-size-bytes', '{target_bytes // 2}', "
            f"'max-file-size-bytes', '{2 * target_bytes}')")
    return spark.sql(f"CALL {catalog}.system.rewrite_data_files(table => '{table}', options => {opts})")


def catalog_expire(spark, catalog: str, table: str, now: dt.datetime = DEFAULT_NOW,
                   max_age: dt.timedelta = MAX_AGE):
    """With an Iceberg catalog: expire commits older than ``now - max_age`` (UTC);
    the catalog always keeps the current snapshot."""
    from txnlake.session import pin_utc

    pin_utc(spark)  # the cutoff literal below carries no zone
    cutoff = (now - max_age).astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return spark.sql(f"CALL {catalog}.system.expire_snapshots(table => '{table}', "
                     f"older_than => TIMESTAMP '{cutoff}', retain_last => 1)")
