"""Maintenance entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators import maintenance as m
from txnlake.session import pin_utc, run_folder
from txnlake.sources.sinks import path_bytes, read_back, replace_table
from txnlake.sources.tables import SILVER_COLUMNS, SILVER_SCHEMA, read_table, silver, table_path


def compaction_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return m.compaction_plan(read_table(spark, root, "data_files"))


def expire_snapshots_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """List the expirable commits and replace the table ``table_snapshots`` of ``out_root`` by the history without them."""
    pin_utc(spark)
    snapshots = read_table(spark, root, "table_snapshots")
    expired = m.expirable_snapshots(snapshots)
    replace_table(m.retained_history(snapshots, expired), f"{out_root or run_folder(spark, 'history')}/table_snapshots")
    return expired


def table_maintenance_job(spark: SparkSession, root: str, out_root: str | None = None, catalog: str | None = None) -> DataFrame:
    """Per table: the files that compaction rewrites and the commits that expiry removes.

    With ``catalog``, the catalog's own procedures do both, one table at a time.
    Else, with ``out_root``, each table's chosen files are rewritten into a new
    folder ``out_root/<table>/data`` and its remaining history into
    ``out_root/<table>/snapshots``. Both stop at the first table that fails.
    With neither, nothing is changed.
    """
    pin_utc(spark)
    files, snapshots = read_table(spark, root, "data_files"), read_table(spark, root, "table_snapshots")
    report = m.maintenance_report(files, snapshots)
    if catalog is None and out_root is None:
        return report
    report = spark.createDataFrame(report.collect(), report.schema)  # one row per table, as it was before the changes
    tables = [row["table_name"] for row in report.collect()]
    if catalog is not None:
        m.maintain(tables, lambda name: m.catalog_compact(spark, catalog, name), lambda name: m.catalog_expire(spark, catalog, name))
        return report

    def compact(name: str) -> None:
        m.rewrite_files(files.where(F.col("table_name") == name), f"{out_root}/{name}/data")

    def expire(name: str) -> None:
        own = snapshots.where(F.col("table_name") == name)
        m.retained_history(own, m.expirable_snapshots(own)).write.mode("errorifexists").parquet(f"{out_root}/{name}/snapshots")

    m.maintain(tables, compact, expire)
    return report


def rollback_cleanup_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per table: the commits that rollbacks abandoned, and the data files that only they added.

    The files' rows of ``data_files`` go to ``out_root/abandoned_files``, for the table's
    owner to delete, and all others to ``out_root/data_files``. No data file is
    touched here, so every row of the current commit stays readable.
    """
    pin_utc(spark)
    snapshots, files = read_table(spark, root, "table_snapshots"), read_table(spark, root, "data_files")
    out = out_root or run_folder(spark, "rollback")

    def stored(df: DataFrame) -> DataFrame:
        path = run_folder(spark, "history")
        df.write.parquet(path)
        return read_back(spark, path, schema=df.schema)

    history = m.current_history(snapshots, stored)
    m.abandoned_files(files, snapshots, history).write.mode("errorifexists").parquet(f"{out}/abandoned_files")
    abandoned = read_back(spark, f"{out}/abandoned_files", schema=files.schema)
    files.join(abandoned.select("file_path"), "file_path", "left_anti").select(*files.columns).write.mode("errorifexists").parquet(f"{out}/data_files")
    return m.rollback_report(snapshots, history, abandoned)


def compact_payments_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Rewrite Silver into a separate copy partitioned by event date; returns the copy."""
    pin_utc(spark)
    path = out_path or f"{run_folder(spark, 'compact')}/payments"
    m.compact_by_date(silver(spark, root), path, path_bytes(spark, table_path(root, "payments")))
    return read_back(spark, path, schema=SILVER_SCHEMA).select(*SILVER_COLUMNS)
