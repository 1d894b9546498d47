"""Batch access to the lake tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

#: The Silver payments table, in column order. ``merchant_category`` (bca 2.0) is kept last.
SILVER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_timestamp", T.TimestampType()),
    T.StructField("location_city", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("no_rekening", T.StringType()),
    T.StructField("bca_terminal_id", T.StringType()),
    T.StructField("mandiri_channel", T.StringType()),
    T.StructField("gopay_merchant_id", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("ovo_merchant_name", T.StringType()),
    T.StructField("cashback_amount", MONEY),
    T.StructField("card_last_four", T.StringType()),
    T.StructField("merchant_category_code", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("merchant_category", T.StringType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

#: Gold fraud alerts. The total stays DECIMAL(28,2) so that large windows cannot overflow.
GOLD_ALERT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("txn_count", T.IntegerType()),
    T.StructField("total_amount", TOTAL),
    T.StructField("transaction_ids", T.ArrayType(T.StringType())),
    T.StructField("sources", T.ArrayType(T.StringType())),
    T.StructField("cities", T.ArrayType(T.StringType())),
    T.StructField("alert_type", T.StringType()),
    T.StructField("detected_at", T.TimestampType()),
])
GOLD_ALERT_COLUMNS = [f.name for f in GOLD_ALERT_SCHEMA.fields]

#: Broker messages (payment topics and the alert topic) as landed in a table.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

INGEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("transaction_id", T.StringType()),
])

TABLE_SCHEMAS = {
    "payments": SILVER_SCHEMA,
    "payment_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "ingest_log": INGEST_LOG_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a lake folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one lake table. Known tables are read with their declared schema,
    so a scan never infers types and prunes columns at the Parquet reader."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def silver(spark: SparkSession, root: str) -> DataFrame:
    """The Silver payments table."""
    return read_table(spark, root, "payments")
