"""Table sinks: append, full replace and model materialisation (Parquet folders).

Lake tables here are plain Parquet folders; an Iceberg or Delta catalog is a
``format`` option on the same writers. Writing a table also cuts lineage: the
caller reads the written folder back instead of recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` from the file system's metadata (no data is read)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if there is no such folder."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Replace a table in full (the marts are rebuilt, never patched)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def materialize(df: DataFrame, name: str, kind: str = "table", root: str | None = None) -> DataFrame:
    """Store a model as a temporary ``view`` or a rebuilt ``table`` under ``root``;
    returns the stored relation."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if root is None:
        raise ValueError("a table needs a root folder")
    path = f"{root.rstrip('/')}/{name}"
    replace_table(df, path)
    stored = read_back(spark, path)
    stored.createOrReplaceTempView(name)
    return stored


def write_topic(messages: DataFrame, bootstrap: str, topic: str | None = None) -> None:
    """Publish ``(topic, msg_key, msg_value)`` rows to a broker (needs the Kafka
    connector). Without ``topic`` each row goes to its own ``topic`` column."""
    out = messages.select(*(["topic"] if topic is None else []),
                          messages["msg_key"].alias("key"), messages["msg_value"].alias("value"))
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()
