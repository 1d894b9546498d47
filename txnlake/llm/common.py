"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.session import checkpoint_root

#: Rows of ids or hashes up to which a side is broadcast (about 24 bytes a row); beyond it Spark shuffles.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has been counted to hold at most ``rows`` rows.

    Call it on a checkpointed or otherwise cheap frame, since it counts the rows.
    """
    return F.broadcast(df) if df.count() <= rows else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with their first bytes together, then their second bytes, and so on; their size comes first."""
    return len(values).to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(values: bytes, kind: type) -> np.ndarray:
    whole = pa.decompress(memoryview(values)[8:], 8 * int.from_bytes(values[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(whole, np.uint8).reshape(8, -1).T).view(kind).ravel()
