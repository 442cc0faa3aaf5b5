"""Small helpers the corpus operators share: reading, storing and size-checked joins."""

from __future__ import annotations

import ctypes
import os
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators.ordering import rank_within
from specflow.session import stored

__all__ = ["attach_by_key", "free_name", "named_rows", "partitions_for", "read", "release_memory", "stored", "tokenizer_file"]

#: A side table up to this size is copied to every executor instead of shuffling the texts.
BROADCAST_BYTES = 32 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` with all its columns."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or with a number behind it when the table already has such a column."""
    taken = {c.lower() for c in df.columns}
    return next(n for i in count() if (n := wanted + (f"_{i}" if i else "")).lower() not in taken)


def named_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows, and the column that tells them apart: ``doc_id`` where every row has one of its own.

    Otherwise the rows are stored with a new column that numbers them by ascending doc_id,
    those without one first.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs, "doc_id"
    row, tie = free_name(docs, "row"), free_name(docs, "tie")
    numbered = rank_within(docs.withColumn(tie, F.monotonically_increasing_id()), [], ["doc_id", tie], pos_col=row)
    return numbered.drop(tie), row


def attach_by_key(docs: DataFrame, side: DataFrame, key: str | list[str], row_bytes, how: str = "left") -> DataFrame:
    """Join a side table with one row per key to the texts.

    ``row_bytes`` is an expression for the bytes of a side row. The side is broadcast only
    when its measured size is at most ``BROADCAST_BYTES``; a larger one meets the texts in a
    shuffle join on the key. ``side`` should be a stored table, as it is read twice.
    """
    size = side.agg(F.sum(row_bytes)).first()[0] or 0
    return docs.join(F.broadcast(side) if size <= BROADCAST_BYTES else side, key, how)


def release_memory() -> None:
    """Give memory that a finished task has freed back to the system. Spark keeps its Python
    workers for other tasks, and C libraries keep what was freed for themselves."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def partitions_for(df: DataFrame, size, per_partition: int) -> int:
    """Number of partitions that hold about ``per_partition`` of the summed ``size`` each,
    and at least the session's shuffle partitions."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(total) // per_partition))
