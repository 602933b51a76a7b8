"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlab.session import work_dir
from weatherlab.sources.current_table import remove_own_folder

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_BLANK = " \t\n\x0b\x0c\r"


#: Spark then removes a query's shuffle files once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Python workers take so many texts at a time within :func:`small_batches`.
BATCH_TEXTS = "1000"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end within this block leave no shuffle files behind.

    Spark reads the setting when a DataFrame is made, so the last step before the action belongs in the block too.
    """
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


@contextmanager
def sent_to_tasks(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """``value`` as a broadcast variable within this block.

    Every executor keeps a copy on its disk, which the end of the block removes.
    Results that need the value have to be stored before.
    """
    shared = spark.sparkContext.broadcast(value)
    try:
        yield shared
    finally:
        shared.destroy()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Python workers that start within this block take few texts at a time: what they make of a text fills more memory than the text."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, BATCH_TEXTS)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared folder and read back.

    This cuts the lineage: what reads the result survives lost executors
    without repeating the work before it, whose shuffle files are removed.
    The table's folder is added to ``made``, for :func:`remove_tables`.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Remove tables that :func:`stored` wrote in this run and nothing reads any more."""
    while made:
        remove_own_folder(spark, made.pop())


def text_hash(text: str | Column = "text") -> Column:
    """Tells apart rows that share a ``doc_id``; rows equal in both are repeated deliveries."""
    return F.xxhash64(text)


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether the document's fold, the CRC-32 of its id as text, is ``fold``; no id: false."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds == fold, F.lit(False))


def share_of(count: int, wanted: int) -> Column:
    """Keeps about ``wanted`` of ``count`` rows, the same ones on every run, by ``doc_id``."""
    parts = 1 << 30
    keep = parts if count <= wanted else parts * wanted // count
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(parts)) < keep
