"""Steps that the corpus operators share: reading tables, measuring texts, storing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagedex.llm.tokens import blocks
from pagedex.session import store

__all__ = ["in_fold", "measure_texts", "read", "store"]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` stable folds, dealt by its id's checksum; a null id is in none."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def measure_texts(
    docs: DataFrame, measure: Callable[[pa.Array], Sequence[pa.Array]], fields: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its key and what ``measure`` returns for its text.

    ``measure`` gets a column of whole texts and returns one array for each of
    ``fields`` (a DDL schema). Texts stream through each task in blocks of
    bounded size, without a shuffle.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema[0], *T._parse_datatype_string(fields).fields])

    def run(batches):
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column(0), *measure(block.column(1))], names=schema.names)

    return rows.mapInArrow(run, schema)
