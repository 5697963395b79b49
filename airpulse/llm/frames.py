"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six ASCII white-space characters; everything between them is a word.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Rows of a batch that are Python objects at one time.
ROWS_TOGETHER = 1_000

# Makes the new columns of a batch from its texts.
TextFunction = Callable[[pa.Array], list[pa.Array]]


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, with the named columns only if any are named."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select(*columns) if columns else docs


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without its own columns of these names, which an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def add_text_columns(docs: DataFrame, text: str, fields: list[T.StructField],
                     build: Callable[[], TextFunction]) -> DataFrame:
    """``docs`` plus columns computed from whole texts in Arrow batches.

    ``build`` runs once per task, so models and caches are set up once. Columns of
    ``docs`` with the name of a new column are replaced.
    """
    kept = without(docs, *(f.name for f in fields))
    if text not in kept.columns:
        raise ValueError(f"{text!r} is missing or would be overwritten")
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(at, ROWS_TOGETHER)
                new = compute(part.column(part.schema.get_field_index(text)))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=schema.names)

    return kept.mapInArrow(run, schema)
