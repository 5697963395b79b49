"""Writing job outputs without ever deleting earlier data.

A published table is a folder holding one sub-folder per run plus an append-only run
log. Readers take the latest logged run, so re-running a job replaces what readers
see while earlier runs stay on disk until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LOG = "_runs"
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])


def new_run_id() -> str:
    """Sortable, unique run id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet folder, or return None if no data file was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if any(m in str(err) for m in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new run of the table at ``table_dir``; returns the run folder."""
    spark = df.sparkSession
    run_id = new_run_id()
    path = f"{table_dir.rstrip('/')}/run={run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log = spark.createDataFrame([(run_id, path, dt.datetime.now(dt.timezone.utc))], RUN_LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/{RUN_LOG}")
    return path


def latest_run(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the latest published run, or None."""
    log = read_if_exists(spark, f"{table_dir.rstrip('/')}/{RUN_LOG}", RUN_LOG_SCHEMA)
    if log is None:
        return None
    row = log.orderBy(F.desc("run_id")).select("path").first()
    return row["path"] if row else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_run(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no published run under {table_dir}")
    return spark.read.parquet(path)
