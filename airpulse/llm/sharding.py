"""Dealing records to weighted shards by rendezvous hashing.

Every shard draws a number from the record's key, and the record goes to the shard with the
best draw. A draw depends on no other shard, so a new shard takes over only the records that
it wins, and a removed one gives away only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.llm.frames import documents, without

SHARDS = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to; a shard gets records in proportion to its weight.

    Keys count by their text form, so a change from int to long moves nothing. A null key is
    a key like any other. A weight of zero takes a shard out of use.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("weights must not be negative, nor all be zero")
    name = F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit(""))

    def draw(weight: Column, shard: Column) -> Column:
        # 52 random bits and a half: never 0 nor 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(name, shard), 12) + 0.5) / float(1 << 52)
        return F.struct((-weight / F.ln(uniform)).alias("score"), (-shard).alias("first"))

    draws = F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw)
    return -F.array_max(draws)["first"]


def add_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """``rows`` plus ``slot``: their places in their shard, from 0 and without gaps.

    A shard is numbered in sections, and a small table of one row per shard and section says
    where each begins; so no task gets a whole shard. Sections go by the whole row, which
    keeps a common key apart. An input column ``slot`` is replaced.
    """
    rows = without(rows, "slot")
    sections = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_section", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(sections)))
    earlier = Window.partitionBy(shard).orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(shard, "_section").agg(F.count("*").alias("_size"))
              .withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size"))
    within = Window.partitionBy(shard, "_section").orderBy(key)
    return (dealt.withColumn("_place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), [shard, "_section"])
            .select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("_start") + F.col("_place")).alias("slot")))


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float] = (1,) * SHARDS,
                 key: str = "doc_id") -> None:
    """Write ``docs`` to ``folder``, which must not exist yet, with one sub-folder ``shard=N`` per shard.

    Whole documents are shuffled once; a large shard is split over several files.
    """
    (without(docs, "shard").withColumn("shard", shard_of(F.col(key), weights))
     .hint("rebalance", "shard").write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16 equal ones, its place there, and its shard if there were one more."""
    key, text = F.col("doc_id"), F.coalesce("text", F.lit(""))
    rows = documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(key, (1,) * SHARDS).alias("shard"), shard_of(key, (1,) * (SHARDS + 1)).alias("grown_shard"))
    return add_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
