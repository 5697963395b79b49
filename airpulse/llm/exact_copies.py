"""Exact de-duplication by sorting contents.

Texts are equal when they agree after deleting ASCII white space. Sampled splitters deal
the normalised texts to key ranges, each range is sorted externally, and neighbours that
compare equal in full form a group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.llm.frames import WHITE_SPACE, documents, without

# A splitter holds this many leading characters and a digest, never a whole text.
HEAD_CHARS = 16

EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(text, '') AS t,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS n
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY n) AS group_size,
       row_number() OVER w = 1 AS kept,
       sha256(n) AS text_sha256
FROM d
WINDOW w AS (PARTITION BY n ORDER BY length(t) DESC, doc_id)
"""


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", split_above: int = 100) -> DataFrame:
    """``docs`` plus ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts, the row with the most characters before normalising stays, then the
    smallest id; a null id comes last. Null texts count as empty. Of rows that repeat the
    same id and text, one is ``kept``. Input columns with these names are replaced.

    A group larger than a quarter of a range's fair share, and than ``split_above`` rows,
    is dealt to several ranges, so no task gets it whole. Each of them also gets one
    header: the group's text with its size and the row to keep. Sorting puts the header
    in front of its equals, which are compared with it in full. At most four such groups
    per range can exist, which bounds the headers and the table of digests that is broadcast.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = without(docs, "keep_id", "group_size", "kept", "text_sha256")
    original = F.coalesce(F.col(f"_row.{text}"), F.lit(""))
    normalised = F.translate(original, WHITE_SPACE, "")
    # Longest first, then the smallest id, nulls last.
    rank = F.struct((-F.length(original)).alias("shorter"),
                    F.col(f"_row.{doc_id}").isNull().alias("no_id"), F.col(f"_row.{doc_id}").alias("id"))

    rows = docs.select(F.struct("*").alias("_row"))
    keyed = rows.select("_row", F.substring(normalised, 1, HEAD_CHARS).alias("head"),
                        F.sha2(normalised, 256).alias("digest"))
    fair_share = max(split_above, math.ceil(docs.count() / (4 * ranges)))
    large = F.broadcast(keyed.groupBy("digest").agg(F.count("*").alias("size")).where(F.col("size") > fair_share)
                        .select("digest", F.ceil(F.col("size") / fair_share).alias("pieces")))
    # Each task sends a large group's text once, however many of its rows it holds.
    headers = (keyed.join(large, "digest").groupBy("head", "digest", "pieces", normalised.alias("content"))
               .agg(F.count("*").alias("size"), F.min(rank).alias("best"))
               .select(F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), "head", "digest",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"),
                       F.struct("content", "size", F.col("best.id").alias("keep_id")).alias("header")))
    dealt = (keyed.join(large, "digest", "left")
             .select("_row", "head", "digest",
                     F.pmod(F.xxhash64(f"_row.{doc_id}"), F.coalesce("pieces", F.lit(1))).alias("piece"),
                     F.lit(None).cast(headers.schema["header"].dataType).alias("header"))
             .union(headers).repartitionByRange(ranges, "head", "digest", "piece"))
    # The window adds the normalised text itself to the keys of the ranges: the sort puts
    # equals side by side, and each row is compared with the one before it in full.
    equal = Window.partitionBy("head", "digest", "piece", "content")
    ordered = equal.orderBy(F.col("header").isNull(), "rank")
    marked = (dealt.withColumn("content", F.coalesce("header.content", normalised)).withColumn("rank", rank)
              .withColumn("place", F.row_number().over(ordered))
              .withColumn("group", F.first(F.struct("header.size", "header.keep_id")).over(ordered))
              .withColumn("first_id", F.first("rank.id").over(ordered))
              .withColumn("together", F.count("*").over(equal))
              .where(F.col("header").isNull()))
    split = F.col("group.size").isNotNull()
    keep_id = F.when(split, F.col("group.keep_id")).otherwise(F.col("first_id"))
    return marked.select(
        "_row.*", keep_id.alias("keep_id"), F.coalesce("group.size", "together").alias("group_size"),
        ((F.col("place") == F.when(split, 2).otherwise(1)) & F.col("rank.id").eqNullSafe(keep_id)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that repeat another row's text; see ``mark_copies``."""
    return mark_copies(docs, text, doc_id).where("kept").select(*docs.columns)


def copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the document that stands for it."""
    return (mark_copies(documents(spark, tables_dir, "doc_id", "text"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
