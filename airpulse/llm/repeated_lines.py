"""Removing runs of lines that the corpus already has.

A rolling hash over the hashes of neighbouring lines decides where a chunk of lines ends.
As only the lines themselves matter, an insertion shifts no boundary but those beside it,
and copied passages fall into the same chunks everywhere. Lines outside such copies are
then compared in pairs of neighbours: this extends a copy line by line into the chunks
beside it, and finds runs too short to hold a chunk. Lines go after their bytes were compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.frames import documents, with_value, without
from airpulse.session import checkpoint_root

# A chunk has this many lines on average; a power of two.
MEAN_LINES = 2


def _part(hashes: Column, at: Column, lines: Column) -> Column:
    return F.struct(at.alias("at"), lines.alias("lines"), F.xxhash64(F.slice(hashes, at + 1, lines)).alias("hash"))


def line_chunks(hashes: Column) -> Column:
    """The chunks of a text with these line hashes, in order, as (at, lines, hash).

    A chunk ends after a line where the cyclic-polynomial hash of that line and the one
    before it has its lowest bits zero.
    """
    before = lambda end: F.get(hashes, end - 2)
    turned = lambda end: F.shiftleft(before(end), 1).bitwiseOR(F.shiftrightunsigned(before(end), 63))
    ends = F.filter(F.sequence(F.lit(1), F.size(hashes)), lambda end: (end == F.size(hashes)) | (
        F.get(hashes, end - 1).bitwiseXOR(turned(end)).bitwiseAND(F.lit(MEAN_LINES - 1)) == 0))
    start = lambda ends, i: F.coalesce(F.get(ends, i - 1), F.lit(0))
    return with_value(ends, lambda ends: F.transform(
        ends, lambda end, i: _part(hashes, start(ends, i), end - start(ends, i))))


def _repeated(parts: DataFrame) -> DataFrame:
    """The parts ``(id, part)`` whose hash occurs again, and whether each is a ``copy`` of the first.

    A part that overlaps the first one is no copy of it.
    """
    parts = parts.select("id", "part.*")
    again = (parts.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.max(F.struct("id", "at")).alias("last"))
             .where("first < last").select("hash", "first")
             # Dealt anew, so that adaptive execution may split a very common part below.
             .repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    copy = F.struct("id", "at") > F.col("first")
    return (parts.join(again, "hash").where(~copy | F.expr("id > first.id or at >= first.at + lines"))
            .select("id", "at", "lines", "hash", copy.alias("copy")))


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` plus ``n_lines``, ``n_removed`` and ``kept_text``.

    A line goes if it and a neighbour stand together earlier: in a smaller id, or further up
    in the same text. So every run of two or more lines that an earlier document has goes
    whole, and of each line the first occurrence stays. Null texts count as empty, which is
    one empty line. Rows that repeat an id and its text are treated alike; a null id comes
    first. Input columns with the names of new columns are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = without(docs, "n_lines", "n_removed", "kept_text")
    key = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (doc_id, text)]
    # Both joins below take the same rows by id. If there are no further columns, Spark sees
    # that and shuffles the texts once for both.
    rows = docs.select(key.alias("id"), F.col(text).alias("text"), *([F.struct(*rest).alias("rest")] if rest else []))
    split = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # Hashes of lines are small; only the texts of repeated parts are compared.
    hashed = (rows.select("id", F.transform(split, lambda line: F.xxhash64(line)).alias("hashes"))
              .where(F.size("hashes") > 1))
    chunks = _repeated(hashed.select("id", F.explode(line_chunks(F.col("hashes"))).alias("part"))
                       .where("part.lines > 1")).checkpoint()
    # The first occurrence of a pair is never inside a copied chunk, so those need no pairs.
    inside = (chunks.where("copy").select("id", F.explode(F.expr("sequence(at, at + lines - 2)")).alias("at"))
              .groupBy("id").agg(F.collect_set("at").alias("inside")))
    none = F.array().cast("array<int>")
    starts = F.array_except(F.sequence(F.lit(0), F.size("hashes") - 2), F.coalesce("inside", none))
    pairs = _repeated(hashed.join(inside, "id", "left").select("id", F.explode(F.transform(
        starts, lambda at: _part(F.col("hashes"), at, F.lit(2)))).alias("part")))
    wanted = chunks.unionByName(pairs).groupBy("id").agg(F.collect_set(F.struct("at", "lines", "hash", "copy")).alias("parts"))
    content = F.array_join(F.slice("all_lines", F.col("part.at") + 1, F.col("part.lines")), "\n")
    repeated = (rows.join(wanted, "id").select("id", split.alias("all_lines"), "parts")
                .select("id", "all_lines", F.explode("parts").alias("part"))
                .select("id", "part.*", content.alias("content")))
    originals = repeated.where("not copy").select("hash", F.col("content").alias("original")).distinct()
    gone = (repeated.where("copy").join(originals, "hash").where("content = original")
            .select("id", F.explode(F.expr("sequence(at, at + lines - 1)")).alias("line"))
            .groupBy("id").agg(F.collect_set("line").alias("gone")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), F.coalesce("gone", none))
    given = {doc_id: F.col("id.doc_id"), text: F.col("text")}
    return (rows.join(gone, "id", "left").withColumn("all_lines", split).withColumn("stay", stay)
            .select(*[given.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns], F.size("all_lines").alias("n_lines"),
                    (F.size("all_lines") - F.size("stay")).alias("n_removed"),
                    F.array_join(F.transform("stay", lambda i: F.get("all_lines", i)), "\n").alias("kept_text")))


def line_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them repeat, and a digest of the text that stays."""
    return remove_repeated_lines(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
