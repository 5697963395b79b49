"""Every operator copes with column names that it uses itself, and with one id that has two texts."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from airpulse.llm import (byte_bpe, exact_copies, mixing, personal_data, repeated_lines, repeated_passages, sharding,
                          simhash)

NAMES = ("id", "last", "terms", "gone", "repeats", "rest", "whole", "size_", "hash", "part", "copy", "head", "digest",
         "content", "rank", "piece", "node", "component", "turn", "first", "held", "starts", "_key")


@pytest.mark.parametrize("operator", [
    exact_copies.mark_copies, repeated_passages.remove_repeats, repeated_lines.remove_repeated_lines,
    simhash.drop_near_duplicates, mixing.mix_sources, byte_bpe.encode_documents, personal_data.find_personal_data,
    lambda docs: sharding.add_slots(docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), [1, 2])))],
    ids=["copies", "passages", "lines", "simhash", "mix", "tokens", "personal", "shards"])
def test_clashing_columns_and_two_texts_of_one_id(spark, operator):
    long = " ".join(f"word{i}" for i in range(70))
    # Made-up addresses.
    texts = [(1, long), (2, long + " end"), (2, "short"), (3, "mail a.b@example.org\nand\nmore"), (3, "and\nmore"), (4, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    plain = operator(docs)
    new = [c for c in plain.columns if c not in docs.columns]
    crowded = operator(docs.select("*", *[F.lit(n).alias(n) for n in NAMES]))
    assert set(crowded.columns) >= set(NAMES)
    assert {r["id"] for r in crowded.select("id").collect()} == {"id"}
    text = lambda df: sorted(map(str, df.select("doc_id", "text", *[c for c in new if c != "slot"]).collect()))
    assert text(crowded) == text(plain)


def test_spans_equal_those_of_plain_expressions(spark):
    rnd = random.Random(6)
    texts = ["".join(rnd.choices("ab1.@ é🙂-", k=rnd.randint(0, 60))) for _ in range(400)] + ["a@b.c " * 700]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = df.select("i", personal_data.spans_of(F.col("text"), r"[ab1.]+@[ab]+").alias("spans")).collect()
    for r in found:
        assert [tuple(s) for s in r["spans"]] == [(m.start(), m.end(), m.group()) for m in re.finditer(r"[ab1.]+@[ab]+", texts[r["i"]])]


def test_twice_the_matches_take_about_twice_the_time(spark):
    def seconds(matches):
        df = spark.createDataFrame([("a@b.c " * matches,)], "text string")
        start = time.monotonic()
        assert len(df.select(personal_data.spans_of(F.col("text"), "a@b")).first()[0]) == matches
        return time.monotonic() - start
    seconds(10_000)
    assert min(seconds(80_000) for _ in range(2)) < 16 * max(0.2, min(seconds(10_000) for _ in range(2)))
