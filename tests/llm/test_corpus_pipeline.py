"""The corpus pipeline, stage by stage and as a whole, on a small invented table."""

from __future__ import annotations

import random

import pytest
import tiktoken

import corpus_pipeline
from airpulse.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {"north": "skar ønved ulgra vedul graskar arved ulskar".split(),
         "south": "olami ceta rupi tami pirula miceru taola".split()}
COPY, NEAR, ODD = 100, 101, range(102, 106)


def corpus():
    """A hundred documents of their own, a copy, a near copy, texts without words or letters, a repeated row."""
    rnd = random.Random(12)
    rows = []
    for i in range(100):
        lang = ("north", "south")[i % 2]
        words = [w + rnd.choice(WORDS[lang]) for w in rnd.choices(WORDS[lang], k=2_500 if i == 10 else rnd.randint(60, 300))]
        rows.append((i, " ".join(words), lang, ("web", "books", None)[i % 3], 0))
    rows.append((COPY, rows[4][1], "north", "web", 0))
    rows.append((NEAR, rows[10][1] + " end", "north", "web", 0))
    rows += [(i, t, None, "web", 0) for i, t in zip(ODD, (None, "", " \t", "12 34 !"))]
    return [*rows, rows[7]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_each_stage_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    language, copies, near, mix, tokens = (stage for _, stage in corpus_pipeline.STAGES)
    known = language(spark, docs, folder)
    assert known.columns == docs.columns and not set(ids(known)) & set(ODD)
    assert len(set(ids(known)) & set(range(100))) >= 97  # one in a hundred has a narrow margin
    # Of the texts without words, the longest stays.
    assert ids(copies(spark, docs, folder)) == [*range(100), NEAR, *ODD[2:]]
    once = docs.where(docs["doc_id"] < ODD[0]).dropDuplicates(["doc_id"])
    assert ids(near(spark, once, folder)) == list(range(100))
    mixed = mix(spark, once, folder)
    assert mixed.columns == docs.columns and max(map(ids(mixed).count, range(102))) <= 3
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(),
                              special_tokens={})
    texts = {r[0]: r[1] or "" for r in corpus()}
    for r in tokens(spark, docs, folder).collect():
        assert r["token_ids"] == plain.encode_ordinary(texts[r["doc_id"]]) and r["n_tokens"] == len(r["token_ids"])


def test_the_whole_run_has_no_copies_and_no_junk(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    left = {r["doc_id"] for r in found}
    assert left <= set(range(100)) and len(left) >= 40
    assert {r["source"] for r in found} == {"web", "books", None}
    texts = {i: {tuple(r["token_ids"]) for r in found if r["doc_id"] == i} for i in left}
    assert all(len(t) == 1 for t in texts.values())
    assert len(set.union(*texts.values())) == len(left)


def test_an_empty_table_gives_no_tokens(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
