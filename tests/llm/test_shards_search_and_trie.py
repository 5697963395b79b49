"""Sharding, ranked search and the conversation trie against plain versions of them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from airpulse.llm import lexical_search, prefix_trie, sharding

# Column names that the operators might use themselves.
DOCS = "doc_id long, text string, shard string, slot string, term string, n string"


def rows_of(texts):
    return [(i, t, "x", "y", "z", None) for i, t in enumerate(texts)]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    weights = [1, 2, 0, 1]
    found = keys.select(sharding.shard_of(F.col("id"), weights).alias("old"),
                        sharding.shard_of(F.col("id"), [*weights, 1]).alias("new"),
                        sharding.shard_of(F.col("id").cast("int"), weights).alias("same")).toPandas()
    assert (found["old"] == found["same"]).all()
    moved = found[found["old"] != found["new"]]
    assert set(moved["new"]) == {4} and abs(len(moved) - 4_000) < 300
    shares = found["old"].value_counts()
    assert set(shares.index) == {0, 1, 3} and abs(shares[1] - 10_000) < 400 and abs(shares[0] - 5_000) < 400
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [0, 0])


def test_slots_have_no_gaps_even_with_one_common_key(spark):
    docs = spark.createDataFrame(rows_of(["a", None, "", "b" * 100_000, *"cde" * 50]), DOCS)
    docs = docs.union(docs.limit(1)).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = sharding.add_slots(docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), [1] * 5))).toPandas()
    assert len(found) == docs.count()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert found[found["doc_id"].isna()]["shard"].nunique() == 1


def test_written_shards_hold_their_rows(spark, tmp_path):
    docs = spark.createDataFrame(rows_of("text %d" % i for i in range(300)), DOCS)
    sharding.write_shards(docs, f"{tmp_path}/shards", [1, 3])
    back = spark.read.parquet(f"{tmp_path}/shards/shard=1").toPandas()
    expected = docs.where(sharding.shard_of(F.col("doc_id"), [1, 3]) == 1).toPandas()
    assert sorted(back["doc_id"]) == sorted(expected["doc_id"])


def plain_ranking(items, texts, k):
    split = lambda t: re.findall(lexical_search.TERM, "".join(c.lower() if c.isascii() else c for c in t or ""))
    found = {i: Counter(split(t)) for i, t in texts.items()}
    sizes = {i: sum(c.values()) for i, c in found.items() if c}
    n, words, out = len(sizes), sum(sizes.values()), []
    for item, text in items.items():
        scores = []
        for doc, size in sizes.items():
            m = 25 + 75 * size * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in found.values()) + 1)))
                        * (10 ** 9 * found[doc][t] // (1000 * found[doc][t] + 8 * m)) for t in split(text))
            if score:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k])]
    return out


def test_ranking_equals_the_plain_formula(spark, monkeypatch):
    rnd = random.Random(8)
    words = "Ape bee CAT dog éel Fox gnu HEN ibis jay 4x4 über 鳥".split()
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 30))) for _ in range(60)]
    texts[5:9] = [None, "", "-- ?!", texts[4]]
    texts[10] = "gnu-" * 50_000
    items = [" ".join(rnd.choices(words, k=6)) for _ in range(30)] + ["absent", "", None, "dog " * 900]
    docs = spark.createDataFrame(rows_of(texts), DOCS).repartition(5)
    # Small tiles, pieces and passes, so that all of them are cut.
    for name, value in {"TILE_ITEMS": 7, "TILE_TERMS": 5, "TILE_DOCS": 16, "PIECE_BYTES": 64, "PAIRS_TOGETHER": 60}.items():
        monkeypatch.setattr(lexical_search, name, value)
    table = spark.createDataFrame([*enumerate(items), (None, "gnu"), (0, items[0])], "item_id long, text string")
    found = lexical_search.rank_documents(table, docs, k=4)
    assert sorted(map(tuple, found.collect())) == plain_ranking(dict(enumerate(items)), dict(enumerate(texts)), 4)
    strings = spark.createDataFrame([("a", "gnu bee")], "item_id string, text string")
    assert [r["item_id"] for r in lexical_search.rank_documents(strings, docs, k=2).collect()] == ["a", "a"]
    assert lexical_search.rank_documents(table.limit(0), docs).count() == 0
    assert lexical_search.rank_documents(table, docs.limit(0)).count() == 0


def test_tiles_keep_partial_sums_exact():
    rnd = np.random.default_rng(1)
    most = (1 << 53) // lexical_search.MOST_IMPACT
    items, terms = np.repeat(np.arange(200), 40), np.tile(np.arange(40), 200)
    weights = rnd.integers(0, most // 3, len(items))
    weights[5] = 7 * most  # one weight beyond the limit of a whole tile
    groups = lexical_search.cut_tiles(items, terms, weights)
    whole = np.zeros((40, 200), np.int64)
    for group in groups:
        for tile in group:
            assert tile.weights.max(axis=1).sum() * lexical_search.MOST_IMPACT < 2 ** 53
            whole[np.ix_(tile.terms, tile.items)] += tile.weights.astype(np.int64)
    assert (whole[terms, items] == weights).all()


def test_ranking_equals_sql(spark, odd):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(odd, name)}.parquet')")
    expected = sorted(con.execute(lexical_search.LEXICAL_RANKING_SQL).fetchall())
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, odd).collect())) == expected


def plain_trie(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved, out = Counter(), Counter(), []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].split())
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                    children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda node: node[:2])


@pytest.mark.parametrize("container_turns", [1, 40, 100_000])
def test_trie_equals_the_plain_one(spark, container_turns):
    # Invented chat turns; few different ones, so that many conversations begin alike.
    rnd = random.Random(container_turns)
    say = [("user", "hello there"), ("user", ""), ("", "well"), ("assistant", "how are you"), ("user1", "")]
    conversations = {c: [rnd.choice(say[:2 + d % 4]) for d in range(rnd.randint(0, 7))] for c in range(-3, 300)}
    opening = [("user", f"step {i}") for i in range(30)]
    conversations |= {c: opening + [rnd.choice(say) for _ in range(3)] for c in range(300, 340)}
    conversations |= {c: opening for c in range(340, 400)}  # one group of copies
    conversations[400] = [("user", "alone " * 5)] * 3_000
    rows = [(c, d or None, role or None, text or None, "x", 1.0)
            for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1.0)],
                                  "conv_id long, turn int, role string, text string, path string, n double")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.conversation_trie(turns, ids, container_turns).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted(map(tuple, found.collect()), key=lambda node: node[:2]) == plain_trie(conversations)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_trie(turns).count() == 0
    alone = prefix_trie.conversation_trie(turns, spark.range(3).withColumnRenamed("id", "conv_id")).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"]) for r in alone] == [(0, 0, 3, 1)]
