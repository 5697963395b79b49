"""Document operators against plain versions of them, on small invented texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from airpulse.llm import (byte_bpe, exact_copies, language, mixing, personal_data, quality, repeated_lines,
                          repeated_passages, simhash, vector_search)

SCHEMA = "doc_id long, text string, source string, kept string, n_words string"
WORDS = "so the grey cat sat on a mat while two dogs ran over every hill and far away".split()


def invented(seed=3, n=60):
    """Random texts with copies, near copies, empty, null and repeated rows."""
    rnd = random.Random(seed)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(0, 40))) for _ in range(n)]
    for i in range(0, n, 5):
        texts[i] = texts[i // 2] + rnd.choice(["", " ", "\n", " end"])
    texts[3:6] = [None, "", " \t\x0b"]
    texts[7] = "very long " * 20_000
    rows = [(i, t, rnd.choice(["a", "b", None]), "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[8]]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for run in (exact_copies.mark_copies, repeated_passages.remove_repeats, repeated_lines.remove_repeated_lines,
                simhash.near_duplicates, simhash.drop_near_duplicates, mixing.mix_sources, mixing.take_mix,
                byte_bpe.encode_documents, personal_data.find_personal_data):
        assert run(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_products(vectors, vectors["vec_id"] == 0).count() == 0


@pytest.mark.parametrize("split_above", [1, 3, 100])
def test_longest_of_equal_texts_stays(docs, rows, split_above):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    best = {}
    for i, t, *_ in rows:
        best[bare(t)] = min(best.get(bare(t), (1, 0)), (-len(t or ""), i))
    found = exact_copies.mark_copies(docs, split_above=split_above).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for r in found:
        assert r["keep_id"] == best[bare(texts[r["doc_id"]])][1]
        assert r["group_size"] == sum(bare(t) == bare(r["text"]) for _, t, *_ in rows)
    assert sum(r["kept"] for r in found) == len(best)


def test_repeated_windows_go_from_later_documents(docs, rows):
    first, window = {}, 5
    split = {i: (t or "").encode().split() for i, t, *_ in rows}
    for i, words in split.items():
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    for r in repeated_passages.remove_repeats(docs, window).collect():
        words, gone = split[r["doc_id"]], set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < r["doc_id"]:
                gone.update(range(k, k + window))
        assert r["kept_text"].encode().split() == [w for k, w in enumerate(words) if k not in gone]
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))


def test_repeated_line_chunks_go_and_the_rest_stays(spark):
    lines = [f"line {i} of a passage" for i in range(40)]
    texts = ["\n".join(["alone 1", *lines, "alone 2"]), "\n".join(["other", *lines, "end"]), "alone 1", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second, third, fourth = sorted(repeated_lines.remove_repeated_lines(docs).collect())
    assert first["kept_text"] == texts[0] and third["kept_text"] == "alone 1" and fourth["kept_text"] == ""
    assert second["n_lines"] == 42 and second["n_removed"] > 20
    assert second["kept_text"].startswith("other") and second["kept_text"].endswith("end")


def test_short_runs_of_lines_go_whole(spark):
    rnd = random.Random(4)
    passages = [[f"passage {p} line {i}" for i in range(2 + p % 5)] for p in range(40)]
    texts = []
    for d in range(120):  # each passage stands in three documents, between lines of their own
        own = [[f"own {d} {i}" for i in range(rnd.randint(1, 4))] for _ in range(2)]
        texts.append("\n".join([*own[0], *passages[d % 40], *own[1]]))
    texts += ["a\na\na", "b\nb\nb\nb", "\n".join(rnd.choices("cdef", k=60)), "\n".join(rnd.choices("cdef", k=9))]
    seen, expected = {}, {}
    for d, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            first = seen.setdefault(pair, (d, i))
            if first[0] < d or first[1] + 2 <= i:
                gone |= {i, i + 1}
        expected[d] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["kept_text"] for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found == expected
    assert all("passage" not in found[d] for d in range(40, 120))


def test_near_duplicates_are_connected_by_bit_distance(spark):
    rnd = random.Random(5)
    prints = [rnd.getrandbits(64) for _ in range(40)]
    for _ in range(400):  # chains of prints a few bits apart, and a dense cluster
        prints.append(rnd.choice(prints) ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randint(1, 6))}))
    values = np.unique(np.array(prints, np.uint64))
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ v) <= 4).tolist():
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    nodes = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))],
                                  "fingerprint long, node long")
    found = {r["node"]: r["component"] for r in
             simhash.connected_components(simhash.near_links(nodes, 4)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == [find(i) for i in range(len(values))]


def test_texts_without_words_share_a_component(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {found[i]["component_id"] for i in (3, 4, 5)} == {found[3]["component_id"]}
    assert found[4]["fingerprint"] == 0


def test_search_equals_all_products(spark):
    rnd = np.random.default_rng(2)
    vectors = np.round(rnd.normal(size=(300, 6)), 1)
    vectors[::7] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, table["vec_id"] % 50 == 0, k=4).collect()
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:4]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_mix_meets_its_targets(docs):
    docs = docs.where("doc_id <> 7")  # longer than all others together
    found = mixing.mix_sources(docs).toPandas()
    assert found["times"].between(0, 3).all()
    for _, part in found.groupby("source", dropna=False):
        taken = (part["size"] * part["times"]).sum()
        assert abs(taken - part["target"].iloc[0]) <= 50
    again = mixing.mix_sources(docs).toPandas()
    assert found.sort_values("doc_id")["times"].tolist() == again.sort_values("doc_id")["times"].tolist()


def test_budget_is_filled_exactly_where_it_can_be():
    assert sum(s * t for s, t in zip([5, 7, 11], mixing.fit_budget([5, 7, 11], [3, 3, 3], 36))) == 36
    assert mixing.fit_budget([4], [3], 7) == [2]


def test_tokens_equal_the_public_library_and_decode_to_the_text(docs, rows):
    ranks = byte_bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {i: t or "" for i, t, *_ in rows}
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect():
        assert r["token_ids"] == plain.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]


def test_edits_and_appends_encode_like_the_whole_text():
    ranks, rnd = byte_bpe.read_ranks(), random.Random(1)
    encoder = byte_bpe.PrefixEncoder(ranks)
    letters = " \n\t\x85ab'sretl19é🙂.,-"
    for _ in range(500):
        text, new = ("".join(rnd.choices(letters, k=rnd.randint(0, n))) for n in (30, 4))
        start = rnd.randint(0, len(text))
        end = rnd.randint(start, len(text))
        old = encoder.encode_text(text)
        assert encoder.edit(old, start, end, new).ids == encoder.encode(text[:start] + new + text[end:])
        assert encoder.append(old, new).ids == encoder.encode(text + new)


def test_personal_data_is_found_and_masked(spark):
    # All persons and numbers are made up for this test.
    names = ["ask Wilburga at w.x@mail.example.org " + c for c in ("now", "today", "later", "twice", "again")]
    texts = [*names, "ip 10.0.0.255 and 10.0.0.256 card 4111 1111 1111 1111 tel +49 (30) 123-4567", None, "9" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s["start"], s["end"]) for s in found[0]["entities"]] == [(16, 36)]
    assert "wilburga" in [s["value"] for s in found[0]["spans"]]
    assert [s["value"] for s in found[5]["spans"]] == ["10.0.0.255", "4111 1111 1111 1111", "+49 (30) 123-4567"]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert "Wilburga" not in masked[0] and "[email]" in masked[0]
    assert masked[5] == "ip [ip] and 10.0.0.256 card [card] tel [phone]" and masked[7] == texts[7]


def test_revealing_terms_go_wherever_they_stand(spark):
    # All persons and addresses are made up for this test.
    gap = lambda i: " ".join(f"word{i}x{k}" for k in range(30))
    texts = [f"Wilburga wrote. {gap(i)} mail w.x@mail.example.org {gap(i + 50)} so says WILBURGA" for i in range(5)]
    texts += [f"mail nobody {gap(i)}" for i in range(100, 120)]
    # Three surroundings each are enough, for every one of many addresses.
    texts += [f"{i}{k} from name{i} at a{i}@mail.example.org" for i in range(600) for k in "abc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert not any("wilburga" in text.lower() for text in masked)
    assert all("[email]" in text and "word" in text and "mail" in text for text in masked[:5])
    assert not any("name" in text for text in masked[25:]) and masked[5:25] == texts[5:25]


def test_classifiers_reach_held_out_accuracy(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet").select("doc_id", "lang")
    found = language.predicted_languages(spark, f"{root}/sf0.1").where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    assert found.where("rejected").count() < 0.03 * found.count()
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet")
    scored = quality.document_quality(spark, f"{root}/sf0.1").where("held_out").join(labels, "doc_id")
    assert scored.where("quality = predicted").count() > 0.97 * scored.count()


def test_texts_in_a_language_not_learned_are_rejected(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.where("length(text) > 0")
    learned = language.learn_languages(docs.where("lang <> 'es' and doc_id % 2 = 0"))
    found = language.add_language(docs.where("doc_id % 2 = 1"), *learned)
    share = {r["other"]: r["share"] for r in found.groupBy((found["lang"] == "es").alias("other")).agg(
        F.avg(found["rejected"].cast("int")).alias("share")).collect()}
    assert share[True] > 0.85 and share[False] < 0.03
    rnd = random.Random(6)  # letters without any language, made up for this test
    junk = [(i, "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz   ", k=rnd.randint(100, 3_000)))) for i in range(200)]
    found = language.add_language(spark.createDataFrame(junk, "doc_id long, text string"), *learned)
    assert found.where("rejected").count() > 190
