"""The per-document reports, with their digests and scores, against plain Python versions.

All texts, persons, numbers and languages here are made up for these tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
import xxhash
import zstandard

from airpulse.llm import (byte_bpe, exact_copies, language, mixing, personal_data, quality, repeated_lines,
                          repeated_passages, simhash)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The split pattern published with the rank files.
PUBLISHED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYLLABLES = {"north": "sk ar ön ved ul gra".split(), "south": "ola mi ce ta ru pi".split()}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def vocabulary(lang):
    rnd = random.Random(lang)
    return ["".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(300)]


def corpus():
    """(doc_id, text, lang, source) with copies, near copies, shared passages and odd rows."""
    rnd, rows = random.Random(8), []
    words = {lang: vocabulary(lang) for lang in SYLLABLES}
    for i in range(120):
        lang = ("north", "south")[i % 2]
        text = " ".join(rnd.choices(words[lang], k=rnd.randint(20, 200)))
        rows.append([i, text, lang, ("web", "books", "Code", None)[i % 7 % 4]])
    passage = " ".join(rnd.choices(words["north"], k=70))
    for i in (20, 40, 60):
        rows[i][1] = f"{rows[i][1]} {passage}\n{rows[i][1][:50]}"
    rows[50][1] = " ".join(rnd.choices(words["north"], k=4_000))
    rows[70][1] = rows[50][1] + " end"  # a near copy
    rows[81][1] = rows[31][1].replace(" ", "\n ")  # a copy but for white space
    rows[90][1], rows[91][1], rows[92][1], rows[93][1] = None, "", " \t\x0b", "12 34 !!"
    rows[94][1] = "mail a.b@mail.example.org or 10.0.0.1, it's é🙂\x85   x"
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t, *_ in corpus()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = corpus()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(lang == "north"), 0) for i, _, lang, _ in rows],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def report(run, spark, tables):
    return {r["doc_id"]: r for r in run(spark, tables).collect()}


def test_tokens_follow_the_published_pattern(spark, tables, texts):
    plain = tiktoken.Encoding("plain", pat_str=PUBLISHED, mergeable_ranks=byte_bpe.read_ranks(), special_tokens={})
    found = report(byte_bpe.document_tokens, spark, tables)
    for i, text in texts.items():
        ids = plain.encode_ordinary(text)
        assert (found[i]["n_tokens"], found[i]["ids_sha256"], found[i]["decoded_sha256"]) == (
            len(ids), digest(" ".join(map(str, ids))), digest(text))


def test_copies_are_named_with_their_digest(spark, tables, texts):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    found = report(exact_copies.copy_groups, spark, tables)
    for i, text in bare.items():
        group = [j for j in bare if bare[j] == text]
        keep = min(group, key=lambda j: (-len(texts[j]), j))
        assert tuple(found[i])[1:5] == (keep, len(group), i == keep, digest(text))
    assert found[31]["keep_id"] == 81 and found[90]["group_size"] == 3


def test_repeated_passages_leave_the_digest_of_the_rest(spark, tables, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    found = report(repeated_passages.passage_removals, spark, tables)
    for i, own in words.items():
        gone = {p for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for p in range(k, k + 50)}
        kept = [w for p, w in enumerate(own) if p not in gone]
        assert tuple(found[i])[1:4] == (len(own), len(gone), digest(" ".join(kept)))
    assert found[40]["n_removed"] >= 70 and found[70]["n_removed"] == 4_000


def test_line_report_sums_up_the_operator(spark, tables, texts):
    whole = repeated_lines.remove_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet")).collect()
    found = report(repeated_lines.line_removals, spark, tables)
    assert len(found) == len(texts)
    for r in whole:
        assert tuple(found[r["doc_id"]])[1:4] == (r["n_lines"], r["n_removed"], digest(r["kept_text"]))


def test_fingerprints_are_majority_votes(spark, tables, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads along the links until nothing changes
        spread = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if spread == group:
            break
        group = spread
    found = report(simhash.fingerprint_groups, spark, tables)
    assert {i: tuple(r)[1:3] for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert found[70]["component_id"] == 50


def test_targets_share_all_words_by_weight(spark, tables, texts):
    source = {i: s for i, _, _, s in corpus()}
    sizes = {i: len(WORD.findall(t)) for i, t in texts.items()}
    order = [*sorted({s for s in source.values() if s}), None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    whole = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in order}
    target = {}
    while True:
        rest = [s for s in order if s not in target]
        share = (sum(whole.values()) - sum(target.values())) / sum(weight[s] for s in rest)
        full = [s for s in rest if share * weight[s] > 3 * whole[s]]
        if not full:
            break
        target |= {s: 3 * whole[s] for s in full}
    target |= {s: share * weight[s] for s in rest}
    found = report(mixing.words_taken, spark, tables)
    for i, r in found.items():
        assert (r["size"], r["source_size"]) == (sizes[i], whole[source[i]])
        assert r["target"] == pytest.approx(target[source[i]])
        assert r["taken"] in {k * sizes[i] for k in range(4)}
    for s in order:
        taken = sum(r["taken"] for i, r in found.items() if source[i] == s)
        assert abs(taken - target[s]) <= max(n for i, n in sizes.items() if source[i] == s)


def test_quality_is_the_softmax_of_the_average_vector(spark, tables, texts):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.learn_quality(docs, labels.where(~quality.held_out()))
    found = report(quality.document_quality, spark, tables)
    for i, text in texts.items():
        words = text.encode().split()
        ids = [b for w in words for b in quality.features(w)]
        ids += [quality.AGAIN for a, b in zip(words, words[1:]) if a == b]
        average = model.vectors[ids].mean(axis=0) if ids else np.zeros(quality.DIMENSIONS)
        e = np.exp(model.weights @ average + model.bias)
        assert found[i]["score"] == pytest.approx(e[1] / e.sum(), abs=1e-4)
        assert found[i]["predicted"] == int(found[i]["score"] >= 0.7)
    clear = [r for i, r in found.items() if r["held_out"] and i not in range(90, 95)]
    assert sum(r["predicted"] == (r["doc_id"] % 2 == 0) for r in clear) >= 0.9 * len(clear) > 0


def test_languages_are_those_that_compress_best(spark, tables, texts):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    samples, _ = language.learn_languages(docs.where(~language.held_out()))
    packers = {lang: zstandard.ZstdCompressor(
        level=language.LEVEL, write_content_size=False,
        dict_data=zstandard.ZstdCompressionDict(s, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        for lang, s in samples.items()}
    found = report(language.predicted_languages, spark, tables)
    assert {found[i]["lang_pred"] for i in range(90, 94)} == {"und"}
    for i, text in texts.items():
        if i not in range(90, 95):
            assert found[i]["lang_pred"] == ("north", "south")[i % 2]
            data = text.lower().encode()
            if len(data) <= language.PIECE_BYTES:
                assert found[i]["lang_pred"] == min(packers, key=lambda lang: len(packers[lang].compress(data)))


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    only_digits = lambda m: re.sub("[^0-9]", "", m.group())
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(only_digits(m)) <= 19 and luhn(only_digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (p, good) in enumerate(rules)
                  for m in re.finditer(p, text) if good(m))


def test_personal_data_equals_plain_expressions(spark, tmp_path):
    rnd = random.Random(9)
    pieces = ["a.b", "@", "x-1", ".", "org", " ", "+49 ", "(30)", "-", "4111 1111 1111 1111", "12", "255", "256", "🙂",
              "10.0.0.1", "5500000000000004", "7", "é", "\n"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(0, 14))) for _ in range(1_500)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = report(personal_data.personal_data_spans, spark, str(tmp_path))
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        listed = [f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert found[i]["base_sha256"] == digest(",".join(listed)), text
        assert tuple(found[i])[1:5] == tuple(sum(k == kind for _, k, _ in spans) for kind in range(4))
        assert set(listed) <= set(found[i]["spans"].split(","))
