"""Removing passages that an earlier document already has.

Every window of ``window`` words gets a Rabin-Karp hash. Windows are dealt to buckets by
their content, the first document of each is found, and windows that start in a later
document too become removal intervals there, merged where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.frames import documents, without

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WORDS_REMEMBERED = 300_000
# The lowest hash among a window's runs of this many words decides its bucket. Windows
# beside each other mostly share it, so a passage's windows stay together.
ANCHOR_WORDS = 8
# Windows that a task gathers before it sends them on: about 100 MB while sorted.
WINDOWS_TOGETHER = 2_000_000
# Text per bucket, about two and a half million windows: larger tables get more buckets, not larger ones.
BUCKET_CHARS = 16_000_000

BLOCK = "bucket int, hashes binary, open binary, settled binary"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2^64, of each run of ``window`` word hashes."""
    n = len(values) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(BASE, len(values) - 1))])
    hashes = (sums[window:] - sums[:-window]) * _powers(BASE_INVERSE, n - 1)
    return hashes ^ (hashes >> np.uint64(32))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of each ``width`` neighbours, by doubling the width covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def window_keys(words: list[bytes], window: int, known: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each window of words its hash and the anchor that decides its bucket."""
    values = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    hashes, short = rolling_hashes(values, window), min(ANCHOR_WORDS, window)
    return hashes, _sliding_minimum(rolling_hashes(values, short), window - short + 1)[:len(hashes)]


def _pack(docs: np.ndarray, starts: np.ndarray) -> bytes:
    """Sorted (document, start) pairs as small steps, byte plane by byte plane."""
    new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] < starts[:-1])])
    first = np.flatnonzero(new)
    steps = np.where(new, starts, starts - np.concatenate([[0], starts[:-1]])).astype("<u4")
    counts = np.diff(np.append(first, len(docs))).astype("<u4")
    planes = [a.view(np.uint8).reshape(len(a), -1).T.tobytes()
              for a in (np.diff(docs[first], prepend=0).astype("<i8"), counts, steps)]
    return np.array([len(first), len(docs)], "<i8").tobytes() + b"".join(planes)


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n_docs, n = np.frombuffer(data, "<i8", 2)
    at, parts = 16, []
    for kind, size in (("<i8", n_docs), ("<u4", n_docs), ("<u4", n)):
        width = np.dtype(kind).itemsize
        plane = np.frombuffer(data, np.uint8, size * width, at).reshape(width, size)
        parts.append(np.ascontiguousarray(plane.T).view(kind).ravel())
        at += size * width
    ids, counts, steps = np.cumsum(parts[0]), parts[1].astype(np.int64), parts[2].astype(np.int64)
    begin = np.cumsum(counts) - counts
    sums = np.cumsum(steps)
    return np.repeat(ids, counts), sums - np.repeat(sums[begin] - steps[begin], counts)


def _later(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each window also starts in a document with a smaller id, within these."""
    if not len(hashes):
        return np.empty(0, bool)
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    lowest = np.minimum.reduceat(docs[order], first)
    later = np.empty(len(hashes), bool)
    later[order] = docs[order] > np.repeat(lowest, np.diff(np.append(first, len(hashes))))
    return later


def _blocks(found: list, buckets: int) -> Iterator[tuple]:
    """Hashes and places of windows still open, by bucket, and places settled already.

    A window of which these documents hold an earlier copy is settled here. So a passage
    that a third of all documents share is sent once from each group of documents. Settled
    places need no comparison and go to a bucket that their document names.
    """
    found.sort(key=lambda x: x[0])
    docs = np.repeat([d for d, _, _ in found], [len(h) for _, h, _ in found]).astype(np.int64)
    starts = np.concatenate([np.arange(len(h)) for _, h, _ in found])
    hashes = np.concatenate([h for _, h, _ in found])
    bucket = np.concatenate([b for _, _, b in found])
    found.clear()
    settled = _later(hashes, docs)
    bucket[settled] = docs[settled] % buckets
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        is_open, done = part[~settled[part]], part[settled[part]]
        yield (int(bucket[part[0]]), hashes[is_open].tobytes(),
               _pack(docs[is_open], starts[is_open]) if len(is_open) else None,
               _pack(docs[done], starts[done]) if len(done) else None)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = list(rows)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repeated_starts(docs: DataFrame, text: str, doc_id: str, window: int) -> DataFrame:
    """``(doc_id, starts)``: packed first words of windows that a smaller id has too.

    A document can have several rows, one per bucket of hashes.
    """
    characters = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-characters // BUCKET_CHARS))
    sent = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("open", pa.binary()), ("settled", pa.binary())])
    answer = pa.schema([("doc_id", pa.int64()), ("starts", pa.binary())])

    def scan(batches):
        known, found, waiting = _WordHashes(), [], 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (value.as_py() or "").encode().split()
                if len(words) >= window:
                    hashes, anchors = window_keys(words, window, known)
                    found.append((key, hashes, (anchors % np.uint64(buckets)).astype(np.int32)))
                    waiting += len(hashes)
                if waiting >= WINDOWS_TOGETHER:
                    yield from _batches(_blocks(found, buckets), sent)
                    waiting = 0
        if found:
            yield from _batches(_blocks(found, buckets), sent)

    def settle(table: pa.Table) -> pa.Table:
        rows = [c.to_pylist() for c in (table["hashes"], table["open"], table["settled"])]
        hashes = np.frombuffer(b"".join(rows[0]), np.uint64)
        places = [_unpack(x) for x in rows[1] if x] or [(np.empty(0, np.int64),) * 2]
        ids, starts = (np.concatenate(x) for x in zip(*places))
        later = _later(hashes, ids)
        done = [(ids[later], starts[later]), *(_unpack(x) for x in rows[2] if x)]
        ids, starts = (np.concatenate(x) for x in zip(*done))
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order].astype("<i4")
        cuts = np.flatnonzero(np.diff(ids)) + 1
        rows = [(int(ids[a]), starts[a:b].tobytes())
                for a, b in zip([0, *cuts], [*cuts, len(ids)])] if len(ids) else []
        return pa.Table.from_batches(_batches(rows, answer), answer)

    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), text)
    return (texts.mapInArrow(scan, BLOCK)
            .groupBy("bucket").applyInArrow(settle, "doc_id long, starts binary"))


def remove_repeats(docs: DataFrame, window: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` plus ``n_words``, ``n_removed`` and ``kept_text``.

    Words are what ASCII white space separates. Each word covered by a window of
    ``window`` words that also starts in a document with a smaller id is removed; windows
    are judged on the input. ``kept_text`` joins the other words by one space. Null texts
    have no words. ``doc_id`` is an integer that names one text: rows may repeat it with
    the same text, and each is treated alike. If rows give one id different texts, each
    also loses the words at the places found in the others, as far as it has them. Rows with a null id neither lose words nor
    cause removals. Input columns with the names of new columns are replaced.
    """
    docs = without(docs, "n_words", "n_removed", "kept_text")
    repeats = (repeated_starts(docs, text, doc_id, window).groupBy("doc_id")
               .agg(F.collect_list("starts").alias("_starts"))
               .select(F.col("doc_id").alias("_repeat_id"), "_starts"))
    joined = docs.join(repeats, F.col(doc_id) == F.col("_repeat_id"), "left").drop("_repeat_id")
    kept = joined.drop("_starts")
    names = [*kept.columns, "n_words", "n_removed", "kept_text"]
    schema = ", ".join([*(f"`{n}` {t}" for n, t in kept.dtypes),
                        "n_words long, n_removed long, kept_text string"])

    def cut(batches):
        for batch in batches:
            i, new = batch.schema.get_field_index(text), []
            for value, starts in zip(batch.column(i), batch.column(batch.num_columns - 1).to_pylist()):
                words = (value.as_py() or "").encode().split()
                total, gone = len(words), 0
                if starts:
                    edge = np.zeros(total + 1, np.int32)
                    at = np.frombuffer(b"".join(starts), "<i4")
                    at = at[at <= total - window]
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window, -1)
                    stays = np.cumsum(edge[:-1]) == 0
                    words = [w for w, s in zip(words, stays.tolist()) if s]
                    gone = total - len(words)
                new.append((total, gone, b" ".join(words).decode()))
            if new:
                n_words, n_removed, texts = zip(*new)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(texts, pa.string())], names=names)

    return joined.mapInArrow(cut, schema)


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages, and a digest of the rest."""
    return (remove_repeats(documents(spark, tables_dir, "doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
