"""Near-duplicate documents by SimHash and bit-sliced Hamming distances.

A fingerprint bit is the majority vote of the hashes of a document's word shingles.
Fingerprints within ``radius`` bits agree in at least two of ``radius + 2`` blocks of
bits, so each is compared only with those that share two blocks. The comparison keeps bit
planes: one machine word holds one bit of 64 fingerprints, and adds to 64 distances at once.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpulse.llm.components import connected_components
from airpulse.llm.frames import add_text_columns, documents
from airpulse.session import checkpoint_root

SEED = 42
BITS = 64
# Hashes summed at once, and rows compared at once; both only bound memory.
HASHES_TOGETHER = 1 << 16
ROWS_TOGETHER = 1 << 19
PAIRS_TOGETHER = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote, per bit, of the XXH64 hashes of the text's word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle - 1:] or ends[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)),
                         np.uint64, len(last))
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), HASHES_TOGETHER):
        part = hashes[i:i + HASHES_TOGETHER].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """``docs`` plus ``fingerprint`` (long, the 64 bits as they are).

    ASCII letters are lower-cased, words are what ASCII white space separates. A text with
    fewer words than a shingle is one shingle; without words its fingerprint is zero.
    """
    def build():
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())]

    return add_text_columns(docs, text, [T.StructField("fingerprint", T.LongType())], build)


def block_masks(radius: int) -> list[int]:
    """Masks of two blocks each, of which any two fingerprints within the radius share one."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in signed]


def _near_lanes(prints, runs, radius):
    """For rows sorted by run: rows, and the first, last and near rows of a word of their run.

    Rows of a run are packed into words of 64 lanes. Distances are carry-save counters:
    ``ones``, ``twos`` and ``fours`` hold their binary digits for 64 lanes, ``over`` marks
    lanes beyond the radius. A word is abandoned once all its lanes are over.
    """
    n = len(prints)
    begin = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    size = np.diff(np.append(begin, n))
    place = np.arange(n) - np.repeat(begin, size)
    lane = (place % 64).astype(np.uint64)
    opens = np.flatnonzero(lane == 0)
    words = -(-size // 64)
    first_word = np.cumsum(words) - words
    planes = [np.bitwise_or.reduceat((prints >> np.uint64(b) & np.uint64(1)) << lane, opens)
              for b in range(BITS)]
    there = np.bitwise_or.reduceat(np.uint64(1) << lane, opens)
    each = np.repeat(words, size)
    ends = np.cumsum(each)
    at = 0
    while at < n:
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_TOGETHER, "right")))
        rows = np.repeat(np.arange(at, upto), each[at:upto])
        within = np.arange(len(rows)) - np.repeat(np.cumsum(each[at:upto]) - each[at:upto], each[at:upto])
        word = np.repeat(first_word, size)[rows] + within
        mine = np.repeat(first_word, size)[rows] + place[rows] // 64 == word
        over = ~there[word] | np.where(mine, np.uint64(1) << lane[rows], np.uint64(0))
        digits = [np.zeros(len(rows), np.uint64) for _ in range((radius + 1).bit_length())]
        for b in range(BITS):
            own = np.uint64(0) - (prints[rows] >> np.uint64(b) & np.uint64(1))
            carry = planes[b][word] ^ own
            for i, digit in enumerate(digits):
                digits[i], carry = digit ^ carry, digit & carry
            beyond = ~np.uint64(0)
            for i, digit in enumerate(digits):
                beyond = beyond & (digit if (radius + 1) >> i & 1 else ~digit)
            over |= beyond
            if b % 8 == 7 and not (open_ := over != ~np.uint64(0)).all():
                rows, word, over = rows[open_], word[open_], over[open_]
                digits = [d[open_] for d in digits]
        yield rows, opens[word], np.append(opens, n)[word + 1] - 1, ~over
        at = upto


def _links(prints, ids, runs, radius):
    """Edges that connect what near fingerprints connect, at most one per row."""
    nodes, index = np.unique(ids, return_inverse=True)
    root = list(range(len(nodes)))

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for rows, first, last, near in _near_lanes(prints, runs, radius):
        while len(rows := rows[keep := near != 0]):
            first, last, near = first[keep], last[keep], near[keep]
            lowest = near & (np.uint64(0) - near)
            other = first + np.bitwise_count(lowest - np.uint64(1))
            for a, b in set(zip(index[rows].tolist(), index[other].tolist())):
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
            near = near ^ lowest
            if len(near) > 4096:  # drop words whose rows are all in this row's component
                label = np.array([find(i) for i in range(len(root))])[index]
                change = np.cumsum(np.concatenate([[0], label[1:] != label[:-1]]))
                near[(change[last] == change[first]) & (label[first] == label[rows])] = 0
    found = np.array([find(i) for i in range(len(root))], np.int64)
    moved = np.flatnonzero(found != np.arange(len(found)))
    return nodes[moved], nodes[found[moved]]


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Edges ``(a, b)`` between nodes of ``prints(fingerprint, node)``.

    Together they connect what fingerprints within ``radius`` bits connect. Every row
    goes to one run per pair of blocks; a run is compared in full, whatever its size.
    """
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(block_masks(radius))]))
    runs = (prints.select("fingerprint", "node", keys.alias("key")).select("fingerprint", "node", "key.*")
            .repartition(partitions, "blocks", "bits").sortWithinPartitions("blocks", "bits"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS_TOGETHER:
                done, rest = _cut(pa.Table.from_batches(held))
                held = rest.to_batches()
                yield from _edges(done)
        if held:
            yield from _edges(pa.Table.from_batches(held))

    def _run(table):
        keys = [table[c].to_numpy() for c in ("blocks", "bits")]
        return np.cumsum(np.concatenate([[0], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))

    def _cut(table):
        """All runs but the last, which may go on in the next batch."""
        run = _run(table)
        at = int(np.searchsorted(run, run[-1]))
        return table.slice(0, at), table.slice(at)

    def _edges(table):
        if table.num_rows > 1:
            run = _run(table)
            several = np.flatnonzero(np.bincount(run)[run] > 1)
            if len(several):
                prints, nodes = (table[c].to_numpy()[several] for c in ("fingerprint", "node"))
                a, b = _links(prints.view(np.uint64), nodes, run[several], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    return runs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links reach, the document's own included.
    Equal fingerprints are compared once. Texts without words share the fingerprint zero.
    Rows with a null id take the component of their fingerprint, null if it has no id.
    """
    checkpoint_root(docs.sparkSession)
    prints = (add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle)
              .drop("text").checkpoint())
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    components = connected_components(near_links(nodes, radius)).withColumnRenamed("node", "member")
    of_print = (nodes.join(components, F.col("node") == F.col("member"), "left")
                .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(of_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates.

    Rows with a null id stay. Rows that repeat an id stay or go together.
    """
    gone = (near_duplicates(docs, shingle, radius, text, doc_id)
            .where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct())
    return docs.join(gone, doc_id, "left_anti")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint, as 16 hexadecimal digits, and its near duplicates' id."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(documents(spark, tables_dir)).select("doc_id", digits.alias("fingerprint"), "component_id")
