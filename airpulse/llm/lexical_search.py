"""Ranked lexical search by dense matrix products.

Documents become rows of term impacts, search items become columns of term weights, and one
BLAS product per pair of tiles scores every document of one for every item of the other. Both
hold whole numbers as float64. Tiles are cut so that no partial sum reaches 2^53, so scores
are exact and equal ones are found equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.llm.frames import ROWS_TOGETHER, documents
from airpulse.session import new_work_dir

# Terms are runs of ASCII digits, ASCII letters and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same rule for the bytes of a text: lower-case letters, and a space for what separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))

# Shape of the ranking function: share of the length correction, and its saturation.
LENGTH_PERCENT = 75
SATURATION = 8
MOST_IMPACT = 1_000_000  # no impact is higher, however often a term occurs

# Different (item, term) pairs that one pass over the documents searches for; they are broadcast.
PAIRS_TOGETHER = 500_000
TILE_ITEMS, TILE_TERMS, TILE_DOCS = 128, 4_096, 1_024
PIECE_BYTES = 1 << 20

LEXICAL_RANKING_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY 1),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
tf AS (SELECT doc_id, term, count(*) AS tf FROM terms SEMI JOIN asked USING (term) GROUP BY 1, 2),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM tf, totals GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 75 + (75 * n * docs) // words))))::BIGINT AS score
  FROM asked JOIN weights USING (term) JOIN tf USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY 1, 2)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW w AS (PARTITION BY item_id ORDER BY score DESC, doc_id) QUALIFY rank <= 10
"""


@dataclass
class Tile:
    """Weights of some terms, in ascending order, for some items: ``weights[term, item]``."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def term_counts(text: bytes | None, vocabulary: dict[bytes, int]) -> tuple[int, dict[int, int]]:
    """All terms of a text, and how often each one of the vocabulary occurs in it."""
    plain, n, found, at = (text or b"").translate(TERM_BYTES), 0, Counter(), 0
    while at < len(plain):  # in pieces between terms, as a split text takes several times its size
        end = plain.find(b" ", at + PIECE_BYTES) if len(plain) - at > PIECE_BYTES else -1
        words = plain[at:end if end >= 0 else None].split()
        at = end if end >= 0 else len(plain)
        n += len(words)
        found.update(map(vocabulary.get, words))
    found.pop(None, None)
    return n, found


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, times)`` for ``docs(doc_id, text)``: length, and its terms of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                ids, texts = batch.slice(at, ROWS_TOGETHER).columns
                lengths, found = zip(*[term_counts(t, shared.value) for t in texts.cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lengths, pa.int64()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                     pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>")


def cut_tiles(items: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> list[list[Tile]]:
    """Tiles for triples (item, term, weight): per group of items, those whose products add up to its scores.

    The highest weights of a tile's terms add up to less than 2^53 / ``MOST_IMPACT``. A weight that
    is higher alone is shared out over several tiles.
    """
    most, groups = (1 << 53) // MOST_IMPACT - 1, []
    for first in range(0, int(items.max(initial=-1)) + 1, TILE_ITEMS):
        own = (items >= first) & (items < first + TILE_ITEMS)
        item, (term, row), weight = items[own] - first, np.unique(terms[own], return_inverse=True), weights[own].copy()
        group = []
        while weight.any():
            highest = np.zeros(len(term), np.int64)
            np.maximum.at(highest, row, np.minimum(weight, most))
            left = np.flatnonzero(highest)[:TILE_TERMS]
            left = left[:max(1, np.searchsorted(np.cumsum(highest[left]), most, side="right"))]
            taken = np.isin(row, left) & (weight > 0)
            dense = np.zeros((len(left), min(TILE_ITEMS, int(item.max()) + 1)))
            dense[np.searchsorted(left, row[taken]), item[taken]] = np.minimum(weight[taken], most)
            weight[taken] -= np.minimum(weight[taken], most)
            group.append(Tile(np.arange(dense.shape[1]) + first, term[left], dense))
        if group:
            groups.append(group)
    return groups


def best_rows(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each item, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[kept], score[kept], doc[kept]


class TileSearch:
    """Keeps the best documents of every item while tiles of documents pass by."""

    def __init__(self, groups: list[list[Tile]], k: int):
        self.groups, self.k = groups, k
        self.best = (np.empty(0, np.int64),) * 3
        self.least = np.ones(1 + max((int(g[0].items[-1]) for g in groups), default=0), np.int64)

    def add(self, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Score documents whose ``sizes`` say how many of ``terms`` and ``impacts`` each one has."""
        rows, found = np.repeat(np.arange(len(docs)), sizes), [self.best]
        for group in self.groups:
            scores = np.zeros((len(docs), len(group[0].items)), np.int64)
            for tile in group:
                column = np.minimum(np.searchsorted(tile.terms, terms), len(tile.terms) - 1)
                inside = tile.terms[column] == terms
                dense = np.zeros((len(docs), len(tile.terms)))
                dense[rows[inside], column[inside]] = impacts[inside]
                scores += (dense @ tile.weights).astype(np.int64)
            least = self.least[group[0].items]
            if len(docs) > self.k:  # all that equal the k-th stay, as smaller ids win
                least = np.maximum(least, np.partition(scores, -self.k, axis=0)[-self.k])
            row, column = np.nonzero(scores >= least)
            found.append((group[0].items[column], scores[row, column], docs[row]))
        self.best = best_rows(*map(np.concatenate, zip(*found)), self.k)
        items, counts = np.unique(self.best[0], return_counts=True)
        last = np.cumsum(counts) - 1
        full = counts == self.k
        self.least[items[full]] = self.best[1][last[full]]


def _search(asked: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Rank all ``docs`` for the items of ``asked(item, term, times)``, which is small enough to broadcast."""
    spark, pairs = docs.sparkSession, asked.toArrow()
    item, term = (pairs[c].combine_chunks().dictionary_encode() for c in ("item", "term"))
    vocabulary = {t.encode(): i for i, t in enumerate(term.dictionary.to_pylist())}
    path = new_work_dir(spark, "lexical-search")
    count_terms(docs, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    holders = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) if h else 0
                       for h in holders.tolist()], np.int64)
    terms = term.indices.to_numpy()
    shared = spark.sparkContext.broadcast(
        cut_tiles(item.indices.to_numpy(), terms, rarity[terms] * pairs["times"].to_numpy()))
    names = item.dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TileSearch(shared.value, k)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                ids, n, found, times = batch.slice(at, TILE_DOCS).columns
                sizes = found.value_lengths().to_numpy()
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n.to_numpy() * n_docs // max(1, n_terms)
                tf = times.flatten().to_numpy()
                impacts = 1_000_000_000 * tf // (1_000 * tf + SATURATION * np.repeat(length, sizes))
                search.add(ids.to_numpy(), sizes, found.flatten().to_numpy(), impacts)
        items, scores, best = search.best
        yield pa.RecordBatch.from_arrays([names.take(pa.array(items)), pa.array(best), pa.array(scores)],
                                         ["item_id", "doc_id", "score"])

    kind = asked.schema["item"].dataType.simpleString()
    return counted.where("doc_id is not null").mapInArrow(run, f"item_id {kind}, doc_id long, score long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id",
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that match each item's text best.

    A document scores for each term it shares with the item, the more the rarer the term is
    among documents, the more often the document has it and the shorter the document is. Equal
    scores go to the smaller id; documents that share no term are left out. Rows of ``items`` with
    one id form one item, equal texts once; a null id is left out. Rows of ``docs`` that
    repeat an id count as documents of their own; without an id they count in the statistics only.

    Items are searched ``PAIRS_TOGETHER`` terms at a time, each with a pass over all documents.
    """
    wanted = (items.select(F.col(item_id).alias("item"), F.translate(text, UPPER, LOWER).alias("text"))
              .where("item is not null").distinct()
              .select("item", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
              .groupBy("item", "term").agg(F.count("*").alias("times")))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = -(-wanted.count() // PAIRS_TOGETHER) or 1
    part = F.pmod(F.xxhash64("item"), F.lit(parts))
    found = [_search(wanted.where(part == i), rows, k) for i in range(parts)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
                          documents(spark, tables_dir, "doc_id", "text"))
