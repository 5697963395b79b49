"""A quality classifier on learned subword embeddings.

Every word and every character n-gram of a word has a learned vector, found by hash, and
so has the word pair in which a word follows itself. A document is the average of its
vectors, and a softmax layer turns that into a score.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpulse.llm.frames import add_text_columns, documents
from airpulse.llm.learning import held_out

BUCKETS = 1 << 17
AGAIN = BUCKETS  # the vector of a word that repeats the one before it
DIMENSIONS = 8
NGRAMS = (3, 4)
EPOCHS = 6
LEARNING_RATE = 0.5
# The model learns from this many labelled documents at most, none longer than this.
SAMPLE_DOCS = 4_000
SAMPLE_CHARS = 50_000
THRESHOLD = 0.7
WORDS_REMEMBERED = 300_000


def features(word: bytes) -> np.ndarray:
    """Hash buckets of a word and of its character n-grams, word ends included."""
    marked = b"<" + word + b">"
    grams = [marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    return np.array([zlib.crc32(g) % BUCKETS for g in (b" " + word, *grams)], np.int64)


@dataclass
class QualityModel:
    """``vectors`` by bucket, and a weight row and bias per class."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: list[str], labels: list[int], seed: int = 11) -> QualityModel:
        """Stochastic gradient descent on the cross entropy, one document per step."""
        random = np.random.default_rng(seed)
        model = cls(random.uniform(-1, 1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32) / DIMENSIONS,
                    np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32))
        known: dict[bytes, np.ndarray] = {}
        bags = []
        for text in texts:
            words = text.encode().split()
            ids = [known[w] if w in known else known.setdefault(w, features(w)) for w in words]
            ids += [np.array([AGAIN])] * sum(a == b for a, b in zip(words, words[1:]))
            found, counts = np.unique(np.concatenate(ids), return_counts=True) if ids else (np.empty(0, int), np.empty(0))
            bags.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
        steps, done = EPOCHS * len(texts), 0
        for _ in range(EPOCHS):
            for i in random.permutation(len(texts)):
                ids, share = bags[i]
                rate = LEARNING_RATE * (1 - done / steps)
                average = share @ model.vectors[ids]
                logits = model.weights @ average + model.bias
                wrong = np.exp(logits - logits.max())
                wrong /= wrong.sum()
                wrong[labels[i]] -= 1
                back = wrong @ model.weights
                model.weights -= rate * np.outer(wrong, average)
                model.bias -= rate * wrong
                # Each vector moves by its share of the average, scaled to the largest share.
                model.vectors[ids] -= rate * np.outer(share / share.max(initial=1e-9), back)
                done += 1
        return model

    def scorer(self):
        """A function from a text to the probability of class 1.

        The score is linear in the vectors, so each word's part of it is worked out once.
        """
        direction = self.weights[1] - self.weights[0]
        per_bucket, bias = (self.vectors @ direction).astype(np.float64), float(self.bias[1] - self.bias[0])
        parts, index = np.zeros((WORDS_REMEMBERED, 2)), {}

        def add(word):
            ids = features(word)
            parts[len(index)] = per_bucket[ids].sum(), len(ids)
            index[word] = len(index)
            return len(index) - 1

        def score(text: str | None) -> float:
            words, total, count = (text or "").encode().split(), 0.0, 0.0
            for at in range(0, len(words), WORDS_REMEMBERED // 2):
                part = words[at:at + WORDS_REMEMBERED // 2]
                if len(index) + len(part) > WORDS_REMEMBERED:
                    index.clear()
                rows = np.array([index[w] if w in index else add(w) for w in part])
                again = np.count_nonzero(rows[1:] == rows[:-1])
                t, c = parts[rows].sum(axis=0)
                total, count = total + t + again * per_bucket[AGAIN], count + c + again
            return float(1 / (1 + np.exp(-np.clip(bias + (total / count if count else 0), -500, 500))))

        return score


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on a bounded sample of ``labels(doc_id, quality)`` and the texts of ``docs``.

    Labels are chosen by a hash of their id: at most ``SAMPLE_DOCS`` ids, so the list of
    them is small enough to broadcast. Null texts and labels are left out.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    return QualityModel.train(rows["text"].tolist(), rows["quality"].tolist())


def add_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``score`` from 0 to 1 and ``predicted`` (1 from ``THRESHOLD`` on).

    The whole text counts. Null and empty texts get the score of no evidence. Input
    columns with the names of new columns are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        score = shared.value.scorer()

        def compute(texts):
            scores = [score(t) for t in texts.to_pylist()]
            return [pa.array(scores, pa.float64()), pa.array([int(s >= THRESHOLD) for s in scores], pa.int32())]
        return compute

    return add_text_columns(docs, text, [T.StructField("score", T.DoubleType()),
                                         T.StructField("predicted", T.IntegerType())], build)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels that are not held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality").where(~held_out())
    docs = documents(spark, tables_dir, "doc_id", "text")
    return (add_quality(docs, learn_quality(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))
