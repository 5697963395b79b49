"""Language identification by compression.

Text in a language compresses best against other text in it. Each language has a raw
sample as Zstandard dictionary; the language whose dictionary gives the smallest result
wins, and a narrow margin is a rejection. How narrow is learned from labelled documents
outside the samples. Case is ignored.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpulse.llm.frames import add_text_columns, documents
from airpulse.llm.learning import held_out

# The sample a language is learned from: so many documents, so many characters of each.
SAMPLE_DOCS = 64
SAMPLE_CHARS = 2_000
LEVEL = 6
# Texts are compressed in pieces, so that the dictionary counts in long ones as well.
PIECE_BYTES = 4_096
# Documents per language that show by how much the right one wins, and the share of them
# that may fall below the limit.
MARGIN_DOCS = 256
NARROW_SHARE = 0.01
UNKNOWN = "und"


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                    doc_id: str = "doc_id") -> tuple[dict[str, bytes], float]:
    """A dictionary per language and the least margin, from a bounded sample of labelled documents.

    ``SAMPLE_DOCS`` documents per language, chosen by a hash of their id, give up to
    ``SAMPLE_CHARS`` characters each to its dictionary. Up to ``MARGIN_DOCS`` others give
    the margins. Rows without language or text are left out.
    """
    order = Window.partitionBy("lang").orderBy("turn", "start")
    # Every fifth document serves the margins, so that small tables have some as well.
    for_margin = (F.col("place") % 5 == 0) | (F.col("place") > SAMPLE_DOCS * 5 // 4)
    sample = F.when(~for_margin, F.substring("start", 1, SAMPLE_CHARS))
    rows = (docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
            .select(F.col(lang).alias("lang"), F.xxhash64(doc_id).alias("turn"),
                    F.lower(F.substring(text, 1, PIECE_BYTES)).alias("start"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCS + MARGIN_DOCS)
            .groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list(sample)), "\n").alias("sample"),
                                 F.collect_list(F.when(for_margin, F.col("start"))).alias("others"))
            .orderBy("lang").collect())
    samples = {row["lang"]: row["sample"].encode() for row in rows}
    return samples, least_margin(samples, {row["lang"]: row["others"] for row in rows})


def least_margin(samples: dict[str, bytes], texts: dict[str, list[str]]) -> float:
    """The margin that all but ``NARROW_SHARE`` of the rightly recognised texts reach.

    Ties tell nothing about it. Without such texts, only ties fall below the result.
    """
    model = LanguageModel(samples)
    margins = sorted(margin for lang, own in texts.items() for found, margin in map(model.predict, own)
                     if found == lang and margin > 0)
    return margins[int(NARROW_SHARE * len(margins))] if margins else sys.float_info.min


class LanguageModel:
    def __init__(self, samples: dict[str, bytes]):
        self.compressors = {}
        for lang, sample in samples.items():
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its margin: 0 if the next is as good, 1 at most."""
        if not text or not self.compressors or not any(unicodedata.category(c)[0] == "L" for c in text):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in self.compressors.items())
        best, lang = sizes[0]
        return lang, (1 - best / sizes[1][0] if len(sizes) > 1 else 1.0)


def add_language(docs: DataFrame, samples: dict[str, bytes], min_margin: float,
                 text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (the margin) and ``rejected``.

    ``lang_pred`` is ``und`` for a null text or one without letters. Those are rejected,
    and so is a text whose best language wins by less than ``min_margin``. Input columns
    with the names of new columns are replaced. The samples are bounded per language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def build():
        model = LanguageModel(shared.value)

        def compute(texts):
            langs, margins = zip(*map(model.predict, texts.to_pylist()))
            return [pa.array(langs, pa.string()), pa.array(margins, pa.float64()),
                    pa.array([lang == UNKNOWN or m < min_margin for lang, m in zip(langs, margins)])]
        return compute

    return add_text_columns(docs, text, [T.StructField("lang_pred", T.StringType()),
                                         T.StructField("score", T.DoubleType()),
                                         T.StructField("rejected", T.BooleanType())], build)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    learned = learn_languages(documents(spark, tables_dir, "doc_id", "text", "lang").where(~held_out()))
    return (add_language(documents(spark, tables_dir, "doc_id", "text"), *learned)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"))
