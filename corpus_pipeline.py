"""From raw documents to training tokens, one stage after the other.

``STAGES`` lists each stage's name and its function of (spark, documents, tables folder).
Every stage works on all that the one before it kept. All but the last return documents
with the columns they got; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.byte_bpe import encode_documents
from airpulse.llm.exact_copies import drop_copies
from airpulse.llm.frames import documents
from airpulse.llm.language import add_language, learn_languages
from airpulse.llm.mixing import take_mix
from airpulse.llm.simhash import drop_near_duplicates
from airpulse.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters or a clear language go."""
    return add_language(docs, *learn_languages(docs)).where("not rejected").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts.

    Null and empty texts are equal, so one of them stays; so does one of repeated rows.
    """
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of four-word shingles differ in four bits at most.

    Texts without words form one group. Rows that repeat an id stay or go together; those
    without an id stay.
    """
    return drop_near_duplicates(docs, shingle=4, radius=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources in their target proportions; a document can appear up to three times.

    A missing source counts as one of its own. Texts without words take up no budget.
    Rows that repeat an id are taken equally often.
    """
    return take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each row, ready for training; null and empty texts have none."""
    return encode_documents(docs).select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's result is written to the shared checkpoint folder and read again, so a
    lost executor never sets the run back by more than one stage.
    """
    docs, folder = documents(spark, tables_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
