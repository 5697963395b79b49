"""Mixing sources to target weights by fitting word budgets exactly.

Each source gets a share of all words. Whole repeats of the source fill most of it; the
rest is a subset-sum problem over the source's counts of documents by length, solved by
bounded-knapsack dynamic programming. A seeded order decides which documents of a length
are taken.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.llm.frames import WORD, documents, without
from airpulse.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# The largest budget, in words, that the dynamic programme gets to fill exactly.
EXACT_BUDGET = 20_000


def fit_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their words come close to ``budget``.

    An even share of every length comes first, then the longest that still fit, until
    ``EXACT_BUDGET`` words or fewer are left for the dynamic programme.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    budget = min(budget, total)
    evenly = max(0, budget - EXACT_BUDGET)
    taken = [c * evenly // total if total else 0 for c in counts]
    left = budget - sum(s * t for s, t in zip(sizes, taken))
    order = sorted((i for i, s in enumerate(sizes) if s), key=lambda i: -sizes[i])
    for i in order:
        if left <= EXACT_BUDGET:
            break
        more = min(counts[i] - taken[i], (left - EXACT_BUDGET) // sizes[i] + 1, left // sizes[i])
        taken[i] += more
        left -= more * sizes[i]
    # Bit t of ``reached`` says that t words can be filled; a count is split into powers of two.
    reached, mask, steps = 1, (1 << (left + 1)) - 1, []
    for i in order:
        spare, share = min(counts[i] - taken[i], left // sizes[i]), 1
        while spare and not reached >> left & 1:
            share = min(share, spare)
            steps.append((i, share, reached))
            reached |= reached << (share * sizes[i]) & mask
            spare, share = spare - share, 2 * share
    at = reached.bit_length() - 1
    missing = left - at
    for i, share, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += share
            at -= share * sizes[i]
    # One document more, if that overshoots by less than is missing.
    longer = [i for i in order if taken[i] < counts[i] and missing < sizes[i] < 2 * missing]
    if longer:
        taken[longer[-1]] += 1
    return taken


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` for the words per source in ``sizes(source, size)``.

    Sources in code-point order, null last, take ``weights`` in turn. A target stops at
    ``max_repeats`` times the source's size; the excess goes to the others by weight. The
    table has one row per source, so its windows over all sources stay small.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fuller = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(fuller), F.lit(0))
    # Words per unit of weight at which a source is full; below some level none is.
    level = ((F.sum("source_size").over(everything) - earlier("most"))
             / (F.sum("weight").over(everything) - earlier("weight")))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("most", F.col("source_size") * max_repeats)
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7,
                text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` and ``times``.

    ``size`` counts the words of the whole text (null: 0), ``times`` says how often the
    mix takes the document. Documents of one length are taken in the order of a seeded
    hash of their id, so reruns agree; rows that repeat an id are treated alike. Input
    columns with the names of new columns are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = without(docs, "size", "source_size", "target", "times")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    turn = F.xxhash64(F.lit(seed), doc_id)
    sized = docs.select(F.col(source).alias("source"), size.alias("size"), turn.alias("turn")).checkpoint()

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        whole = int(counts["source_size"].iloc[0])
        repeats = int(counts["target"].iloc[0] // whole) if whole else 0
        rest = round(counts["target"].iloc[0] - repeats * whole)
        take = fit_budget(counts["size"].tolist(), counts["count"].tolist(), rest)
        return counts.assign(repeats=repeats, take=take)

    same = F.col("source").eqNullSafe(F.col("its_source"))
    targets = source_targets(sized, weights, max_repeats).withColumnRenamed("source", "its_source")
    plan = (sized.groupBy("source", "size").count().join(targets, same).drop("its_source")
            .groupBy("source")
            .applyInPandas(fit, "source string, size long, count long, source_size long, target double, "
                                "repeats int, take long").checkpoint())

    # The hash of the last document taken per length. Sections of the hash range keep the
    # documents of a very common length apart; only the section with the cut is ranked.
    section = F.shiftright("turn", 54)
    length = Window.partitionBy("source", "size").orderBy("section")
    pair = lambda a, b: (F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
                         & (F.col(f"{a}.size") == F.col(f"{b}.size")))
    cut_in = (sized.groupBy("source", "size", section.alias("section")).count()
              .withColumn("upto", F.sum("count").over(length)).alias("s")
              .join(plan.where("take > 0").alias("p"), pair("s", "p"))
              .where("take <= upto and take > upto - s.count")
              .select("s.source", "s.size", "section", (F.col("take") - F.col("upto") + F.col("s.count")).alias("nth")))
    ranked = Window.partitionBy("d.source", "d.size", "section").orderBy("turn")
    cuts = (sized.alias("d").join(cut_in.alias("c"), pair("d", "c") & (F.shiftright("d.turn", 54) == F.col("section")))
            .withColumn("place", F.row_number().over(ranked)).where("place = nth")
            .select("d.source", "d.size", F.col("turn").alias("last")))
    rules = (plan.alias("p").join(cuts.alias("k"), pair("p", "k"), "left")
             .select(F.col("p.source").alias("_source"), F.col("p.size").alias("_size"),
                     "source_size", "target", "repeats", "last")
             # Dealt anew, so that adaptive execution may split a very common length below.
             .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    times = F.col("repeats") + F.coalesce((F.col("turn") <= F.col("last")).cast("int"), F.lit(0))
    rows = docs.select(F.struct("*").alias("_row"), size.alias("size"), F.col(source).alias("source"), turn.alias("turn"))
    return (rows.join(rules, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
            .select("_row.*", "size", "source_size", "target", times.alias("times")))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row as often as ``mix_sources`` takes it."""
    often = F.explode(F.sequence(F.lit(1), F.col("times")))
    return (mix_sources(docs, **options).where("times > 0").withColumn("_copy", often).select(*docs.columns))


def words_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    return mix_sources(documents(spark, tables_dir, "doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
