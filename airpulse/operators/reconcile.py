"""Comparing two versions of a large table, of which most parts are equal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_checksums(df: DataFrame, part: str) -> DataFrame:
    """Per value of the column ``part``: how many rows it has, and two sums over their hashes.

    The order of rows does not matter. Spark's hash skips nulls, so which columns are null
    is hashed as well.
    """
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "0").otherwise("1") for c in df.columns])
    row = F.xxhash64(nulls, *[F.col(f"`{c}`") for c in df.columns])
    return (df.select(F.col(part).alias("part"), row.alias("row")).groupBy("part")
            .agg(F.count("*").alias("n"), F.bit_xor("row").alias("either"), F.sum(F.col("row").cast("decimal(20,0)")).alias("total")))


def reconcile_tables(before: DataFrame, after: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """One row per key that differs: the ``keys``, ``change`` and ``changed_columns``.

    ``change`` is added, removed or changed; ``changed_columns`` names the other columns that
    differ, sorted, and is empty for added and removed rows. Values are compared exactly; null
    equals null and NaN equals NaN. ``part`` names a column with few values that a key
    determines, such as its day. The call itself looks up the parts whose checksums differ.
    Only their rows are joined; if the tables are partitioned by it, only those parts are
    read again. Tables whose columns differ in name, order or type are reported as an error.
    """
    if before.dtypes != after.dtypes:
        raise ValueError(f"the tables have different columns: {before.dtypes} and {after.dtypes}")
    sums = part_checksums(before, part).unionAll(part_checksums(after, part))
    differing = sums.groupBy(sums.columns).count().where("count = 1").select(F.xxhash64("part")).distinct().collect()
    # As a list, they keep the other parts' folders from being read. Equal hashes only add parts to compare.
    compared = F.xxhash64(F.col(part)).isin([h for h, in differing])

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.where(compared).select(*[F.col(f"`{k}`").alias(f"{name}_{i}") for i, k in enumerate(keys)], F.struct("*").alias(name))

    key = reduce(Column.__and__, [F.col(f"old_{i}").eqNullSafe(F.col(f"new_{i}")) for i in range(len(keys))])
    others = sorted(c for c in before.columns if c not in keys)
    old, new = F.col("old"), F.col("new")
    changed = F.filter(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in others]), lambda c: c.isNotNull())
    both = old.isNotNull() & new.isNotNull()
    return (rows(before, "old").join(rows(after, "new"), key, "full_outer")
            .select(*[F.when(old.isNull(), new[k]).otherwise(old[k]).alias(k) for k in keys],
                    F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed").alias("change"),
                    F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where("change <> 'changed' or size(changed_columns) > 0"))
