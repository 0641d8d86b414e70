"""Grouping and joining: sums per key, co-grouping, NULL-safe joins, lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the map that mark_possible spreads hashes over: 8 MB, whatever the size of the data.
MAP_BITS = 1 << 26


def group_sum(df: DataFrame, keys: Iterable[str | Column], measures: Mapping[str, str | Column]) -> DataFrame:
    """One row per distinct key; ``measures`` maps output name to the column summed.

    Keys are column names or (aliased) expressions.

    NULL is a key value of its own. Spark plans a partial aggregate before the
    shuffle, so a hot key costs one row per task, not one row per input row.
    """
    keys = list(keys)
    aggs = [F.sum(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> Column:
    """AND of ``left[k] <=> right[k]`` over the keys: NULL matches NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Iterable[str],
    how: str = "inner",
    left_prefix: str = "",
    right_prefix: str = "",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on a composite key in which NULL equals NULL.

    Every left row is paired with every right row of its key (many-to-many).
    Non-key columns are prefixed to keep them apart; key columns appear once.
    ``condition`` may add a predicate over the prefixed columns (for example
    ``F.col("a_id") < F.col("b_id")``). Spark still plans this as a hash or
    sort-merge join on the keys.
    """
    keys = list(keys)
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    lt = left.select(*[F.col(k).alias(f"__l_{k}") for k in keys], *[F.col(c).alias(left_prefix + c) for c in lcols])
    rt = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[F.col(c).alias(right_prefix + c) for c in rcols])
    cond = reduce(lambda a, b: a & b, [lt[f"__l_{k}"].eqNullSafe(rt[f"__r_{k}"]) for k in keys])
    if condition is not None:
        cond = cond & condition
    joined = lt.join(rt, cond, how)
    key_cols = [F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys]
    return joined.select(
        *key_cols, *[left_prefix + c for c in lcols], *[right_prefix + c for c in rcols]
    )


def cogroup(tagged: Mapping[str, DataFrame], keys: Iterable[str]) -> DataFrame:
    """One row per key found in any input, with one array of that input's rows per tag.

    Each input's non-key columns are packed into a struct; an input with no rows for
    a key gives an empty array. Arrays hold every row of a key, so use this on inputs
    already reduced to few rows per key (for example monthly totals).
    """
    keys = list(keys)
    parts = []
    for tag, df in tagged.items():
        parts.append(df.select(*keys, F.lit(tag).alias("__tag"), F.struct(*df.columns).alias("__row")))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    aggs = [
        F.collect_list(F.when(F.col("__tag") == F.lit(tag), F.col("__row"))).alias(tag)
        for tag in tagged
    ]
    return union.groupBy(*keys).agg(*aggs)


def cogroup_tagged(df: DataFrame, keys: Iterable[str], tag_col: str, tags: Iterable[str]) -> DataFrame:
    """Like :func:`cogroup`, for inputs already in one table and told apart by ``tag_col``.

    One row per key, one array per tag of the rows (as structs of the non-key,
    non-tag columns) carrying that tag; empty when none does. One pass, one shuffle.
    """
    keys = list(keys)
    row = F.struct(*[c for c in df.columns if c != tag_col])
    aggs = [F.collect_list(F.when(F.col(tag_col) == F.lit(t), row)).alias(t) for t in tags]
    return df.groupBy(*keys).agg(*aggs)


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left") -> DataFrame:
    """Join a large table to a lookup table.

    Spark sends the lookup to every task if its size in bytes is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides otherwise.
    """
    return df.join(lookup, on, how)


def content_hash(columns: Sequence[str]):
    """A 64-bit hash of the named columns; equal rows have equal hashes, NULL differing from 0 and ''."""
    # A hash passes over NULLs, so which values are NULL is hashed, too.
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def mark_possible(rows: DataFrame, value, hashes: DataFrame, name: str) -> DataFrame:
    """``rows`` with a flag ``name`` that is true wherever ``value`` is among ``hashes``.

    It is true for a few other rows, too, so it narrows down what a join or an aggregation
    has to look at. ``hashes`` has one column of 64-bit hashes. They become a map of bits,
    which is broadcast, so that no row of ``rows`` is shuffled.
    """
    slot = lambda h: F.pmod(h, F.lit(MAP_BITS))
    marks = hashes.select(slot(F.col(hashes.columns[0])).alias("__slot"))
    bit = F.expr("shiftleft(1L, cast(__slot % 64 AS int))")
    words = marks.groupBy(F.expr("__slot div 64").alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    placed = rows.withColumn("__slot", slot(value)).withColumn("__word", F.expr("__slot div 64"))
    found = placed.join(F.broadcast(words), "__word", "left")
    flag = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return found.select(*rows.columns, flag.alias(name))
