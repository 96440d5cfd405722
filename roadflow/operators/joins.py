"""Joins whose strategy depends on a checked size of one side.

A side is broadcast only after its row count has been checked against a
bound.  Beyond the bound the join shuffles, and a hot key on the large side
(one toll-plaza cell can hold a large share of all readings) is spread over
several tasks by salting, so no single task receives all of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task, in rows.
DEFAULT_BROADCAST_ROWS = 200_000
# Number of tasks a single key of the large side is spread over when shuffling.
DEFAULT_SALTS = 32


def join_small_side(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                    small_rows: int | None = None,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    salts: int = DEFAULT_SALTS, extra: Column | None = None) -> DataFrame:
    """Equi-join a large table to a dimension, optionally with an extra condition.

    ``small`` should be a stored table, since its row count is taken here
    unless ``small_rows`` is given.  Supported joins keep every large-side row
    at most once per matching dimension row: inner, left, left_semi, left_anti.
    ``extra`` (for example a time range) may name columns of both sides, which
    apart from the keys must not share names.
    """
    keys = [on] if isinstance(on, str) else list(on)
    n = small.count() if small_rows is None else small_rows
    if extra is not None:
        return _conditional_join(big, small, keys, how, extra, n <= max_broadcast_rows, salts)
    if n <= max_broadcast_rows:
        return big.join(F.broadcast(small), keys, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    big_salted = big.withColumn("_salt", salt)
    small_salted = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    # Spark's size estimate leaves out the copies per salt, so without the hint it may broadcast them all.
    return big_salted.join(small_salted.hint("merge"), keys + ["_salt"], how).drop("_salt")


def _conditional_join(big: DataFrame, small: DataFrame, keys: list[str], how: str, extra: Column,
                      broadcast: bool, salts: int) -> DataFrame:
    right = small.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                         *[c for c in small.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_r_{k}") for k in keys]) & extra
    drop = [f"_r_{k}" for k in keys]
    if broadcast:
        return big.join(F.broadcast(right), cond, how).drop(*drop)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    left = big.withColumn("_salt", salt)
    right = right.withColumn("_r_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (left.join(right.hint("merge"), cond & (F.col("_salt") == F.col("_r_salt")), how)
            .drop(*drop, "_salt", "_r_salt"))


def substring_join(texts: DataFrame, patterns: DataFrame, text_col: str, pattern_col: str,
                   patterns_rows: int | None = None,
                   max_broadcast_rows: int = 10_000, gram: int = 4) -> DataFrame:
    """Pair each text with every pattern that occurs in it as an exact substring.

    Small pattern tables are broadcast into a nested-loop join.  Large ones are
    matched exactly by blocking: a pattern can only occur in a text that holds
    its first ``gram`` characters, so texts are exploded into their distinct
    short substrings, equi-joined on the pattern's prefix, and then verified.
    An empty pattern occurs in every text; a null one in none.
    """
    n = patterns.count() if patterns_rows is None else patterns_rows
    cond = F.col(text_col).contains(F.col(pattern_col))
    if n <= max_broadcast_rows:
        return texts.join(F.broadcast(patterns), cond, "inner")
    grams = F.expr(
        f"explode(array_union(array(''), flatten(transform(sequence(1, greatest(length(`{text_col}`), 1)), "
        f"p -> transform(sequence(1, {gram}), l -> substring(`{text_col}`, p, l))))))")
    blocked_texts = texts.withColumn("_gram", grams)
    keyed_patterns = patterns.withColumn("_gram", F.substring(F.col(pattern_col), 1, gram))
    return (blocked_texts.join(keyed_patterns, "_gram", "inner")
            .where(cond)
            .drop("_gram"))
