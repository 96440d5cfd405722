"""Mixes sources to target weights by temperature.

The share of each source is raised to an exponent between 0 (all sources
equal) and 1 (shares as they are).  Bisection finds the flattest mix that
repeats no source more often than allowed, or the one with a wanted entropy.
Each pass over a source visits its blocks in a new random order and stops at
the source's token budget, so a part of a pass is a random part of the source.
All passes over a source together are spread evenly over the whole mix, so every
stretch of it has the target weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.token_counts import token_counter

BLOCKS = 1024
BROADCAST_BLOCKS = 200_000
TEXTS_AT_ONCE = 500


def word_count(text: Column) -> Column:
    """Pieces between spaces, as a cheap stand-in for tokens."""
    given = F.coalesce(text, F.lit(""))
    return (F.octet_length(given) - F.octet_length(F.replace(given, F.lit(" "), F.lit(""))) + 1).cast("long")


def with_token_counts(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """``name``, ``block`` and the real number of ``tokens`` of each row's text, at least one."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_path)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                tokens = counter.count([text or "" for text in batch.column("text").to_pylist()])
                yield batch.select(["name", "block"]).append_column(
                    "tokens", pa.array([max(n, 1) for n in tokens], pa.int64()))

    return rows.mapInArrow(counted, "name string, block int, tokens long")


def tempered(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Weights that sum to 1, in proportion to the shares raised to ``exponent``."""
    total = sum(tokens.values())
    raised = {k: (v / total) ** exponent for k, v in tokens.items()}
    scale = sum(raised.values())
    return {k: v / scale for k, v in raised.items()}


def repetitions(tokens: dict[str, int], weights: dict[str, float]) -> dict[str, float]:
    """Passes over each source when the least repeated one is used exactly once."""
    needed = {k: weights[k] / tokens[k] for k in tokens}
    least = min(needed.values(), default=1.0)
    return {k: v / least for k, v in needed.items()}


def entropy(weights: dict[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def find_exponent(tokens: dict[str, int], max_repetition: float | None = None,
                  target_entropy: float | None = None) -> float:
    """The exponent that meets the limit or the target; both fall steadily with it."""
    low, high = 0.0, 1.0

    def too_flat(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        if target_entropy is not None:
            return entropy(weights) > target_entropy
        return max(repetitions(tokens, weights).values()) > max_repetition

    if not tokens or not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(documents: DataFrame, max_repetition: float = 2.0,
                target_entropy: float | None = None, seed: int = 0, tokenizer_path: str | None = None) -> DataFrame:
    """The rows of the mix, with their ``position`` in it, from 0 to 1.

    ``pass_no`` and ``block_rank`` tell which pass over the source a row belongs to, and where in it.

    The largest source is used once and smaller ones up to ``max_repetition``
    times, so no row is lost; sort by ``position`` to read the mix.
    A null source is a source of its own.  Null and empty texts count as one
    token.  Repeated rows are rows like any other.  The added columns replace
    columns of the same name.  Tokens are those of the file ``tokenizer_path``;
    without one, pieces between spaces stand in for them, which suits only
    sources that write alike.  Only one number per source reaches the driver.
    """
    name = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("null"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    if tokenizer_path is None:
        keyed = documents.select(name.alias("name"), block.alias("block"), word_count(F.col("text")).alias("tokens"))
    else:
        keyed = with_token_counts(documents.select(name.alias("name"), block.alias("block"), "text"), tokenizer_path)
    blocks = keyed.groupBy("name", "block").agg(F.sum("tokens").alias("tokens")).cache()
    try:
        tokens = {r.name: r.tokens for r in
                  blocks.groupBy("name").agg(F.sum("tokens").alias("tokens")).collect()}
        exponent = find_exponent(tokens, max_repetition, target_entropy)
        passes = repetitions(tokens, tempered(tokens, exponent)) if tokens else {}
        spark = documents.sparkSession
        budgets = spark.createDataFrame(
            [(k, i, min(1.0, n - i) * tokens[k]) for k, n in sorted(passes.items())
             for i in range(math.ceil(n - 1e-9))], "name string, pass_no int, budget double")
        order = Window.partitionBy("name", "pass_no").orderBy("shuffled", "block")
        source = Window.partitionBy("name")
        so_far = source.orderBy("pass_no", "block_rank").rowsBetween(Window.unboundedPreceding, 0)
        uses = (blocks.join(F.broadcast(budgets), "name")
                  .withColumn("shuffled", F.xxhash64("block", "pass_no", F.lit(seed)))
                  .withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
                  .withColumn("block_rank", F.row_number().over(order))
                  .where(F.col("before") + F.col("tokens") / 2 <= F.col("budget"))
                  .withColumn("width", F.col("tokens") / F.sum("tokens").over(source))
                  .withColumn("start", (F.sum("tokens").over(so_far) - F.col("tokens")) / F.sum("tokens").over(source))
                  .groupBy("name", "block")
                  .agg(F.sort_array(F.collect_list(F.struct("pass_no", "block_rank", "start", "width"))).alias("uses"))
                  .checkpoint())
    finally:
        blocks.unpersist()
    if uses.count() <= BROADCAST_BLOCKS:
        uses = F.broadcast(uses)
    kept = [c for c in documents.columns if c not in ("pass_no", "block_rank", "position")]
    within = F.pmod(F.xxhash64("row.doc_id", "use.pass_no", F.lit(seed + 1)), F.lit(1 << 30)) / (1 << 30)
    return (documents.select(F.struct(*kept).alias("row"), name.alias("name"), block.alias("block"))
            .join(uses, ["name", "block"])
            .select("row", F.explode("uses").alias("use"))
            .select("row.*", "use.pass_no", "use.block_rank",
                    (F.col("use.start") + F.col("use.width") * within).alias("position")))
