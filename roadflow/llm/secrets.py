"""Finds secrets in texts with a trigram index over the terms that the rules need.

Every rule is a regular expression.  From it follows a Boolean query: sets of
trigrams of which one must be complete for the rule to match at all.  The
index lists the documents that hold each such trigram, the lists are
intersected, and only the remaining documents meet the expression.  A rule
without any certain trigram is tried on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Query = frozenset[frozenset[str]]


@dataclass(frozen=True)
class SecretRule:
    """A match counts if its ``group`` has ``min_chars`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
RULES = BASE_RULES + (
    SecretRule("github", "gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                              r"(?:[A-Za-z0-9+/=:,.\s-]*?-----END [A-Z ]*PRIVATE KEY-----)?"),
)


def trigram_query(pattern: str) -> Query:
    """Sets of lower-case trigrams; a text that matches holds all of at least one set."""
    def of(items) -> Query:
        found, run = [frozenset([frozenset()])], ""
        for op, value in [*items, (None, None)]:
            if str(op) == "LITERAL":
                run += chr(value).lower()
                continue
            found.append(frozenset([frozenset(run[i:i + 3] for i in range(len(run) - 2))]))
            run = ""
            if str(op) == "SUBPATTERN":
                found.append(of(value[-1]))
            elif str(op) == "BRANCH":
                found.append(frozenset().union(*map(of, value[1])))
            elif str(op) in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0] > 0:
                found.append(of(value[2]))
        return frozenset(frozenset().union(*sets) for sets in product(*found))

    sets = of(re._parser.parse(pattern))
    return frozenset() if frozenset() in sets else sets


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each document that holds the trigram."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.select("doc_id", F.explode(held).alias("trigram")).select("trigram", "doc_id")


def candidates(documents: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``doc_id`` and ``kinds``, the rules whose trigrams the document holds."""
    terms = [(r.kind, i, t, len(needed)) for r in rules
             for i, needed in enumerate(sorted(map(sorted, trigram_query(r.pattern)))) for t in needed]
    wanted = documents.sparkSession.createDataFrame(
        terms, "kind string, choice int, trigram string, needed int")
    return (trigram_postings(documents, sorted({t for _, _, t, _ in terms}))
            .join(F.broadcast(wanted), "trigram")
            .groupBy("doc_id", "kind", "choice", "needed")
            .agg(F.count_distinct("trigram").alias("held")).where("held = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Start, rank of the rule, end and kind of every match, in code points.

    The text between matches and the matches themselves take turns, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    turns = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))
    spans = "array<struct<start:int,rank:int,end:int,kind:string>>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("found"))

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + turn["gap"]
        end = start + F.coalesce(turn["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
                                F.lit(rule.kind).alias("kind"))).cast(spans)
        return F.struct(end.alias("at"), F.when(turn["value"] >= rule.min_chars,
                                                F.concat(done["found"], span))
                        .otherwise(done["found"]).alias("found"))

    none = F.array().cast(spans)
    found = F.aggregate(turns, state.cast(f"struct<at:int,found:{spans}>"),
                        lambda a, t: step(a, t).cast(f"struct<at:int,found:{spans}>"),
                        lambda a: a["found"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The documents with ``secrets``: start, rank, end and kind of each match, in order.

    Matches of one rule don't overlap, those of different rules may.  Null and
    empty texts have none.  An own column ``secrets`` is replaced, and repeated
    rows each get their result.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    found = candidates(documents, indexed).select(F.col("doc_id").alias("_id"), "kinds")
    joined = documents.drop("secrets").join(found, documents["doc_id"].eqNullSafe(found["_id"]), "left")
    text = F.coalesce("text", F.lit(""))
    spans = []
    for order, rule in enumerate(rules):
        matches = _matches(text, rule, order)
        if rule in indexed:
            matches = F.when(F.array_contains(found["kinds"], rule.kind), matches).otherwise(
                F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
        spans.append(matches)
    kept = [documents[c] for c in documents.columns if c != "secrets"]
    return joined.select(*kept, F.array_sort(F.concat(*spans)).alias("secrets"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The result of ``find_secrets`` with each secret replaced, without its ``secrets`` column.

    Overlapping matches become one mask.
    """
    kind = "struct<at:int,out:string>"

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        apart = (span["start"] > done["at"]) | (done["at"] == 0)
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["out"], gap, F.lit(mask)))
                        .otherwise(done["out"]).alias("out")).cast(kind)

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast(kind), step,
                        lambda a: F.concat(a["out"], F.substring(
                            F.col("text"), a["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(
        F.col("text"))).drop("secrets")
