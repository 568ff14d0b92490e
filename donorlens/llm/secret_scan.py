"""Secret scan with a trigram inverted index, in Spark's own functions only.

Every match of a rule with fixed text must contain certain trigrams. They form
a Boolean query, derived from the rule's expression: all trigrams of at least
one of several sets. The index lists, for each trigram that some rule asks for, the documents that
have it. Intersecting these postings gives the few documents where a rule's
expression is run. A rule without fixed text is run on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.trigram_query import trigram_query
from donorlens.session import scratch_path

SPAN = "struct<start:int,rank:int,end:int,kind:string>"

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclass(frozen=True)
class Rule:
    """An expression and the group whose length must reach ``least``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    def query(self) -> list[set[str]]:
        """Trigrams needed: all of at least one of these sets. Empty: scan everything."""
        return trigram_query(self.pattern)


RULES = (
    Rule("assign", ASSIGNED, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}+"),
    # added to the three kinds above: private keys and tokens with a fixed prefix
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigrams(rules: tuple[Rule, ...]) -> list[str]:
    """The trigrams that the rules ask for, in order."""
    return sorted({t for rule in rules for needed in rule.query() for t in needed})


def trigram_postings(texts: DataFrame, wanted: list[str]) -> DataFrame:
    """The index: each wanted trigram with the row_key of every text that has it, in any case."""
    low = texts.select("row_key", F.lower("text").alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), t) for t in wanted]))
    return low.select("row_key", F.explode(present).alias("trigram")).distinct()


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """row_key and, in ``kinds``, the rules whose Boolean query the text's trigrams fulfil."""
    has = postings.groupBy("row_key").agg(F.collect_set("trigram").alias("found"))  # at most all wanted trigrams

    def holds(needed: set[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, sorted(needed))), "found")) == 0

    kinds = [F.when(reduce(Column.__or__, map(holds, rule.query())), rule.kind) for rule in rules if rule.query()]
    return has.select("row_key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(rule: Rule, order: int) -> Column:
    """The rule's leftmost matches in column ``text``, in code points, as an array of ``SPAN``.

    Splitting at the expression gives the text between matches; running sums
    of both lengths give the places.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long_enough = F.coalesce(F.char_length(part["value"]) >= rule.least, F.lit(False))
        spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(parts, begin, step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc (all columns of ``docs`` in one struct) and spans, sorted by start and then rule order.

    A span has start, rank, end and kind; its end is exclusive. One row for
    each row of ``docs``, of which only text is read; a null text is empty.
    Matches of one rule never overlap; those of different rules may.
    """
    spark = docs.sparkSession
    # The index lists rows by a hash of what they hold: copies of a text differ in
    # their ids, so no key has many rows. Spark can't hash maps.
    hashed = [docs[name] for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    texts = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(*hashed).alias("row_key"))
    path = scratch_path(spark, "trigram-index")
    trigram_postings(texts, trigrams(rules)).write.parquet(path)
    found = candidates(spark.read.schema("row_key long, trigram string").parquet(path), rules)
    # equal keys of different rows could only add candidates, which are verified
    checked = texts.select("doc", "row_key").join(found, "row_key", "left").select("doc", "kinds", F.coalesce("doc.text", F.lit("")).alias("text"))
    none = F.array().cast(f"array<{SPAN}>")
    spans = []
    for order, rule in enumerate(rules):
        here = F.col("text").rlike(rule.pattern)
        if rule.query():
            here = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) & here
        spans.append(F.when(here, rule_spans(rule, order)).otherwise(none))
    return checked.select("doc", F.array_sort(F.concat(*spans)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans share one mark."""

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        marked = F.concat(state["text"], between, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], marked).otherwise(state["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, begin, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(whole)


def span_list(spans: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
