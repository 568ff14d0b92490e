"""Lexicon sentiment of feedback texts with negation and booster rules.

Each text becomes an array of words; every word carries its three predecessors
as context, so the rules are evaluated per row with no window. Words are
matched to the lexicon by a broadcast join (the lexicon is size-checked), and
the per-text sum is combined map-side before one small shuffle on the text id;
the text itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.text import lexicon_tokens

# Words that strengthen the next word's valence.
BOOSTERS = ("very", "really", "extremely", "absolutely", "so", "дуже")
# Words that flip the valence of a lexicon word up to three words later.
NEGATORS = (
    "not", "no", "never", "don't", "doesn't", "didn't", "isn't", "wasn't", "won't", "can't",
    "не", "ні", "ніколи",
)
BOOST = 0.293  # added to a positive valence (subtracted from a negative one)
NEGATION_SCALE = -0.74  # multiplies a negated valence
NORMALISER = 15.0  # score = s / sqrt(s^2 + NORMALISER)


def _in(c, words) -> F.Column:
    return F.coalesce(c.isin(list(words)), F.lit(False))


def _with_context(tokens: str) -> F.Column:
    """Each word with its three predecessors: array<struct<word, p1, p2, p3>>."""
    return F.transform(
        tokens,
        lambda w, i: F.struct(
            w.alias("word"),
            F.get(F.col(tokens), i - 1).alias("p1"),
            F.get(F.col(tokens), i - 2).alias("p2"),
            F.get(F.col(tokens), i - 3).alias("p3"),
        ),
    )


def _adjusted_valence() -> F.Column:
    v = F.col("v")
    boost = _in(F.col("p1"), BOOSTERS)
    boosted = F.when(boost & (v > 0), v + F.lit(BOOST)).when(boost & (v < 0), v - F.lit(BOOST)).otherwise(v)
    negated = _in(F.col("p1"), NEGATORS) | _in(F.col("p2"), NEGATORS) | _in(F.col("p3"), NEGATORS)
    return F.when(negated, boosted * F.lit(NEGATION_SCALE)).otherwise(boosted)


def _lexicon(lexicon: DataFrame) -> DataFrame:
    return lexicon.select("word", F.col("valence").cast("double").alias("v"))


def scored_words(feedback: DataFrame, lexicon: DataFrame, key: str = "id") -> DataFrame:
    """Lexicon hits with their rule-adjusted valence: key, pos, word, value."""
    toks = feedback.select(key, lexicon_tokens("text").alias("t"))
    ctx = toks.select(key, F.posexplode(_with_context("t")).alias("pos", "w")).select(key, "pos", "w.*")
    return ctx.join(_lexicon(lexicon), "word").select(key, "pos", "word", _adjusted_valence().alias("value"))


def scored_feedback(feedback: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ("volunteer_id", "reputation_score")) -> DataFrame:
    """Feedback rows (id, the ``keep`` columns) with their sentiment score.

    Every row explodes into its words (at least one row, even without words),
    meets the broadcast lexicon in an outer join, and is summed back per id.
    The per-id sum is combined inside each task, so the only shuffle moves
    one partial row per feedback row; the text itself is never shuffled.
    """
    toks = feedback.select("id", *keep, F.col("text").isNull().alias("_no_text"), lexicon_tokens("text").alias("t"))
    ctx = toks.select("id", *keep, "_no_text", F.posexplode_outer(_with_context("t")).alias("pos", "w")).select(
        "id", *keep, "_no_text", "pos", "w.*"
    )
    # keep lexicon hits and the first row of each text (so every row survives)
    hits = ctx.join(_lexicon(lexicon), "word", "left").where(
        F.col("v").isNotNull() | F.col("pos").isNull() | (F.col("pos") == 0)
    )
    sums = hits.groupBy("id", *keep, "_no_text").agg(F.sum(_adjusted_valence()).alias("s"))
    s = F.coalesce(F.col("s"), F.lit(0.0))
    score = s / F.sqrt(s * s + F.lit(NORMALISER))
    return sums.select("id", *keep, F.when(~F.col("_no_text"), score).alias("score"))


def feedback_sentiment(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score in [-1, 1] per feedback row: id, volunteer_id, score.

    Null text scores null; text without lexicon words (or empty) scores 0.
    """
    return scored_feedback(feedback, lexicon, ("volunteer_id",))
