"""Rule-based sentiment by the rules of NLTK's VADER scorer (Hutto and Gilbert, 2014).

Text is split on white space, words of one character are dropped, and a run of
sentence marks is stripped from one end of a word. Every word is scored against
the lexicon with these rules:

- a word in capitals while other words are not gains emphasis (C_INCR);
- boosters and dampeners among the three preceding words add or remove
  B_INCR, less with distance (x0.95 two words back, x0.9 three back), more
  when written in capitals;
- a negation (a listed word, or any word containing "n't") among the three
  preceding words multiplies by N_SCALAR; "never so" and "never this" amplify;
- "least" negates unless after "at" or "very"; "kind of" and booster words
  score nothing themselves;
- listed idioms replace the value; booster phrases nearby lower it;
- words before the first "but" count half, words after it one and a half;
- "!" (up to four) and repeated "?" add emphasis in the direction of the sum.

The compound score is s / sqrt(s^2 + 15), rounded to four decimals.

The words of each text meet the lexicon in a join, so the lexicon may have any
size; the rules then run on the text's own few lexicon words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

B_INCR = 0.293
B_DECR = -0.293
C_INCR = 0.733
N_SCALAR = -0.74
ALPHA = 15.0

# Negation words of the scorer.
NEGATE = (
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
)

# Booster (increment) and dampener (decrement) words and phrases of the scorer.
BOOSTER_INCR = (
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly", "deeply",
    "effing", "enormously", "entirely", "especially", "exceptionally", "extremely", "fabulously",
    "flipping", "flippin", "fricking", "frickin", "frigging", "friggin", "fully", "fucking",
    "greatly", "hella", "highly", "hugely", "incredibly", "intensely", "majorly", "more", "most",
    "particularly", "purely", "quite", "really", "remarkably", "so", "substantially",
    "thoroughly", "totally", "tremendously", "uber", "unbelievably", "unusually", "utterly", "very",
)
BOOSTER_DECR = (
    "almost", "barely", "hardly", "just enough", "kind of", "kinda", "kindof", "kind-of",
    "less", "little", "marginally", "occasionally", "partly", "scarcely", "slightly",
    "somewhat", "sort of", "sorta", "sortof", "sort-of",
)

# Idioms whose valence replaces the word's own.
SPECIAL_CASES = {
    "the shit": 3.0, "the bomb": 3.0, "bad ass": 1.5, "yeah right": -2.0,
    "cut the mustard": 2.0, "kiss of death": -1.5, "hand to mouth": -2.0,
}

# Marks that are stripped from one end of a word.
END_MARKS = (".", "!", "?", ",", ";", ":", "-", "'", '"', "!!", "!!!", "??", "???", "?!?", "!?!", "?!?!", "!?!?")
PUNCTUATION = r"""!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~"""


def _words(text: Column) -> Column:
    """White-space split without words of one character; END_MARKS stripped from one end of plain words."""
    raw = F.filter(F.split(F.regexp_replace(text, r"(?U)\s+", " "), " "), lambda w: F.length(w) > 1)
    marks, plain = "|".join(re.escape(m) for m in END_MARKS), f"([^{PUNCTUATION}]{{2,}})"
    return F.transform(raw, lambda w: F.regexp_replace(w, f"^(?:{marks}){plain}$|^{plain}(?:{marks})$", "$1$2"))


def _is_upper(w: Column) -> Column:
    return (w == F.upper(w)) & (w != F.lower(w))


def _lit_map(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(float(v)))])


def _booster_map() -> Column:
    return _lit_map({**{w: B_INCR for w in BOOSTER_INCR}, **{w: B_DECR for w in BOOSTER_DECR}})


def _negated(w: Column) -> Column:
    return F.coalesce(w.isin(list(NEGATE)) | w.contains("n't"), F.lit(False))


def _with_valences(words: DataFrame, lexicon: DataFrame, key: str) -> DataFrame:
    """Add ``lex``, a map of the lexicon words in each text to their valences (null without any)."""
    valences = lexicon.where("word is not null and valence is not null").groupBy(F.lower("word").alias("word")).agg(
        F.max(F.col("valence").cast("double")).alias("valence")
    )
    used = words.select(F.col(key).alias("_key"), F.explode(F.array_distinct("lw")).alias("word"))
    pairs = F.collect_set(F.struct("word", "valence"))
    found = used.join(valences, "word").groupBy("_key").agg(F.map_from_entries(pairs).alias("lex"))
    return words.join(found, words[key].eqNullSafe(found["_key"]), "left").drop("_key")


def _shift(arr: str, by: int) -> Column:
    """``arr`` moved ``by`` places (right when positive), padded with nulls."""
    n = F.size(arr)
    pad = F.array_repeat(F.lit(None).cast("string"), abs(by))
    if by > 0:
        return F.slice(F.concat(pad, F.col(arr)), 1, n)
    return F.slice(F.concat(F.col(arr), pad), 1 - by, n)


def rule_sentiment(feedback: DataFrame, lexicon: DataFrame, key: str = "id", keep: tuple[str, ...] = ("volunteer_id",)) -> DataFrame:
    """Compound score in [-1, 1] per row (null for null text, 0 without words).

    Each word is zipped with its context (the three words before it, the two
    after it, the text's capitals flag and "but" position) before any rule
    runs, so every rule is a function of one array element and its cost is
    linear in the number of words.
    """
    lex = F.col("lex")
    boost = _booster_map()
    special = _lit_map(SPECIAL_CASES)

    words = feedback.select(key, *keep, "text", _words(F.col("text")).alias("w"))
    words = _with_valences(words.withColumn("lw", F.transform("w", F.lower)), lexicon, key)
    n_caps = F.size(F.filter("w", _is_upper))
    n = F.size("w")
    ctx = words.select(
        key, *keep, "text", "lex", "w", "lw",
        n.alias("n"),
        _shift("lw", 1).alias("l1"), _shift("lw", 2).alias("l2"), _shift("lw", 3).alias("l3"),
        _shift("w", 1).alias("w1"), _shift("w", 2).alias("w2"), _shift("w", 3).alias("w3"),
        _shift("w", -1).alias("n1"), _shift("w", -2).alias("n2"),
        F.array_repeat((n_caps > 0) & (n_caps < n), n).alias("cap"),
        F.array_repeat(F.array_position("lw", "but") - 1, n).alias("but"),
        F.array_repeat(n, n).alias("len"),
        F.transform("w", lambda x, i: i).alias("i"),
    )
    zipped = ctx.select(
        key, *keep, "text", "lex", "n",
        F.arrays_zip("i", "w", "lw", "l1", "l2", "l3", "w1", "w2", "w3", "n1", "n2", "cap", "but", "len").alias("e"),
    )

    def in_lex(word: Column) -> Column:
        return F.coalesce(lex[word].isNotNull(), F.lit(False))

    def first(e: Column) -> Column:
        """The word's own valence with the capitals rule (null: not scored)."""
        low, v = e["lw"], lex[e["lw"]]
        kind_of = F.coalesce((low == "kind") & (F.lower(e["n1"]) == "of"), F.lit(False))
        skip = boost[low].isNotNull() | kind_of
        v = F.when(_is_upper(e["w"]) & e["cap"], F.when(v > 0, v + C_INCR).otherwise(v - C_INCR)).otherwise(v)
        return e.withField("v", F.when(~skip, v))

    def scalar(word: Column, v: Column, cap: Column) -> Column:
        s = F.coalesce(boost[F.lower(word)], F.lit(0.0))
        s = F.when(v < 0, -s).otherwise(s)
        caps = F.coalesce(_is_upper(word), F.lit(False)) & cap & (s != 0)
        return F.when(caps, F.when(v > 0, s + C_INCR).otherwise(s - C_INCR)).otherwise(s)

    def negation(v: Column, e: Column, start: int) -> Column:
        w1, w2, w3 = e["w1"], e["w2"], e["w3"]
        if start == 0:
            return F.when(_negated(e["l1"]), v * N_SCALAR).otherwise(v)
        if start == 1:
            never, factor, negated = (w2 == "never") & w1.isin("so", "this"), 1.5, _negated(e["l2"])
        else:
            never, factor, negated = ((w3 == "never") & w2.isin("so", "this")) | w1.isin("so", "this"), 1.25, _negated(e["l3"])
        return F.when(F.coalesce(never, F.lit(False)), v * factor).when(negated, v * N_SCALAR).otherwise(v)

    def idioms(v: Column, e: Column) -> Column:
        near = {-3: e["w3"], -2: e["w2"], -1: e["w1"], 0: e["w"], 1: e["n1"], 2: e["n2"]}

        def seq(*idx: int) -> Column:
            return F.concat_ws(" ", *[near[d] for d in idx])

        out = v
        # among the backward sequences the first listed match wins
        for parts in reversed([(-1, 0), (-2, -1, 0), (-2, -1), (-3, -2, -1), (-3, -2)]):
            out = F.coalesce(special[seq(*parts)], out)
        out = F.coalesce(F.when(e["len"] - 1 > e["i"], special[seq(0, 1)]), out)
        out = F.coalesce(F.when(e["len"] - 1 > e["i"] + 1, special[seq(0, 1, 2)]), out)
        phrase = boost[seq(-3, -2)].isNotNull() | boost[seq(-2, -1)].isNotNull()
        out = F.when(phrase, out + B_DECR).otherwise(out)
        return out

    def window_step(start: int):
        """Rules for the word ``start + 1`` places before each scored word."""
        decay = (1.0, 0.95, 0.9)[start]
        before_low = ("l1", "l2", "l3")[start]
        before_word = ("w1", "w2", "w3")[start]

        def step(e: Column) -> Column:
            v = e["v"]
            applies = v.isNotNull() & (e["i"] > start) & ~in_lex(e[before_low])
            nv = negation(v + scalar(e[before_word], v, e["cap"]) * decay, e, start)
            if start == 2:
                nv = idioms(nv, e)
            return e.withField("v", F.when(applies, nv).otherwise(v))

        return step

    def least(e: Column) -> Column:
        i, v, l1, l2 = e["i"], e["v"], e["l1"], e["l2"]
        after_least = ~in_lex(l1) & (l1 == "least")
        case2 = (i > 1) & after_least & (l2 != "at") & (l2 != "very")
        case1 = (i == 1) & after_least
        return e.withField("v", F.when(F.coalesce(case2 | case1, F.lit(False)), v * N_SCALAR).otherwise(v))

    def but_weight(e: Column) -> Column:
        i, v, b = e["i"], e["v"], e["but"]
        return F.when(b < 0, v).when(i < b, v * 0.5).when(i > b, v * 1.5).otherwise(v)

    arr = F.transform("e", first)
    for start in range(3):
        arr = F.transform(arr, window_step(start))
    arr = F.transform(F.transform(arr, least), but_weight)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    bangs = F.least(F.length("text") - F.length(F.regexp_replace("text", "!", "")), F.lit(4)) * 0.292
    qmarks = F.length("text") - F.length(F.regexp_replace("text", r"\?", ""))
    qm = F.when(qmarks > 3, F.lit(0.96)).when(qmarks > 1, qmarks * 0.18).otherwise(F.lit(0.0))
    scored = zipped.select(key, *keep, "text", "n", total.alias("s"), (bangs + qm).alias("amp"))
    s = F.when(F.col("s") > 0, F.col("s") + F.col("amp")).when(F.col("s") < 0, F.col("s") - F.col("amp")).otherwise(F.col("s"))
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + F.lit(ALPHA))))
    compound = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.bround(compound, 4))
    return scored.select(key, *keep, F.when(F.col("text").isNotNull(), compound).alias("score"))
