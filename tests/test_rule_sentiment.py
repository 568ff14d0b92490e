"""Hand-worked scores of the full-rule sentiment scorer, one rule each."""

import math

import pytest

from donorlens.operators.rule_sentiment import rule_sentiment

# invented sentences with the sum that the rules give before it is normalised
GOOD, BAD, NO = 1.9, -2.5, -1.2
CASES = [
    ("good", GOOD),
    ("very good", GOOD + 0.293),
    ("very bad", BAD - 0.293),
    ("VERY good", GOOD + 0.293 + 0.733),
    ("barely good", GOOD - 0.293),
    ("really the good", GOOD + 0.293 * 0.95),
    ("really in the good", GOOD + 0.293 * 0.9),
    ("The food is GOOD", GOOD + 0.733),
    ("GOOD", GOOD),
    ("not good", GOOD * -0.74),
    ("isn't good", GOOD * -0.74),
    ("not very good", (GOOD + 0.293) * -0.74),
    ("without doubt good", GOOD * -0.74),
    ("it was never so good", (GOOD + 0.293) * 1.5 * 1.25),
    ("no good", NO + GOOD),
    ("least good", GOOD * -0.74),
    ("at least good", GOOD),
    ("he said yeah right good", -2.0),
    ("that is sort of good", GOOD - 0.293),
    ("good but bad", GOOD * 0.5 + BAD * 1.5),
    ("good!!!", GOOD + 3 * 0.292),
    ("good !!!!!!", GOOD + 4 * 0.292),
    ("bad??", BAD - 2 * 0.18),
    ("bad ????", BAD - 0.96),
    ("(good)", 0.0),
    ("a \n good", GOOD),
    ("nothing here", 0.0),
    ("", 0.0),
    ("  ", 0.0),
]


def test_each_rule_by_hand(spark):
    rows = [(k, 1, text) for k, (text, _) in enumerate(CASES)]
    feedback = spark.createDataFrame([*rows, rows[0], (-1, 1, None), (None, 1, "good")], "id bigint, volunteer_id bigint, text string")
    known = spark.createDataFrame([("good", GOOD), ("Bad", BAD), ("no", NO), (None, 1.0), ("here", None)], "word string, valence double")
    # far more words than the texts have
    lexicon = known.unionAll(spark.range(200_000).selectExpr("concat('filler', id)", "1.0D"))
    scored = rule_sentiment(feedback, lexicon).collect()
    assert len(scored) == len(CASES) + 3
    got = {r.id: r.score for r in scored}
    assert got.pop(-1) is None and got.pop(None) == got[0]
    for k, (text, total) in enumerate(CASES):
        assert got[k] == pytest.approx(total / math.sqrt(total * total + 15), abs=1e-4), text
