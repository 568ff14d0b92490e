"""Trigram queries against Python's own matches, and a scan with rules that the library doesn't have."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from donorlens.llm import secret_scan
from donorlens.llm.trigram_query import trigram_query

# made up for the test, as are the texts below
PATTERNS = [
    r"(?i)(alpha|alpine|beta_?key)['\"]?\s*=\s*(\w+)",
    r"sk-[a-z]{2,}(?:live|test)[0-9]+",
    r"(ab|cd){2,4}x?yz+",
    r"foo.bar|quux[^a]end",
    r"a{3}b{0,2}c",
    r"\bid-[0-9a-f]{8}\b",
    r"[0-9]+",
]


@pytest.mark.parametrize("pattern", PATTERNS)
def test_every_match_fulfils_the_query(pattern):
    @given(st.from_regex(pattern))
    def holds(text):
        low = text.lower()
        query = trigram_query(pattern)
        assert re.search(pattern, text) and (not query or any(all(t in low for t in needed) for needed in query))

    holds()


def test_queries_of_known_expressions():
    assert trigram_query("(?i)pass(word|wd)=") == [{"pas", "ass", "ssw", "swo", "wor", "ord", "rd="}, {"pas", "ass", "ssw", "swd", "wd="}]
    assert trigram_query("[0-9]+") == trigram_query("ab|abcd") == []
    assert trigram_query("abc(def)?") == [{"abc"}]


def test_new_rules_find_what_python_finds(spark):
    rules = tuple(secret_scan.Rule(f"r{k}", p) for k, p in enumerate(PATTERNS[1:]))
    texts = ["sk-abtest12 SK-ABTEST12 sk-ablive", "ababcdyz cdcdxyzz abyz", "foo-bar quuxbend quuxaend", "aaabbc aac aaac", "id-0123abcd id-0123abcde", "", None] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs, rules)
    got = {r.doc_id: r.spans for r in found.select("doc.doc_id", secret_scan.span_list(found.spans).alias("spans")).collect()}
    for k, text in enumerate(texts):
        spans = sorted((m.start(), order, m.end()) for order, rule in enumerate(rules) for m in re.finditer(rule.pattern, text or ""))
        assert got[k] == ",".join(f"r{order}:{a}:{b}" for a, order, b in spans)
