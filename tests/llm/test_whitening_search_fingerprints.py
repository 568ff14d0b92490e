"""Whitening, lexical search and fingerprint groups against brute force, odd rows included."""

import collections
import math
import random
import re

import numpy as np
import pytest
import xxhash

from donorlens.llm import covering_code, simhash_groups, term_pipeline, whitening

ODD = [None, "", "  \n\t", "a", "a  b\n\nc \n", "it's Ünïcode,don't 12,345.6 ΣΑΣ́ x", "x\x01y \x01 z 😀!"]


def documents(spark, texts):
    """Documents with an extra column that clashes with names the operators use."""
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)


def words(rng, n, size=300):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % size}" for _ in range(n))


def vectors(spark, data):
    return spark.createDataFrame([(k, v, 1) for k, v in enumerate(data)], "vec_id long, embedding array<double>, component int")


def check_whitening(grid, model, components):
    fitted = np.unique(np.array([r.x for r in grid.select("x").collect()]), axis=0)
    assert model.rows == len(fitted) and model.sums.tolist() == fitted.sum(axis=0).tolist()
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:components], rtol=1e-10)
    assert np.isclose(model.total_variance, values.sum()) and model.identity_error < 1e-9
    return fitted, axes[:, ::-1][:, :components]


def test_whitening_matches_an_eigen_decomposition(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 12)) * np.arange(1, 13) / 7).tolist()
    data[50:150] = [data[50]] * 100  # copies count once in the fit
    odd = [None, [], [1.0] * 5, [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11]
    grid = whitening.grid_vectors(vectors(spark, data + odd)).cache()
    model = whitening.fit_whitening(grid, 4)
    fitted, axes = check_whitening(grid, model, 4)
    assert np.allclose(np.abs(axes.T @ model.axes), np.eye(4), atol=1e-10)
    got = whitening.whiten(grid, model).collect()
    assert len(got) == 4 * len(data)
    for r in got:
        x = np.floor(np.array(data[r.vec_id]) * 256).astype(np.int64)
        assert r.deviation == ((x * model.rows - model.sums) ** 2).sum()
        k = r.component - 1
        assert np.isclose(r.whitened, (x - model.sums / model.rows) @ model.axes[:, k] / np.sqrt(model.variances[k]))


def test_whitening_finds_all_components_of_equal_variance(spark):
    corners = [[s * 3.0 * (i == k) for i in range(6)] for k in range(6) for s in (-1, 1)]
    grid = whitening.grid_vectors(vectors(spark, corners)).cache()
    model = whitening.fit_whitening(grid, 4)
    check_whitening(grid, model, 4)
    assert np.allclose(model.axes.T @ model.axes, np.eye(4))


def test_whitening_of_few_vectors(spark):
    line = whitening.grid_vectors(vectors(spark, [[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]]))
    assert len(whitening.fit_whitening(line, 4).variances) == 1
    same = whitening.grid_vectors(vectors(spark, [[1.0, 2.0]] * 3))
    assert whitening.whiten(same, whitening.fit_whitening(same, 4)).count() == 0
    none = whitening.grid_vectors(vectors(spark, [[1.0]]).limit(0))
    assert whitening.whiten(none, whitening.fit_whitening(none, 4)).count() == 0


def test_large_deviations_are_exact_or_null():
    model = whitening.Whitening(10**6, np.array([7, -5]), np.eye(2), np.ones(2), 2.0, 0.0)
    got = whitening._deviation(np.array([[2000, 1500], [3, 4], [9000, 0]]), model).to_pylist()
    assert got == [(2 * 10**9 - 7) ** 2 + (15 * 10**8 + 5) ** 2, (3 * 10**6 - 7) ** 2 + (4 * 10**6 + 5) ** 2, None]


def ranked(texts, items, k):
    """item_id, rank, doc_id, score by the plain formula."""
    found = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [collections.Counter(found(t)) for t in texts]
    terms, number = sum(sum(d.values()) for d in docs), sum(map(bool, docs))
    frequency = collections.Counter(t for d in docs for t in d)
    out = []
    for item, text in enumerate(items):
        scores = []
        for doc, d in enumerate(docs):
            m = 100 - 50 + 50 * sum(d.values()) * number // terms
            weight = lambda t: math.floor(1000 * math.log((2 * number + 2) / (2 * frequency[t] + 1)))
            score = sum(weight(t) * (10**9 * d[t] // (1000 * d[t] + 20 * m)) for t in set(found(text)) & set(d))
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("shard,bundle", [(1 << 14, 256), (40, 3)])
def test_ranked_documents_match_the_plain_formula(spark, monkeypatch, shard, bundle):
    monkeypatch.setattr(term_pipeline, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(term_pipeline, "BUNDLE_ITEMS", bundle)
    rng = random.Random(shard)
    texts = [*ODD, *(words(rng, rng.randint(1, 60)) for _ in range(300)), words(rng, 30_000), *["w1 w2 same"] * 20]
    items = [*ODD, "w1 w2 w3", "SAME same w250", *(words(rng, 15) for _ in range(8))]
    benchmark = spark.createDataFrame([(k, t, 0) for k, t in enumerate(items)], "item_id long, text string, rank int")
    docs = documents(spark, texts)
    got = sorted(tuple(r) for r in term_pipeline.rank_documents(docs, benchmark, 7).collect())
    assert got == ranked(texts, items, 7)
    if bundle == 3:
        assert term_pipeline.rank_documents(docs.limit(0), benchmark, 7).count() == 0
        assert term_pipeline.rank_documents(docs, benchmark.limit(0), 7).count() == 0


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_plain_rule(monkeypatch):
    monkeypatch.setattr(simhash_groups, "HASHES_AT_ONCE", 50)
    rng = random.Random(8)
    for text in [*ODD, "A b", "a B c", *(words(rng, n) for n in (2, 3, 4, 49, 52, 333))]:
        assert simhash_groups.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [1024, 2])
def test_close_pairs_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash_groups, "CROWDED", crowded)
    rng = random.Random(crowded)
    found = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(12):
            found.add(base)
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    table = np.array(sorted(found), np.uint64)
    near = {tuple(sorted((int(a), int(b)))) for k, a in enumerate(table.view(np.int64)) for b in table.view(np.int64)[:k][np.bitwise_count(table[:k] ^ table[k]) <= 2]}
    rows = spark.createDataFrame([(int(w),) for w in table.view(np.int64)], "word long")
    got = simhash_groups.close_pairs(rows, 2).collect()
    assert {tuple(r) for r in got} == near and len(got) == len(near) > 100


def test_every_word_has_one_home_within_the_radius():
    table = np.random.default_rng(1).integers(0, 1 << 64, 500, dtype=np.uint64)
    for code in (covering_code.SPARSE, covering_code.DENSE):
        for part in code:
            bits = np.uint64(((1 << len(part.checks)) - 1) << part.first)
            assert np.bitwise_count((covering_code.homes(table, code) ^ table) & bits).max() == part.radius


def test_groups_join_documents_with_close_fingerprints(spark):
    rng = random.Random(12)
    texts = list(ODD)
    for n in (40, 400, 400, 900):
        base = words(rng, n).split()
        for k in range(8):
            texts.append(" ".join(base))
            base[rng.randrange(n)] = f"changed{k}"
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 2)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups.fingerprint_groups(docs).collect()}
    assert got == {k: (prints[k], group[k]) for k in range(len(texts))}
    assert len(set(group)) < len(texts) - 10
    assert simhash_groups.fingerprint_groups(docs.limit(0)).count() == 0
    twice = docs.unionAll(docs).unionAll(spark.createDataFrame([(None, "a", "x")], docs.schema))
    assert simhash_groups.fingerprint_groups(twice).count() == 2 * len(texts) + 1
