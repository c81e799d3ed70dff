"""Embedding operators against plain versions over whole matrices."""

from fractions import Fraction

import numpy as np
import pytest

from shelfcast.llm import jobs, vector_dedup, whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string, vector string, key string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "x", "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def random_vectors(seed, n, length=6, scale=1.0):
    random = np.random.default_rng(seed)
    mixed = random.normal(0, scale, (n, length)) @ random.normal(0, 1, (length, length)) + random.normal(0, 1, length)
    return mixed.astype(np.float32).tolist()


def usable(vectors, length):
    return {i: v for i, v in enumerate(vectors)
            if v is not None and len(v) == length and all(c is not None and np.isfinite(c) for c in v)}


def check_whitening(found, vectors, length):
    rows = {i: np.floor(256 * np.array(v, np.float32).astype(np.float64)).astype(np.int64) for i, v in usable(vectors, length).items()}
    fit = np.array(sorted({tuple(r) for r in rows.values()}))
    n, sums = len(fit), [sum(map(int, c)) for c in fit.T]
    exact = [[Fraction(sum((n * int(a[i]) - sums[i]) * (n * int(a[j]) - sums[j]) for a in fit), n**3) for j in range(length)] for i in range(length)]
    covariance = np.array(exact, np.float64)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:4], axes[:, ::-1][:, :4]
    got = {(r["vec_id"], r["component"]): r for r in found}
    assert len(got) == len(found) and set(got) == {(i, k) for i in rows for k in range(1, min(4, length) + 1)}
    for k in range(min(4, length)):
        own = np.array([got[i, k + 1]["whitened"] for i in rows])
        want = np.array([(r - np.array(sums) / n) @ axes[:, k] / np.sqrt(variances[k]) for r in rows.values()])
        assert np.allclose(own, want, atol=1e-7) or np.allclose(own, -want, atol=1e-7)
        assert np.isclose(got[next(iter(rows)), k + 1]["explained"], variances[k] / np.trace(covariance), rtol=1e-9)
    for (i, _), r in got.items():
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((n * int(x) - s) ** 2 for x, s in zip(rows[i], sums))


def test_whitened_vectors_with_repeats_and_odd_rows(spark, monkeypatch):
    vectors = random_vectors(1, 300)
    vectors += vectors[:40] * 3 + [None, [], [1.0], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [0.0] * 6, [-0.001] * 6]
    monkeypatch.setattr(jobs, "table", lambda spark, root, name: frame(spark, vectors))
    check_whitening(jobs.whitened_embeddings(spark, "").collect(), vectors, 6)


def test_whitened_vectors_with_fewer_dimensions_and_large_entries(spark, monkeypatch):
    vectors = random_vectors(2, 200, 3, 50.0) + [[3e4, 0.0, 0.0]]
    monkeypatch.setattr(jobs, "table", lambda spark, root, name: frame(spark, vectors))
    check_whitening(jobs.whitened_embeddings(spark, "").collect(), vectors, 3)


def test_products_of_huge_numbers_are_exact(spark):
    rows = np.array([[-(1 << 61), 5], [1 << 62, -7], [12345, 0]], np.int64)
    totals = np.zeros((2 * 62 // whitening.POWERS + 1, 3, 3), np.int64)
    low = -(1 << 61)
    whitening._products(rows, low, 63, totals)
    found = sum(t.astype(object) * 2 ** (whitening.POWERS * g) for g, t in enumerate(totals))
    shifted = [[int(x) - low for x in r] + [1] for r in rows]
    assert found.tolist() == [[sum(r[i] * r[j] for r in shifted) for j in range(3)] for i in range(3)]


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_whitening_without_variance(spark, vectors):
    found = whitening.whiten(frame(spark, vectors)).collect()
    assert len(found) == sum(bool(v) for v in vectors)
    assert all(r["whitened"] == [0.0, 0.0] == r["explained"] and r["deviation"] == 0 for r in found)


def test_whitened_test_table(spark, odd_dir):
    vectors = {r["vec_id"]: r["embedding"] for r in jobs.table(spark, odd_dir, "embeddings").collect()}
    found = jobs.whitened_embeddings(spark, odd_dir).collect()
    assert {r["vec_id"] for r in found} == {i for i, v in vectors.items() if v is not None and None not in v}


def by_all_pairs(vectors):
    """Links, component and partners of every row, from the whole cosine matrix."""
    length = max(map(len, filter(None, vectors)), default=0)
    rows = {i: np.array(v, np.float32).astype(np.float64) for i, v in usable(vectors, length).items() if any(v)}
    ids = list(rows)
    units = np.array([r / np.linalg.norm(r) for r in rows.values()]).reshape(len(rows), length)
    links = units @ units.T >= vector_dedup.COSINE
    partners = {i: {ids[k] for k in np.flatnonzero(row)} - {i} for i, row in zip(ids, links)}
    found = {}
    for i in range(len(vectors)):
        if i not in found:
            reached, edge = {i}, [i]
            while edge:
                new = partners.get(edge.pop(), set()) - reached
                reached |= new
                edge += new
            found |= dict.fromkeys(reached, i)
    return {i: (i, len(partners.get(i, ())), found[i], found[i] == i) for i in range(len(vectors))}


def families(seed, length=24):
    """Vectors alone, chains and groups of near copies, and exact copies, with odd rows between them."""
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(1500, length)).tolist()
    for size in (2, 3, 5, 400):
        centre = random.normal(size=length)
        vectors += (centre + random.normal(0, 0.08, (size, length))).tolist()
    vectors += vectors[:30] * 4 + [(3 * np.array(v)).tolist() for v in vectors[30:40]]
    vectors += [None, [], [0.0] * length, [0.0] * length, [None] * length, [float("nan")] * length, [1.0]]
    return [vectors[i] for i in random.permutation(len(vectors))]


@pytest.mark.parametrize("block", [vector_dedup.BLOCK, 64])
def test_near_copies_of_vectors_as_by_comparing_all_pairs(spark, monkeypatch, block):
    vectors = families(3)
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    monkeypatch.setattr(vector_dedup, "SHARING", 32)
    monkeypatch.setattr(jobs, "table", lambda spark, root, name: frame(spark, vectors))
    found = {r["vec_id"]: tuple(r) for r in jobs.near_duplicate_embeddings(spark, "").collect()}
    want = by_all_pairs(vectors)
    assert set(found) == set(want)
    assert all(found[i][1] <= want[i][1] for i in want)
    assert sum(r[1] for r in found.values()) >= 0.98 * sum(r[1] for r in want.values())
    assert np.mean([found[i][2:] == want[i][2:] for i in want]) > 0.995


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 0.0]], [[1.0, 0.1], [1.0, 0.0], [0.0, 2.0], [1.0, 0.1]]])
def test_near_copies_among_few_vectors(spark, vectors):
    found = vector_dedup.near_duplicate_vectors(frame(spark, vectors)).collect()
    assert {tuple(r) for r in found} == {r[:3] for r in by_all_pairs(vectors).values()}
