"""Near-duplicate and whitened embeddings against direct computations on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from icuflow.llm import vector_join
from icuflow.llm.vector_join import similar_vectors
from icuflow.llm.whitening import in_steps, square_sums, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors(seed=1, size=12):
    """Clusters of near copies, equal and scaled copies, unrelated vectors, and odd ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    found = [c + rng.normal(size=size) * spread for c in centres for spread in (0, 0.02, 0.3, 0.45, 0.5)]
    found += [*rng.normal(size=(60, size)), centres[0], centres[0] * 7, -centres[1], np.zeros(size), np.ones(3), np.ones(3), np.ones(1)]
    rows = [v.astype(np.float32).tolist() for v in found]
    bad = [None, [], [1.0, None], [float("nan")] * size, [float("inf"), *[0.0] * (size - 1)]]
    return [both[i] for both in ([*rows, *bad],) for i in rng.permutation(len(both))]


def expected_groups(vectors, threshold):
    def usable(v):
        return bool(v) and None not in v and np.isfinite(v).all() and any(v)

    count, root = [0] * len(vectors), list(range(len(vectors)))
    for i, a in enumerate(vectors):
        for j in range(i):
            b = vectors[j]
            if usable(a) and usable(b) and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                count[i] += 1
                count[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (count[i], root[i]) for i in range(len(vectors))}


@pytest.mark.parametrize("interval, block, threshold", [(8192, 1024, 0.9), (20, 4, 0.9), (20, 4, 0.99)])
def test_similar_vectors_are_connected(spark, monkeypatch, interval, block, threshold):
    monkeypatch.setattr(vector_join, "INTERVAL", interval)
    monkeypatch.setattr(vector_join, "BLOCK", block)
    vectors = made_up_vectors()
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table, threshold).collect()}
    assert found == expected_groups(vectors, threshold)


def test_distant_parts_are_not_compared():
    at = np.zeros((4096, 8))
    at[:, 0] = np.arange(4096) // 1024 * 0.5
    near = list(vector_join.near_blocks(at, slice(0, 4096), slice(0, 4096), 0.4))
    assert near == [(slice(s, s + 1024), slice(s, s + 1024)) for s in range(0, 4096, 1024)]


def test_rows_that_repeat_an_id_link_by_their_own_vector(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 2.0], 0), (None, [1.0, 0.0], 0), (3, [1.0, 0.0], 0)]
    clashing = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("vector", "low", "copies", "links")})
    found = sorted(tuple(r) for r in similar_vectors(clashing).collect())
    assert found == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]
    assert similar_vectors(clashing.limit(0)).count() == 0


# Whitening


def vectors_in_steps(spark, vectors):
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)
    return table.select("vec_id", in_steps("embedding", 64, 1_000_000).alias("x"), F.lit(1).alias("copies"), F.lit(1).alias("weight"))


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_components_are_uncorrelated(spark, count_copies):
    vectors = [v for v in made_up_vectors(3) if v is None or len(v) != 3]
    vectors += [vectors[0] or vectors[1]] * 30
    rows = {i: v for i, v in enumerate(vectors) if v and len(v) == 12 and None not in v and np.isfinite(v).all()}
    x = np.floor(64 * np.array(list(rows.values()), dtype=np.float64)).astype(int) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    found = whiten(vectors_in_steps(spark, vectors), 5, count_copies).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in rows for c in range(1, 6)]

    size, direction = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ direction[:, ::-1][:, :5] / np.sqrt(size[::-1][:5])
    order = {i: place for place, i in enumerate(rows)}
    whitened = np.zeros_like(expected)
    for r in found:
        whitened[order[r.vec_id], r.component - 1] = r.whitened
        deviation = sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[order[r.vec_id]], fit.sum(axis=0)))
        assert (r.n, r.deviation) == (len(fit), deviation)
        assert r.explained == pytest.approx(size[::-1][r.component - 1] / size.sum()) and r.identity_error < 1e-9
    assert np.abs(whitened) == pytest.approx(np.abs(expected), abs=1e-9)


def test_vectors_without_variance_or_room(spark):
    same = whiten(vectors_in_steps(spark, [[1.0, 2.0]] * 3)).collect()
    assert {(r.component, r.whitened, r.explained, r.deviation) for r in same} == {(1, None, 0.0, 0), (2, None, 0.0, 0)}
    one_way = whiten(vectors_in_steps(spark, [[1.0, 2.0], [3.0, 2.0], [1e30, 1.0], None])).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component, r.whitened and abs(r.whitened)) for r in one_way] == [(0, 1, 1), (0, 2, None), (1, 1, 1), (1, 2, None)]
    assert whiten(vectors_in_steps(spark, [None, [], [None]])).count() == 0
    assert whiten(vectors_in_steps(spark, [None]).limit(0)).count() == 0


def test_square_sums_beyond_64_bits():
    assert square_sums(np.array([[3, 4], [2**31, 2**31]])) == [25, None]
    assert square_sums(np.array([[3, 2**31], [1, 1]])) == [9 + 2**62, 2]
