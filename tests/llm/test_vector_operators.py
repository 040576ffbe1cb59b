"""Nearest vectors, whitening and source divergence against plain versions."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from pitwall.llm import divergence, nearest, whitening

EMBEDDING = "vec_id bigint, embedding array<float>, row string, size int, slot int, n long"


@pytest.fixture
def embeddings(spark):
    """Builds embeddings, with columns whose names the operators might use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, v, "x", 1, 2, 3) for i, v in rows], EMBEDDING)

    return make


def drawn(count, size, seed):
    return np.random.default_rng(seed).normal(size=(count, size)).astype(np.float32).tolist()


def odd_vectors():
    """Made-up vectors: many copies, missing ones, odd lengths, missing and repeated ids."""
    vectors = drawn(400, 6, 1)
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[7]) for i in range(60)] + [(5, vectors[7]), (5, vectors[7]), (None, vectors[8])]
    rows += [(2000, None), (2005, [1.0, None]), (2010, [float("nan")] * 6), (2015, [float("inf")] * 6)]
    return rows + [(3000, [1.0, 2.0]), (3001, [0.5, -1.0]), (3005, [9.0]), (3010, []), (3011, [1e30] * 6)]


def test_nearest_vectors_are_those_of_a_full_search(embeddings):
    rows = odd_vectors()
    found = {}
    for r in nearest.nearest_vectors(embeddings(rows), 5, 3).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    fit = [
        (i, [max(-nearest.LIMIT, min(nearest.LIMIT, int(np.floor(256 * x)))) for x in v])
        for i, v in rows
        if v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    want = {}
    for at, (query, vector) in enumerate(fit):
        if query is None or query % 5:
            continue
        scores = [
            (-sum(a * b for a, b in zip(vector, other)), i is None, i or 0)
            for j, (i, other) in enumerate(fit)
            if j != at and len(other) == len(vector)
        ]
        best = [(rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scores)[:3], 1)]
        if best:
            want.setdefault(query, []).extend(best)
    assert {k: sorted(v, key=str) for k, v in found.items()} == {k: sorted(v, key=str) for k, v in want.items()}


def test_exact_vectors_are_read_only_where_cells_leave_doubt():
    vectors = np.floor(256 * np.random.default_rng(2).normal(size=(20_000, 16))).astype(np.int64)
    query, *_ = nearest.ApproximationFile(vectors)._scanned(vectors[:10], 5)
    assert len(query) < 0.02 * 10 * len(vectors)


@pytest.mark.parametrize("shape", ["spread", "equal", "rank two", "indefinite"])
def test_leading_eigenpairs(shape):
    draw = np.random.default_rng(3)
    matrix = draw.normal(size=(30, 30))
    matrix = {
        "spread": matrix @ matrix.T,
        "equal": np.diag([5.0] * 4 + [1.0] * 26),
        "rank two": matrix[:, :2] @ matrix[:, :2].T,
        "indefinite": matrix + matrix.T,
    }[shape]
    want = np.linalg.eigvalsh(matrix)[::-1]
    for shift in 7.1, 0.3, -0.7:
        assert whitening.eigenvalues_above(matrix, shift) == (want > shift).sum()
    values, vectors = whitening.leading_eigenpairs(matrix, 6)
    scale = np.abs(want).max()
    assert np.allclose(values, want[:6], atol=1e-12 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(6), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * scale)


def test_whitened_vectors_match_a_direct_decomposition(embeddings):
    rows = odd_vectors()[:-1]
    good = [(i, v) for i, v in rows if v and len(v) == 6 and np.isfinite(v).all()]
    x = np.floor(1024 * np.array([v for _, v in good], dtype=np.float32).astype(float)).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = np.abs(centred @ axes / np.sqrt(values))[:, ::-1]
    got = whitening.whitened_vectors(embeddings(rows)).collect()
    assert len(got) == 6 * n
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    spread = sorted((i is None, i or 0, d) for (i, _), d in zip(good, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert spread == sorted((r.vec_id is None, r.vec_id or 0, r.deviation) for r in got if r.component == 1)
    for component in range(1, 7):
        part = [r for r in got if r.component == component]
        assert np.allclose(sorted(abs(r.whitened) for r in part), sorted(want[:, component - 1]), atol=1e-9)
        assert part[0].explained == pytest.approx(values[-component] / values.sum())


def test_vectors_without_variance_or_rows(embeddings):
    for rows in [], [(1, None)], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(5)]:
        assert whitening.whitened_vectors(embeddings(rows)).count() == 0
    assert nearest.nearest_vectors(embeddings([]), 5).count() == 0
    assert nearest.nearest_vectors(embeddings([(5, [1.0])]), 5).count() == 0


def test_deviation_beyond_64_bits_is_null():
    x = np.array([[3, -4], [1 << 31, 0]])
    assert whitening._deviations(x, np.array([1, 0], dtype=object), 10).tolist() == [29**2 + 40**2, None]


def test_source_divergence_matches_its_sql(documents, monkeypatch):
    made = np.random.default_rng(4)
    names = ["Word", "other", "ÉTÉ", "日本語", "x1y", "naïve", "end"]
    rows = [
        (i, " ".join(made.choice(names[: 2 + i % 6], 1 + i % 9)) + "\t.", "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None)
        for i in range(400)
    ]
    rows += [(900, None, "en", "quiet"), (901, "", "de", "a"), (902, "rare words", "de", "b"), (903, "…" * 50_000, "de", "b")]
    docs = documents(rows)
    monkeypatch.setattr(divergence, "SLICE_COUNTS", 7)
    got = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert got == sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert {r[2] for r in got} == {"pair", "term"}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_joint_tables_price_every_pair():
    prices = np.random.default_rng(5).integers(1, 9, size=(50, 7))
    one, other = divergence.indicators(prices[:, :4]), divergence.indicators(prices[:, 4:])
    want = np.abs(prices[:, :4, None] - prices[:, None, 4:]).sum(axis=0)
    assert (divergence.priced(one, other) == want).all()
