"""Property checks for jobs whose results are specified only by an error bound or invariant.

Each check is named after its job and takes a :class:`tests.brute_force.Tables` and the job's output rows.
"""

import math
from collections import defaultdict
from itertools import product

import numpy as np
from pytest import approx

from tests.brute_force import squared_distances


def _group_by_key(rows, key_length=1):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[: key_length + 1]):
        groups[row[0] if key_length == 1 else row[:key_length]].append(row[key_length:])
    return groups


def _check_and_count_hits(ids, vectors, query, listed, dists, k):
    """Check a neighbour list's length, distances and order; return (hits in the true top ``k``, expected length)."""
    true_dists = squared_distances(vectors, query)
    n_expected = min(k, len(ids))
    assert len(listed) == len(set(listed)) == n_expected and set(listed) <= set(
        ids.tolist()
    )
    assert list(dists) == true_dists[np.searchsorted(ids, listed)].tolist()
    assert list(zip(dists, listed)) == sorted(zip(dists, listed))
    return (
        int((np.array(dists) <= np.sort(true_dists)[n_expected - 1]).sum())
        if n_expected
        else 0
    ), n_expected


def knn_approximate(tables, rows):
    neighbour_lists = _group_by_key(rows, 2)
    bases = tables.usable("base")
    expected_keys = set()
    for name, queries in tables.usable("query").items():
        counts = []
        for query_id, query in zip(*queries) if name in bases else ():
            ranks, neighbour_ids, dists = zip(*neighbour_lists[name, query_id])
            assert list(ranks) == list(range(1, len(ranks) + 1))
            counts.append(
                _check_and_count_hits(*bases[name], query, neighbour_ids, dists, 100)
            )
            expected_keys.add((name, query_id))
        assert sum(hits for hits, _ in counts) >= 0.9 * sum(
            n_expected for _, n_expected in counts
        ), name
    assert set(neighbour_lists) == expected_keys


def knn_graph_approximate(tables, rows):
    graphs = _group_by_key(rows)
    bases = tables.usable("base")
    assert set(graphs) == set(bases)
    for name, (ids, vectors) in bases.items():
        assert [row[0] for row in graphs[name]] == ids.tolist()
        counts = [
            _check_and_count_hits(
                np.delete(ids, i),
                np.delete(vectors, i, 0),
                vectors[i],
                neighbour_ids,
                dists,
                10,
            )
            for i, (_, neighbour_ids, dists) in enumerate(graphs[name])
        ]
        assert sum(hits for hits, _ in counts) >= 0.9 * sum(
            n_expected for _, n_expected in counts
        ), name


def distance_quantiles(tables, rows):
    actual = _group_by_key(rows)
    bases = tables.usable("base")
    queries = tables.usable("query")
    assert set(actual) == set(bases) & set(queries)
    for name, quantiles in actual.items():
        all_dists = np.sort(
            np.concatenate(
                [squared_distances(bases[name][1], query) for query in queries[name][1]]
            )
        )
        assert [row[0] for row in quantiles] == [5, 25, 50, 75, 95]
        for percent, n_pairs, dist in quantiles:
            low, high = (
                all_dists[-(-(percent + tolerance) * n_pairs // 100) - 1]
                for tolerance in (-1, 1)
            )
            assert n_pairs == len(all_dists) and low <= dist <= high, (name, percent)


def distinct_vector_estimate(tables, rows):
    bases = tables.usable("base")
    assert {row[0] for row in rows} == set(bases)
    for name, n_vectors, n_distinct in rows:
        true_count = len(np.unique(bases[name][1] + 0, axis=0))
        assert n_vectors == len(bases[name][0]) and 1 <= n_distinct <= n_vectors
        assert abs(n_distinct - true_count) <= max(1, 0.03 * true_count)


def _assign_to_centroids(points, centroids):
    """Return the points assigned to each centroid and each cell's sum of squared distances."""
    if not len(points):
        return [points] * len(centroids), [0.0] * len(centroids)
    dists = np.array([squared_distances(points, centroid) for centroid in centroids])
    masks = [dists.argmin(axis=0) == cell for cell in range(len(centroids))]
    return [points[mask] for mask in masks], [
        dists[cell, mask].sum() for cell, mask in enumerate(masks)
    ]


def kmeans_base_cells(tables, rows):
    actual = _group_by_key(rows)
    bases = tables.usable("base")
    assert set(actual) == set(bases)
    for name, (_, points) in bases.items():
        centroids = points[:16].astype(np.float32)
        for _ in range(10):
            cells, _ = _assign_to_centroids(points, centroids)
            centroids = np.array(
                [
                    cell.mean(axis=0) if len(cell) else previous
                    for cell, previous in zip(cells, centroids)
                ],
                np.float32,
            )
        cells, errors = _assign_to_centroids(points, centroids)
        expected = [
            (i, centroids[i].tolist(), len(cells[i]), approx(errors[i]))
            for i in range(len(centroids))
        ]
        assert actual[name] == expected, name


def _check_codebook(codebook, learn, base):
    codes, centroids, n_learn, learn_errors, n_base, base_errors = zip(*codebook)
    assert list(codes) == list(range(len(codebook))) and min(n_learn) > 0
    for points, counts, errors in (
        (base, n_base, base_errors),
        (learn, n_learn, learn_errors),
    ):
        cells, true_errors = _assign_to_centroids(points, centroids)
        assert list(counts) == [len(cell) for cell in cells] and list(errors) == approx(
            true_errors
        )
    assert sum(cell.var(axis=0).sum() * len(cell) for cell in cells) >= 0.99 * sum(
        learn_errors
    )
    assert sum(learn_errors) <= learn.var(axis=0).sum() * len(learn) * (1 + 1e-12)


def _load_learn_and_base(tables):
    bases = tables.usable("base")
    return [
        (name, learn, bases[name][1] if name in bases else learn[:0])
        for name, (_, learn) in tables.usable("learn").items()
    ]


def train_coarse_quantizer(tables, rows):
    codebooks = _group_by_key(rows)
    for name, learn, base in _load_learn_and_base(tables):
        assert len(codebooks[name]) == math.ceil(
            math.sqrt(len(np.unique(learn + 0, axis=0)))
        )
        _check_codebook(codebooks.pop(name), learn, base)
    assert not codebooks


def train_product_quantizer(tables, rows):
    codebooks = _group_by_key(rows, 2)
    for name, learn, base in _load_learn_and_base(tables):
        for subspace, start in enumerate(range(0, learn.shape[1], 4)):
            subvectors = learn[:, start : start + 4]
            assert len(codebooks[name, subspace]) == min(
                16, len(np.unique(subvectors + 0, axis=0))
            )
            _check_codebook(
                codebooks.pop((name, subspace)), subvectors, base[:, start : start + 4]
            )
    assert not codebooks


def fit_pca(tables, rows):
    actual = _group_by_key(rows)
    for name, learn, base in _load_learn_and_base(tables):
        covariance = np.atleast_2d(np.cov(learn.T, bias=True))
        trace, axes = covariance.trace(), actual.pop(name, [])
        eigenvalues = [
            value
            for value in np.linalg.eigvalsh(covariance)[::-1][:8]
            if value > trace / 1e6
        ]
        assert [row[:3] for row in axes] == [
            (i, approx(value), approx(value / trace))
            for i, value in enumerate(eigenvalues, 1)
        ]
        for index, (_, variance, _, direction, base_variance) in enumerate(axes):
            assert covariance @ direction == approx(
                variance * np.array(direction), abs=1e-9 * trace
            )
            assert [np.dot(direction, other[3]) for other in axes] == approx(
                np.eye(len(axes))[index], abs=1e-9
            )
            assert base_variance == (
                approx(((base - base[0]) @ direction).var()) if len(base) else None
            )
    assert not actual


def index_parameter_sweep(tables, rows):
    bases = tables.usable("base")
    queries = tables.usable("query")
    n_distinct_training = {
        name: len(np.unique(points + 0, axis=0))
        for name, (_, points) in (bases | tables.usable("learn")).items()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        product(set(bases) & set(queries), (1, 4, 16, 64, 256), (1, 2, 4, 8, 16, 32))
    )
    for name, n_cells, n_probes, *metrics, infeasible in rows:
        assert (
            (None in metrics)
            == bool(infeasible)
            == (not n_probes <= n_cells <= n_distinct_training[name])
        )
    for (name, n_cells), results in _group_by_key(
        [row[:-1] for row in rows if not row[-1]], 2
    ).items():
        n_probes, n_queries, recalls, costs, _, _ = zip(*results)
        assert set(n_queries) == {len(queries[name][0])}
        assert (
            list(recalls) == sorted(recalls)
            and list(costs) == sorted(costs)
            and 0 <= recalls[0] <= recalls[-1] <= 1
        )
        if n_probes[-1] == n_cells:
            assert (recalls[-1], costs[-1]) == (1, n_cells + len(bases[name][0]))
