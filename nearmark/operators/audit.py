"""Validate stored ground truth by recomputing exact nearest neighbors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from nearmark.functions.distances import METRICS
from nearmark.functions.sql import (
    aggregate,
    first_matching_label,
    collect_sorted_list,
    over,
    with_columns,
)
from nearmark.functions.vectors import is_scorable, is_finite
from nearmark.operators.catalog import STATUS_EXPR, build_read_requests
from nearmark.operators.file_holdout import sample_positions
from nearmark.operators.pairs import score_pairs
from nearmark.operators.sampling import DEFAULT_SEED
from nearmark.operators.search import QUERY, nearest_lists
from nearmark.runtime import CheckpointedFrame, pin
from nearmark.sources.slabs import decode
from nearmark.sources.store import FileStore

INFINITY = "double('inf')"


@dataclass(frozen=True)
class Sample:
    """Settings for a sampled audit: queries per dataset, distance metric, random seed and sampling method."""

    size: int = 20
    metric: str = "l2"
    seed: int = DEFAULT_SEED
    sampler: str = "hash"


def _read_stored_neighbors(store: FileStore, datasets: DataFrame) -> DataFrame:
    """Return each query's ``embedding`` and ``stored_ids``, reading the query and ground-truth files in one pass."""
    requests = [
        build_read_requests(datasets, role, f"'{role}' AS role", "n_base")
        for role in ("query", "gt")
    ]
    rows = decode(
        store.read(DataFrame.union(*requests)), ["dataset", "role", "n_base"], "double"
    )
    return aggregate(
        rows.withColumnRenamed("vec_id", "query_id"),
        QUERY,
        n_base="first(n_base)",
        embedding="CAST(any_value(embedding) FILTER (WHERE role = 'query') AS array<float>)",
        stored_ids="CAST(any_value(embedding) FILTER (WHERE role = 'gt') AS array<bigint>)",
    )


def _sample_stored_neighbors(
    store: FileStore, datasets: DataFrame, config: Sample
) -> DataFrame:
    stored_neighbors = pin(_read_stored_neighbors(store, datasets))
    sizes = datasets.selectExpr(
        "dataset", "n_query AS n_rows", f"least({config.size}, n_query) AS n_held"
    )
    sampled_keys = sample_positions(
        sizes, stored_neighbors.rows, config.size, config.seed, config.sampler
    ).toDF(*QUERY)
    return pin(
        stored_neighbors.frame.join(
            stored_neighbors.as_lookup(sampled_keys), list(QUERY), "left_semi"
        )
    ).frame


def _with_true_neighbors(
    stored_neighbors: DataFrame, base: DataFrame, *metrics: str
) -> DataFrame:
    """Return one row per query and ``metric`` with the exact ``neighbor_ids`` and ``dists``, scanning the base once.

    The exact lists contain only finite vectors and use the same k as the stored lists.
    """
    if not set(metrics) <= set(METRICS):
        raise ValueError(f"metric must be one of {METRICS}")
    exploded = with_columns(
        stored_neighbors, metric=f"explode(array({', '.join(map(repr, metrics))}))"
    )
    join_keys = [*QUERY, "metric"]
    queries = with_columns(
        exploded.where(is_scorable("embedding", "metric")), k="size(stored_ids)"
    )
    joined = exploded.drop("embedding").join(
        nearest_lists(base, queries, None, None, by=join_keys).hint("merge"),
        join_keys,
        "left",
    )
    return with_columns(
        joined,
        neighbor_ids="coalesce(neighbor_ids, array())",
        dists="coalesce(dists, array())",
    )


def _set_equals_sql(left: str, right: str) -> str:
    return f"sort_array(array_distinct({left})) = sort_array({right})"


def audit_sample(
    store: FileStore, verified: CheckpointedFrame, config: Sample = Sample()
) -> DataFrame:
    """Audit a sample of queries from each dataset that passed structural validation.

    Adds ``gt_sampled`` and ``gt_passed``, which are null for unaudited datasets. A query passes if its stored
    ids equal its exact nearest neighbors as a set; any failure adds the 'gt_mismatch' error to the dataset.
    """
    datasets = verified.frame.where("status = 'OK'")
    sampled = _sample_stored_neighbors(store, datasets, config)
    counts = aggregate(
        _with_true_neighbors(
            sampled, store.read(build_read_requests(datasets, "base")), config.metric
        ),
        ["dataset"],
        gt_sampled="int(count(*))",
        gt_passed=f"int(count_if({_set_equals_sql('stored_ids', 'neighbor_ids')}))",
    )
    audited = with_columns(
        verified.frame.join(counts.hint("merge"), "dataset", "left"),
        errors="IF(gt_passed < gt_sampled, array_append(errors, 'gt_mismatch'), errors)",
    )
    return with_columns(audited, status=STATUS_EXPR)


def agreement_by_metric(
    store: FileStore, verified: CheckpointedFrame, min_agreement: float
) -> DataFrame:
    """Compute, per valid dataset and metric, the fraction of finite queries' stored ids confirmed by exact search.

    ``is_best`` flags the metrics with the dataset's highest ``agreement``, provided it is at least ``min_agreement``;
    for unit vectors all three metrics tie. The dataset's ``verdict`` is the first flagged metric, or 'none'.
    """
    datasets = verified.frame.where("status = 'OK'")
    dataset_window = over(["dataset"])
    stored_neighbors = pin(
        with_columns(
            _read_stored_neighbors(store, datasets), is_finite=is_finite("embedding")
        )
    ).frame
    n_matched_expr = "sum(size(array_intersect(stored_ids, neighbor_ids)))"
    scores = aggregate(
        _with_true_neighbors(
            stored_neighbors,
            store.read(build_read_requests(datasets, "base")),
            *METRICS,
        ),
        ["dataset", "metric"],
        n_queries="count_if(is_finite)",
        agreement=f"{n_matched_expr} / coalesce(sum(size(stored_ids)) FILTER (WHERE is_finite), 1)",
    )
    flagged = with_columns(
        scores,
        is_best=f"agreement = max(agreement) {dataset_window} AND agreement >= {min_agreement}D",
    )
    verdict_conditions = {
        metric: f"bool_or(is_best AND metric = '{metric}') {dataset_window}"
        for metric in METRICS
    }
    return with_columns(
        flagged, verdict=first_matching_label(verdict_conditions, "'none'")
    )


def audit_all(store: FileStore, verified: CheckpointedFrame) -> DataFrame:
    """Audit every query's stored neighbors, distinguishing wrong ids from different tie-breaking and wrong ordering.

    A pair with a non-finite component has infinite distance, so such rows pad the exact neighbor list in
    order of position.
    """
    datasets = verified.frame.where("status = 'OK'")
    stored_neighbors = pin(_read_stored_neighbors(store, datasets)).frame
    base = store.read(build_read_requests(datasets, "base"))
    pairs = stored_neighbors.selectExpr(
        *QUERY, "posexplode(stored_ids) AS (place, vec_id)"
    )
    stored_dists = collect_sorted_list(f"coalesce(dist, {INFINITY})", "place")
    distances = aggregate(
        score_pairs(pairs, decode(base, ["dataset"]), stored_neighbors),
        QUERY,
        stored_dists=stored_dists,
    )
    joined = _with_true_neighbors(stored_neighbors, base, "l2").join(
        distances.hint("merge"), list(QUERY)
    )
    return joined.selectExpr(
        "*",
        "int(least(size(stored_ids), n_base)) AS depth",
        "slice(array_union(neighbor_ids, sequence(0L, depth - 1)), 1, depth) AS true_ids",
        f"concat(dists, array_repeat({INFINITY}, depth - size(dists))) AS true_dists",
    ).selectExpr(
        *QUERY,
        "size(array_intersect(stored_ids, true_ids)) AS n_common",
        f"{_set_equals_sql('stored_ids', 'true_ids')} AS same_set",
        "array_distinct(stored_ids) = stored_ids AND sort_array(stored_dists) = true_dists AS valid_with_ties",
        "sort_array(stored_dists) = stored_dists AS in_order",
    )
