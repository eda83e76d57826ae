"""Tests for every job's result, using generated tables that include edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nearmark.plans import (
    builds,
    conversions,
    conversions_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    ground_truth_sql,
    models,
    models_sql,
    profiles,
    profiles_sql,
    refreshes,
    releases,
    releases_sql,
    scans,
    scans_sql,
    selection,
    selection_sql,
    validation,
    validation_sql,
    vector_store,
)
from nearmark.streaming import downloads, final_state_sql, intake, neighbors
from tests import laws
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

SQL_REFERENCES = {
    selection.first_n: selection_sql.FIRST_TENTH,
    selection.sample_exact: selection_sql.EXACT_SAMPLE,
    selection.gather_rows: selection_sql.REFERENCED_ROWS,
    selection.exclude_rows: selection_sql.UNREFERENCED_ROWS,
    selection.reindex_dense: selection_sql.DENSE_IDS,
    selection.remap_neighbor_ids: selection_sql.REMAPPED_IDS,
    selection.holdout_split: selection_sql.HOLDOUT,
    selection.cast_elements: selection_sql.NARROWED_VECTORS,
    selection.normalize_vectors: selection_sql.UNIT_VECTORS,
    neighbors.stream_ground_truth: ground_truth_sql.EXACT_NEIGHBORS,
    exports.export_benchmark: exports_sql.POSITIONAL_NEIGHBORS,
    exports.build_from_embeddings: exports_sql.HELD_OUT_EMBEDDING_NEIGHBORS,
    evaluation.squared_l2: evaluation_sql.PAIR_DISTANCES,
    evaluation.rank_neighbors: evaluation_sql.RERANKED_CANDIDATES,
    evaluation.recall_of_candidates: evaluation_sql.CANDIDATE_RECALL,
    evaluation.merge_topk: evaluation_sql.MERGED_HITS,
    evaluation.recall_of_shard_search: evaluation_sql.SHARD_SEARCH_RECALL,
    evaluation.truncate_neighbors: evaluation_sql.TRUNCATED_LISTS,
    evaluation.neighbor_set_match: evaluation_sql.ORIGIN_COMPARISON,
    evaluation.check_neighbor_lists: evaluation_sql.LIST_FINDINGS,
    profiles.component_statistics: profiles_sql.COMPONENT_STATISTICS,
    profiles.query_distribution_shift: profiles_sql.DISTRIBUTION_SHIFT,
    profiles.ground_truth_boundary_ties: profiles_sql.BOUNDARY_TIES,
    profiles.query_hardness: profiles_sql.QUERY_HARDNESS,
    models.quantize_to_bytes: models_sql.BYTE_CODES,
    validation.check_shapes: validation_sql.SHAPES,
    validation.check_vector_values: validation_sql.UNUSABLE_VECTORS,
    validation.check_id_range: validation_sql.ID_CLASSES,
    validation.check_query_overlap: validation_sql.QUERIES_IN_BASE,
    validation.discover_datasets: validation_sql.DATASET_CATALOG,
    validation.verify_datasets: validation_sql.DATASET_FINDINGS,
    validation.validation_summary: validation_sql.RELEASE_SUMMARY,
    releases.publish_datasets: releases_sql.RELEASED_FILES,
    releases.checksum_files: releases_sql.FILE_CHECKSUMS,
    scans.profile_files: scans_sql.FILE_PROFILES,
    scans.check_integrity: scans_sql.CORRUPT_HEADERS,
    scans.scan_bvecs: scans_sql.BYTE_VECTORS,
    scans.scan_ivecs: scans_sql.STORED_NEIGHBORS,
    conversions.convert_headed_text: conversions_sql.WORD_VECTORS_WITH_HEADER,
    conversions.convert_plain_text: conversions_sql.PLAIN_WORD_VECTORS,
    conversions.filter_malformed: conversions_sql.MALFORMED_LINES,
    conversions.infer_dimension: conversions_sql.LINE_WIDTHS,
    conversions.convert_hdf5_arrays: conversions_sql.CONTAINER_ROLES,
    intake.stream_ingest_vectors: final_state_sql.INGESTED_COUNTS,
    intake.stream_daily_intake: final_state_sql.DAILY_INTAKE,
    neighbors.stream_merge_topk: final_state_sql.MERGED_LISTS,
    downloads.stream_download_check: final_state_sql.DOWNLOAD_PROGRESS,
}
# These jobs sum floats in an order that depends on the partitioning. All others match bit for bit.
FLOAT_SUM_JOBS = {
    profiles.component_statistics,
    profiles.query_distribution_shift,
    profiles.query_hardness,
    intake.stream_daily_intake,
}
BRUTE_FORCE_CHECKED_JOBS = [
    builds.build_all_datasets,
    builds.build_from_split,
    builds.build_from_corpus,
    builds.build_from_headed_text,
    builds.build_from_plain_text,
    builds.build_subset,
    builds.build_from_published,
    builds.repeat_published_draw,
    builds.check_presence,
    builds.check_published_ground_truth,
    refreshes.refresh_ground_truth,
    conversions.convert_fbin,
    conversions.convert_i8bin,
    conversions.convert_gt_bin,
    conversions.convert_vectors,
    conversions.join_shard_files,
    exports.write_fvecs,
    exports.write_bvecs,
    exports.write_ivecs,
    scans.scan_fvecs,
    scans.scan_shard_folders,
    scans.preview_vectors,
    validation.verify_catalog,
    validation.verify_datasets_audited,
    validation.audit_ground_truth_full,
    validation.identify_ground_truth_metric,
    vector_store.load_vector_store,
]
INVARIANT_CHECKED_JOBS = [
    evaluation.index_parameter_sweep,
    models.kmeans_base_cells,
    models.train_coarse_quantizer,
    models.train_product_quantizer,
    models.fit_pca,
    profiles.distinct_vector_estimate,
    profiles.distance_quantiles,
]
# Together, these jobs cover every fallback for data too large for a broadcast or a single window.
JOBS_WITH_FALLBACKS = [
    builds.build_from_corpus,
    exports.write_fvecs,
    models.train_coarse_quantizer,
    profiles.distance_quantiles,
    profiles.query_hardness,
]


def check(job, spark, tables, expected):
    result_df = job(spark, tables)
    if job in SQL_REFERENCES:
        assert_matches_sql(
            result_df,
            tables,
            SQL_REFERENCES[job],
            tolerance=1e-9 if job in FLOAT_SUM_JOBS else 0,
        )
    elif job in BRUTE_FORCE_CHECKED_JOBS:
        assert_same_rows(result_df, getattr(expected, job.__name__)())
    else:
        getattr(laws, job.__name__)(expected, collect_rows(result_df))


@pytest.fixture(scope="module")
def outcomes(request, spark, tables, expected):
    """Return a completed future for each selected job's check. Tiny jobs mostly wait, so they run concurrently."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.function is test_result
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(check, job, spark, tables, expected)
            for job in selected_jobs
        }


@pytest.mark.parametrize(
    "job", [*BRUTE_FORCE_CHECKED_JOBS, *INVARIANT_CHECKED_JOBS, *SQL_REFERENCES]
)
def test_result(job, outcomes):
    outcomes[job].result()


@pytest.mark.parametrize("job", JOBS_WITH_FALLBACKS)
def test_result_is_unchanged_when_size_limits_are_exceeded(
    job, spark, tables, expected, cramped
):
    check(job, spark, tables, expected)
