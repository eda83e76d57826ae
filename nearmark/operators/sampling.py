"""Deterministic fixed-size sampling and query holdout splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearmark.functions.sql import aggregate, over, with_columns
from nearmark.operators.ordering import DenseIdIndex
from nearmark.runtime import CheckpointedFrame, pin

DEFAULT_SEED = 42
# Up to this rank, Spark applies the window group limit to each partition before the shuffle.
MAX_PARTIAL_RANK = 1000
BUCKET_DIGITS = 3


def _sampling_hash_sql(id_column: str, seed: int) -> str:
    return f"md5(concat('{int(seed)}:', {id_column}))"


def sample_ids(
    rows: DataFrame,
    keys: Sequence[str],
    id_column: str,
    sample_size: int,
    seed: int = DEFAULT_SEED,
    fewer: str = "NULL",
) -> DataFrame:
    """Sample ``sample_size`` distinct ids per group, taking those with the smallest MD5 of ``SEED:ID``.

    ``fewer`` is a SQL expression over the keys that caps a group's sample size. The sample depends
    only on the seed and the ids, and no task sorts a whole group.
    """
    quota = f"least({sample_size}, {fewer})"
    if sample_size > MAX_PARTIAL_RANK:
        return _sample_ids_bucketed(rows, keys, id_column, quota, seed)
    if not keys:
        return (
            rows.select(id_column)
            .distinct()
            .orderBy(expr(_sampling_hash_sql(id_column, seed)))
            .limit(sample_size)
        )
    ranked = with_columns(
        rows.select(*keys, id_column),
        place=f"dense_rank() {over(keys, _sampling_hash_sql(id_column, seed))}",
    )
    return (
        ranked.where(f"place <= {sample_size} AND place <= {quota}")
        .select(*keys, id_column)
        .distinct()
    )


def _sample_ids_bucketed(
    rows: DataFrame, keys: Sequence[str], id_column: str, quota: str, seed: int
) -> DataFrame:
    """Count ids in 4,096 hash-prefix buckets, and rank only within the buckets needed to fill the quota."""
    bucket_keys = ["bucket", *keys]
    bucket_expr = f"int(conv(left({_sampling_hash_sql(id_column, seed)}, {BUCKET_DIGITS}), 16, 10))"
    # Make the bucket non-nullable so the join does not add a null filter that would rehash every id.
    ids = rows.selectExpr(
        *keys, id_column, f"coalesce({bucket_expr}, 0) AS bucket"
    ).distinct()
    offset_expr = f"sum(bucket_ids) {over(keys, 'bucket')} - bucket_ids"
    quotas = aggregate(ids, bucket_keys, bucket_ids="count(*)").selectExpr(
        *bucket_keys, f"{quota} - ({offset_expr}) AS quota"
    )
    candidates = ids.join(quotas.where("quota > 0").hint("merge"), bucket_keys)
    ranked = with_columns(
        candidates,
        place=f"row_number() {over(bucket_keys, _sampling_hash_sql(id_column, seed))}",
    )
    return ranked.where("place <= quota").select(*keys, id_column)


def assign_roles(rows: DataFrame, sampled_ids: CheckpointedFrame) -> DataFrame:
    """Add ``role``: 'query' for rows whose keys and id are in ``sampled_ids``, 'base' for the rest."""
    queries = sampled_ids.as_lookup().selectExpr("*", "'query' AS role")
    return with_columns(
        rows.join(queries, sampled_ids.frame.columns, "left"),
        role="coalesce(role, 'base')",
    )


def split_holdout(
    rows: DataFrame,
    keys: Sequence[str],
    id_column: str,
    sample_size: int,
    seed: int = DEFAULT_SEED,
    fewer: str = "NULL",
) -> DataFrame:
    """Split each group into sampled queries and the remaining base; ``fewer`` may reference the group's ``total``.

    Adds ``role`` and ``new_id``, which numbers each split from 0 in id order. The splits are disjoint
    by id, but identical vectors may appear in both.
    """
    id_index = DenseIdIndex(rows, keys, id_column)
    ids = id_index.ids("position")
    sampled_ids = pin(
        sample_ids(ids, ["total", *keys], id_column, sample_size, seed, fewer).drop(
            "total"
        )
    )
    split_rows = id_index.divide(rows, sampled_ids.frame, "new_id")
    return with_columns(split_rows, role="IF(is_chosen, 'query', 'base')").drop(
        "is_chosen"
    )
