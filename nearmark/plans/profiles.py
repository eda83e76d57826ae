"""Jobs that profile vector collections and measure query hardness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearmark.operators import distance_profiles, quantiles, statistics
from nearmark.operators.search import DEFAULT_K
from nearmark.plans.inputs import read_distinct_vectors, read_usable_vectors
from nearmark.runtime import frees_scratch


def _read_base_and_queries(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_distinct_vectors(spark, tables, "base"), read_distinct_vectors(
        spark, tables, "query"
    )


@frees_scratch
def component_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the min, max, mean, population variance and zero count per component of each base set.

    ``all_whole`` flags components whose values are all integers.
    """
    return statistics.components(read_distinct_vectors(spark, tables, "base"))


@frees_scratch
def distinct_vector_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct vectors in each base set. Duplicates cause ties in the ground truth."""
    return statistics.distinct_estimate(read_usable_vectors(spark, tables, "base"))


@frees_scratch
def query_distribution_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the centroid and spread of each query set with its base set to detect out-of-distribution queries.

    Spread is the mean squared distance from a set's own centroid. ``shift`` is the squared distance
    between the two centroids divided by the base spread.
    """
    return statistics.distribution_shift(*_read_base_and_queries(spark, tables))


@frees_scratch
def ground_truth_boundary_ties(
    spark: SparkSession, tables: str, k: int = DEFAULT_K
) -> DataFrame:
    """Flag queries with a tie at the ``k``-th neighbour, for which several neighbour lists are correct.

    ``n_closer`` counts base vectors closer than the ``k``-th distance and ``n_tied`` those exactly at it.
    Exact id comparison can reject correct results for ``ambiguous`` queries.
    """
    return distance_profiles.count_boundary_ties(
        *_read_base_and_queries(spark, tables), k
    )


@frees_scratch
def query_hardness(spark: SparkSession, tables: str, k: int = DEFAULT_K) -> DataFrame:
    """Compute the relative contrast and local intrinsic dimensionality (LID) of each query.

    ``contrast`` is ``sqrt(mean_dist / nearest_dist)``, and ``lid`` is the maximum-likelihood estimate
    from the ``k`` smallest positive distances. Low contrast and high LID indicate a hard query.
    """
    return distance_profiles.compute_query_hardness(
        *_read_base_and_queries(spark, tables), k
    )


@frees_scratch
def distance_quantiles(
    spark: SparkSession, tables: str, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute quantiles of each dataset's query-to-base distances to measure distance concentration."""
    return quantiles.distance_quantiles(
        *_read_base_and_queries(spark, tables), percents
    )
