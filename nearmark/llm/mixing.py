"""Sample a corpus to target token shares by source, language and topic, using iterative proportional fitting (raking).

Every source, language and topic has a scale factor. A document's sampling probability is the product of its three
factors, capped at 1. Raking adjusts the factors one dimension at a time until the expected token counts meet all
three sets of targets.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    regexp_count,
    try_element_at,
)

from nearmark.functions.sql import aggregate, with_columns
from nearmark.llm.corpus import uniform_draw, sanitize_text
from nearmark.llm.joins import salted_join
from nearmark.llm.topics import Clustering, assign_topics
from nearmark.runtime import CheckpointedFrame, pin

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN_VALUE = "unknown"
TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
CELLS_PER_TASK = 200_000
# Cap the scale factors, which would otherwise grow without bound when a target is unreachable.
MAX_SCALE_FACTOR = 1e6


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture targets: sample ``token_share`` of all tokens, allocated by weight within each dimension.

    ``weights`` maps a dimension to the weights of its values; unlisted values get a weight of zero. In the other
    dimensions, a value's weight is its token count to the power ``smoothing``, which favours small values, and its
    target is capped at its available tokens. Topics are smoothed this way within each language, so that topic
    targets never conflict with language targets.
    """

    token_share: float = 0.5
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    smoothing: float = 0.7
    tolerance: float = 1e-6
    most_rounds: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1:
            raise ValueError("The share of tokens must lie in (0, 1]")
        has_negative_weight = any(
            weight < 0
            for value_weights in self.weights.values()
            for weight in value_weights.values()
        )
        if has_negative_weight or set(self.weights) - set(DIMENSIONS):
            raise ValueError(
                f"Weights must not be negative, and must be given for some of {DIMENSIONS}"
            )


@dataclass(frozen=True)
class Mixture:
    """``documents`` with their probability and sampled flag, and ``marginals``, which show any unreachable target."""

    documents: DataFrame
    marginals: DataFrame

    def with_misses(self, margin: float = 0.001) -> DataFrame:
        """Return the documents with ``missed_targets``, the dimensions in which their value's target is not met.

        A target is missed if the relative error of its expected token count exceeds ``margin``. This happens when the
        value has too few tokens, the targets conflict, or raking has not converged within ``most_rounds`` iterations.
        """
        missed = pin(
            self.marginals.where(f"abs(expected - target) > {margin}D * target")
        )
        flagged_df = with_columns(
            self.documents, missed_targets="CAST(array() AS array<string>)"
        )
        if not missed.rows:
            return flagged_df
        log.warning(
            "%d targets of the mixture are missed by more than %g of their tokens",
            missed.rows,
            margin,
        )
        for dimension in DIMENSIONS:
            missed_values = missed.frame.where(f"dimension = '{dimension}'").selectExpr(
                f"value AS {dimension}", "dimension"
            )
            joined_df = salted_join(
                flagged_df, replace(missed, frame=missed_values), dimension, how="left"
            )
            missed_targets_sql = "array_compact(array_append(missed_targets, dimension)) AS missed_targets"
            flagged_df = joined_df.selectExpr(
                *self.documents.columns, missed_targets_sql
            )
        return flagged_df


def _named(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(UNKNOWN_VALUE)).alias(column)


def profile_documents(
    documents: DataFrame, topics: Clustering | str = Clustering()
) -> DataFrame:
    """Build the input to :func:`mix_to_targets` from documents that have no token counts.

    Tokens are whitespace-delimited, and a null text has none. ``topics`` is either the name of an existing label
    column or the settings for clustering the texts; see :func:`~nearmark.llm.topics.assign_topics`.
    """
    base_columns = [col("doc_id").cast("bigint"), "source", _named("lang")]
    if isinstance(topics, str):
        n_tokens = regexp_count(sanitize_text(), lit(TOKEN_PATTERN)).cast("bigint")
        return documents.select(
            *base_columns, col(topics).alias("topic"), n_tokens.alias("n_tokens")
        )
    clustered_df = assign_topics(
        documents.select(*base_columns, sanitize_text()), topics
    )
    return clustered_df.selectExpr("doc_id", *DIMENSIONS, "n_words AS n_tokens")


def _redistribute_shortfall(targets: DataFrame) -> DataFrame:
    """Cap each target at its available tokens and redistribute the shortfall in proportion to remaining capacity.

    Otherwise one rare value would lower its dimension's total, and no target of the other dimensions could be met.
    """
    uncapped = pin(
        targets,
        excess="sum(greatest(target - available, 0))",
        room="sum(greatest(available - target, 0))",
    )
    fill_ratio = uncapped.measures["excess"] / (uncapped.measures["room"] or 1.0)
    return with_columns(
        uncapped.frame,
        target=f"least(target + {fill_ratio}D * greatest(available - target, 0), available)",
    )


def _compute_dimension_targets(
    cells: CheckpointedFrame, dimension: str, recipe: MixtureConfig
) -> DataFrame:
    """Return the available and target token counts for each value of ``dimension``."""
    value_totals = cells.gathered.groupBy(dimension).agg(
        F.sum("tokens").alias("available")
    )
    weight = F.pow("available", recipe.smoothing)
    if dimension in recipe.weights:
        value_weights = recipe.weights[dimension]
        lookup = map_from_arrays(
            lit(list(value_weights)).cast("array<string>"),
            lit(list(map(float, value_weights.values()))),
        )
        weight = coalesce(try_element_at(lookup, dimension), lit(0.0))
    weighted = pin(value_totals.withColumn("weight", weight), total="sum(weight)")
    tokens_per_weight = (
        recipe.token_share
        * cells.measures["tokens"]
        / (weighted.measures["total"] or 1.0)
    )
    targets = weighted.frame.select(
        dimension, "available", (col("weight") * tokens_per_weight).alias("target")
    )
    return targets if dimension in recipe.weights else _redistribute_shortfall(targets)


def _compute_topic_targets(
    cells: CheckpointedFrame, language_targets: DataFrame, smoothing: float
) -> DataFrame:
    """Split each language's target among its topics, weighted by token count to the power ``smoothing``.

    A topic's shortfall is redistributed to the language's other topics in proportion to their remaining capacity.
    """

    def with_language_totals(df: DataFrame, **aggregations: str) -> DataFrame:
        return salted_join(df, pin(aggregate(df, ["lang"], **aggregations)), "lang")

    lang_topics = aggregate(
        cells.gathered,
        ["lang", "topic"],
        tokens="sum(tokens)",
        weight=f"pow(sum(tokens), {smoothing}D)",
    )
    lang_topics = with_language_totals(
        salted_join(
            lang_topics, pin(language_targets.select("lang", "target")), "lang"
        ),
        weights="sum(weight)",
    )
    lang_topics = with_columns(
        lang_topics, share="least(target * weight / weights, tokens)"
    )
    lang_topics = with_language_totals(
        lang_topics, given="sum(share)", room="sum(tokens - share)"
    )
    adjusted_share_sql = (
        "share + coalesce(try_divide((target - given) * (tokens - share), room), 0)"
    )
    return aggregate(
        lang_topics,
        ["topic"],
        available="sum(tokens)",
        target=f"sum({adjusted_share_sql})",
    )


def _compute_all_targets(
    cells: CheckpointedFrame, recipe: MixtureConfig
) -> dict[str, DataFrame]:
    targets = {
        name: _compute_dimension_targets(cells, name, recipe)
        for name in DIMENSIONS
        if name != "topic" or name in recipe.weights
    }
    if "topic" not in targets:
        targets["topic"] = _compute_topic_targets(
            cells, targets["lang"], recipe.smoothing
        )
    return targets


def _rake_in_memory(
    recipe: MixtureConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    cells = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in DIMENSIONS]
    )
    dimension_codes = [
        cells[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in DIMENSIONS
    ]
    tokens = cells["tokens"].to_numpy()
    factors = np.full(len(cells), recipe.token_share)
    for _ in range(recipe.most_rounds):
        previous_factors = factors
        for dimension, codes in zip(DIMENSIONS, dimension_codes):
            expected = np.bincount(codes, tokens * np.minimum(factors, 1))[codes]
            scaled_targets = factors * cells[f"{dimension}_target"].to_numpy()
            factors = np.divide(
                scaled_targets, expected, out=np.zeros(len(cells)), where=expected > 0
            ).clip(0, MAX_SCALE_FACTOR)
        if np.all(
            np.abs(factors - previous_factors) <= recipe.tolerance * previous_factors
        ):
            break
    yield from cells.select([*DIMENSIONS, "tokens"]).append_column(
        "factor", pa.array(factors)
    ).to_batches()


def _rake_distributed(cells: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Run the same iterations as :func:`_rake_in_memory` when there are too many cells for a single task."""
    cells = cells.withColumn("factor", lit(recipe.token_share))
    for _ in range(recipe.most_rounds):
        cells = cells.withColumn("before", col("factor"))
        for dimension in DIMENSIONS:
            expected = pin(
                cells.groupBy(dimension).agg(
                    expr("sum(tokens * least(factor, 1)) AS expected")
                )
            )
            factor_sql = f"least(coalesce(try_divide(factor * {dimension}_target, expected), 0), {MAX_SCALE_FACTOR}D)"
            rescaled_df = (
                salted_join(cells, expected, dimension)
                .withColumn("factor", expr(factor_sql))
                .drop("expected")
            )
            raked = pin(
                rescaled_df,
                moved=f"count_if(abs(factor - before) > {recipe.tolerance}D * before)",
            )
            cells = raked.frame
        if not raked.measures["moved"]:
            break
    return cells.select(*DIMENSIONS, "tokens", "factor")


def mix_to_targets(
    profiles: DataFrame, recipe: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Sample ``profiles`` (doc_id, source, lang, topic, n_tokens) to match the token targets in ``recipe``.

    The result's documents are all input rows with probability and sampled columns; its marginals have dimension, value
    and the available, target and expected token counts. Documents are never oversampled to meet an unreachable target.

    A null source, language or topic is treated as "unknown", and a null token count as 0. Documents in a cell with no
    tokens, such as empty texts, have probability 0; token counts of long documents are not capped. The random draw
    depends only on the seed and doc_id, so rows with the same id, including null, get the same draw. Extra columns
    are ignored, and an empty input returns no rows.
    """
    dimension_columns = map(_named, DIMENSIONS)
    normalised_df = pin(
        profiles.select(
            "doc_id",
            *dimension_columns,
            expr("greatest(CAST(n_tokens AS BIGINT), 0) AS n_tokens"),
        )
    ).frame
    totals = normalised_df.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    cells = pin(totals.where("tokens > 0"), tokens="sum(tokens)")
    targets = _compute_all_targets(cells, recipe)
    cell_targets = cells.frame
    for dimension in DIMENSIONS:
        cell_targets = salted_join(
            cell_targets,
            pin(
                targets[dimension].selectExpr(
                    dimension, f"target AS {dimension}_target"
                )
            ),
            dimension,
        )
    if cells.rows <= CELLS_PER_TASK:
        schema = (
            "source string, lang string, topic string, tokens bigint, factor double"
        )
        raked = cell_targets.repartition(1).mapInArrow(
            partial(_rake_in_memory, recipe), schema
        )
    else:
        raked = _rake_distributed(cell_targets, recipe)
    probabilities = pin(
        raked.selectExpr(*DIMENSIONS, "tokens", "least(factor, 1D) AS probability")
    )

    def compute_marginal(dimension: str) -> DataFrame:
        expected = probabilities.frame.groupBy(dimension).agg(
            expr("sum(tokens * probability) AS expected")
        )
        marginal_df = (
            targets[dimension]
            .join(expected, dimension)
            .withColumnRenamed(dimension, "value")
        )
        return marginal_df.select(lit(dimension).alias("dimension"), "*")

    is_sampled = (uniform_draw(recipe.seed, "doc_id") < col("probability")).alias(
        "sampled"
    )
    joined_df = salted_join(
        normalised_df, probabilities, *DIMENSIONS, how="left"
    ).fillna({"probability": 0.0})
    marginals = reduce(DataFrame.union, map(compute_marginal, DIMENSIONS))
    return Mixture(
        joined_df.select(*normalised_df.columns, "probability", is_sampled), marginals
    )
