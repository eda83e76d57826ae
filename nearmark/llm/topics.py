"""Unsupervised topic modeling: spherical k-means (Dhillon and Modha, 2001) on TF-IDF vectors of hashed words.

Each language is clustered separately, since clustering across languages would only recover the languages. The texts
are read once. Document frequencies and centroids are then aggregated over all documents using integer arithmetic, so
they do not depend on partitioning. Only the initial centroids are computed from a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, expr, get, lit

from nearmark.functions.arrow import (
    select_and_append,
    concat_binary_values,
    to_binary_array,
)
from nearmark.functions.sql import over, extend_schema_ddl, with_columns
from nearmark.llm.corpus import uniform_draw
from nearmark.llm.hashing import mix64
from nearmark.llm.words import Words, byte_lengths, chunks, sum_by_text
from nearmark.runtime import broadcast_limit, broadcast_model, cpu_bound_task_count, pin

VOCABULARY_SIZE = 1 << 14
TERMS_PER_CHUNK = 1 << 15
SUMS_PER_BLOCK = 1 << 11
# Weights are multiplied by this scale and rounded to integers before summing.
FIXED_POINT_SCALE = 1 << 16
# Minimum seed cluster size as a fraction of (sample size / topics), so that outliers do not seed a topic.
MIN_SEED_FRACTION = 0.25

Batches = Iterable[pa.RecordBatch]
Addends = tuple[np.ndarray, np.ndarray | int]


@dataclass(frozen=True)
class Clustering:
    """Configuration for topic clustering.

    Attributes:
        topics: Maximum number of topics per language.
        rounds: Maximum number of k-means iterations over all documents.
        seed_documents: Approximate sample size per language for centroid initialization; capped at twice this value.
    """

    topics: int = 8
    rounds: int = 4
    seed_documents: int = 256

    def __post_init__(self) -> None:
        if min(self.topics, self.seed_documents) < 1 or self.rounds < 0:
            raise ValueError(
                f"Clustering needs a topic, a seed document and no negative rounds, unlike {self}"
            )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    return (data - np.uint8(ord("a")) < 26) | (data >= 0x80)


def _to_bags_of_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Replace each text with ``n_words``, its distinct ``terms`` and ``levels`` (the bit length of each term count)."""
    for chunk in chunks(batches):
        words = Words.of(pc.ascii_lower(chunk["text"]), _word_byte_mask)
        terms = (mix64(words.hashes()) % np.uint64(VOCABULARY_SIZE)).view(np.int64)
        doc_term_keys, counts = np.unique(
            words.owners() * VOCABULARY_SIZE + terms, return_counts=True
        )
        sizes = np.bincount(doc_term_keys // VOCABULARY_SIZE, minlength=len(chunk))
        yield select_and_append(
            chunk,
            [name for name in chunk.column_names if name != "text"],
            n_words=Words.of(chunk["text"]).counts,
            terms=to_binary_array(
                (doc_term_keys % VOCABULARY_SIZE).astype(np.uint16), 2 * sizes
            ),
            levels=to_binary_array(np.frexp(counts)[1].astype(np.uint8), sizes),
        )


def _feature_indices(bags: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the flattened terms of all bags as indices into the concatenated vocabularies of all models."""
    offsets = bags["model"].to_numpy() * VOCABULARY_SIZE
    return np.repeat(offsets, byte_lengths(bags["levels"])) + concat_binary_values(
        bags["terms"]
    ).view(np.uint16)


def ward_labels(
    similarities: np.ndarray, max_clusters: int, min_size: float = 1
) -> np.ndarray:
    """Cluster unit vectors agglomeratively with Ward linkage (Ward, 1963) and return their cluster labels.

    Uses the first merge step that comes closest to ``max_clusters`` clusters of at least ``min_size`` members, without
    exceeding that number or separating identical vectors. Members of smaller clusters are labeled -1.
    """
    costs = 1 - similarities.astype(np.float64)
    labels = np.arange(len(similarities))
    sizes = np.ones(len(labels))
    best_labels = np.zeros_like(labels)
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(labels) - 1):
        i, j = divmod(int(costs.argmin()), len(labels))
        is_large = sizes >= min_size
        if (
            best_labels.max() < is_large.sum() <= max_clusters
            and costs[i, j] > 1 / FIXED_POINT_SCALE
        ):
            best_labels = np.where(is_large, is_large.cumsum() - 1, -1)[labels]
        weighted_costs = (
            (sizes + sizes[i]) * costs[i]
            + (sizes + sizes[j]) * costs[j]
            - sizes * costs[i, j]
        )
        costs[i] = costs[:, i] = weighted_costs / (sizes + sizes[i] + sizes[j])
        costs[j] = costs[:, j] = np.inf
        sizes[i], sizes[j] = sizes[i] + sizes[j], 0
        labels[labels == j] = i
    return best_labels


@dataclass(frozen=True)
class _TopicModel:
    """Per-feature inverse document frequencies (``rarity``) and the L2-normalized centroid of each topic."""

    rarity: np.ndarray
    centroids: np.ndarray

    def weights(
        self, bags: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag sizes, feature indices and L2-normalized TF-IDF weights."""
        sizes = byte_lengths(bags["levels"])
        features = _feature_indices(bags)
        weights = concat_binary_values(bags["levels"]) * self.rarity.take(features)
        return (
            sizes,
            features,
            weights
            / np.repeat(np.sqrt(sum_by_text(weights**2, sizes, np.float32)), sizes),
        )

    def nearest(
        self, sizes: np.ndarray, features: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        products = self.centroids.take(features, axis=0) * weights[:, None]
        non_empty = sizes > 0
        topics = np.zeros(len(sizes), np.int64)
        topics[non_empty] = np.add.reduceat(
            products, (sizes.cumsum() - sizes)[non_empty]
        ).argmax(axis=1)
        return topics

    def addends(self, bags: pa.RecordBatch) -> Addends:
        """Return centroid updates as (indices, values), using the ``topic`` column or else the nearest centroid."""
        sizes, features, weights = self.weights(bags)
        topics = (
            bags["topic"].to_numpy()
            if "topic" in bags.column_names
            else self.nearest(sizes, features, weights)
        )
        return features * self.centroids.shape[1] + np.repeat(topics, sizes), np.rint(
            weights * FIXED_POINT_SCALE
        ).astype(np.int64)

    def seeded(self, bags: pa.Table) -> pa.Table:
        """Assign an initial ``topic`` to one model's sampled bags, dropping those in undersized clusters."""
        bags = bags.sort_by("place")
        sizes, features, weights = self.weights(bags)
        unique_features, columns = np.unique(features, return_inverse=True)
        vectors = np.zeros((len(bags), len(unique_features)), np.float32)
        vectors[np.repeat(np.arange(len(bags)), sizes), columns] = weights
        n_topics = self.centroids.shape[1]
        topics = ward_labels(
            vectors @ vectors.T, n_topics, MIN_SEED_FRACTION * len(bags) / n_topics
        )
        return bags.append_column("topic", pa.array(topics)).filter(topics >= 0)

    def labelled(self, batches: Batches, names: list[str]) -> Iterator[pa.RecordBatch]:
        """Yield the ``names`` columns of each bag plus its nearest ``topic``, which is null for an empty bag."""
        for chunk in chunks(batches, "levels", TERMS_PER_CHUNK):
            sizes, features, weights = self.weights(chunk)
            yield select_and_append(
                chunk,
                names,
                topic=pa.array(self.nearest(sizes, features, weights), mask=sizes == 0),
            )

    def moved_to(self, sums: np.ndarray) -> _TopicModel:
        by_model = sums.reshape(-1, VOCABULARY_SIZE, self.centroids.shape[1]).astype(
            np.float32
        )
        by_model /= np.maximum(np.linalg.norm(by_model, axis=1, keepdims=True), 1)
        return replace(self, centroids=by_model.reshape(self.centroids.shape))


def _sum_over_bags(
    bags: DataFrame, get_addends: Callable[[pa.RecordBatch], Addends], length: int
) -> np.ndarray:
    """Sum an array over all bags. Each task emits its partial sums once, in blocks that are merged in parallel."""
    shape = (length // SUMS_PER_BLOCK, SUMS_PER_BLOCK)
    schema = "block bigint, sums binary"

    def to_blocks(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(nonzero := np.flatnonzero(sums.any(axis=1))):
            yield pa.record_batch(
                {
                    "block": nonzero,
                    "sums": to_binary_array(
                        sums[nonzero], np.full(len(nonzero), sums[0].nbytes)
                    ),
                }
            )

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(length, np.int64)
        for chunk in chunks(batches, "levels", TERMS_PER_CHUNK):
            np.add.at(sums, *get_addends(chunk))
        return to_blocks(sums.reshape(shape))

    def merge_blocks(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            partial_sums = (
                concat_binary_values(batch["sums"])
                .view(np.int64)
                .reshape(-1, SUMS_PER_BLOCK)
            )
            for block, partial_sum in zip(batch["block"].to_pylist(), partial_sums):
                sums[block] += partial_sum
        return sums

    blocks = bags.mapInArrow(sum_partition, schema).repartition("block")
    merged = blocks.mapInArrow(
        lambda block_batches: to_blocks(merge_blocks(block_batches)), schema
    )
    return merge_blocks(merged.toArrow().to_batches()).ravel()


def _update_centroids(model: _TopicModel, bags: DataFrame) -> _TopicModel:
    model_bc = broadcast_model(bags.sparkSession, model)
    sums = _sum_over_bags(
        bags, lambda chunk: model_bc.value.addends(chunk), model.centroids.size
    )
    model_bc.unpersist()
    return model.moved_to(sums)


def _fit_topic_model(
    bags: DataFrame, n_documents: list[int], clustering: Clustering
) -> _TopicModel:
    """Fit all models together on non-empty ``bags``. ``n_documents`` holds the document count of each model."""
    vectors = bags.select("model", "terms", "levels")
    doc_freq = _sum_over_bags(
        vectors,
        lambda chunk: (_feature_indices(chunk), 1),
        len(n_documents) * VOCABULARY_SIZE,
    )
    idf = np.log(
        (np.repeat(n_documents, VOCABULARY_SIZE) + 1) / (doc_freq + 0.5)
    ).astype(np.float32)
    model = _TopicModel(idf, np.zeros((len(idf), clustering.topics), np.float32))

    candidates = bags.where(
        col("draw") * get(lit(n_documents), expr("int(model)"))
        < clustering.seed_documents
    )
    ranked = candidates.selectExpr(
        *vectors.columns,
        f"row_number() {over(['model'], 'draw, terms, levels')} AS place",
    )
    sample = ranked.where(f"place <= {2 * clustering.seed_documents}")
    model_bc = broadcast_model(bags.sparkSession, model)
    schema = extend_schema_ddl(sample, sample.columns, "topic bigint")
    model = _update_centroids(
        model,
        sample.groupBy("model").applyInArrow(
            lambda group: model_bc.value.seeded(group), schema
        ),
    )
    for _ in range(clustering.rounds):
        previous = model
        model = _update_centroids(model, vectors)
        if np.array_equal(previous.centroids, model.centroids):
            break
    return model


def assign_topics(texts: DataFrame, clustering: Clustering = Clustering()) -> DataFrame:
    """Replace the text in ``texts`` (doc_id, source, lang, text) with ``n_words`` and a ``topic`` such as 'en/3'.

    ``lang`` and ``text`` must not be null. Texts without letters get a null topic, long texts are not truncated, and
    ties go to the first centroid. Rows are not deduplicated. The most frequent languages get their own centroids, as
    many as fit within the broadcast limit; the remaining languages share one set.
    """
    spark = texts.sparkSession
    passthrough_cols = ["doc_id", "source", "lang"]
    schema = extend_schema_ddl(
        texts, passthrough_cols, "n_words bigint, terms binary, levels binary"
    )
    checkpoint = pin(
        texts.select(*passthrough_cols, "text").mapInArrow(_to_bags_of_words, schema),
        n_filled="count_if(length(levels) > 0)",
    )
    bags = checkpoint.frame.coalesce(cpu_bound_task_count(spark, checkpoint.nbytes))

    max_models = broadcast_limit(spark) // (
        4 * VOCABULARY_SIZE * (clustering.topics + 1)
    )
    lang_counts = (
        bags.where("length(levels) > 0")
        .groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
    )
    top_langs = dict(lang_counts.take(max(max_models - 1, 0)))
    n_documents = [
        checkpoint.measures["n_filled"] - sum(top_langs.values()),
        *top_langs.values(),
    ]
    bags = bags.withColumn(
        "model", array_position(lit(list(top_langs)).cast("array<string>"), col("lang"))
    )

    non_empty = bags.where("length(levels) > 0").withColumn(
        "draw", uniform_draw(0, "terms", "doc_id")
    )
    model_bc = broadcast_model(
        spark, _fit_topic_model(non_empty, n_documents, clustering)
    )
    names = [*passthrough_cols, "n_words"]
    assigned = bags.mapInArrow(
        lambda batches: model_bc.value.labelled(batches, names),
        extend_schema_ddl(bags, names, "topic bigint"),
    )
    return with_columns(assigned, topic="lang || '/' || topic")
