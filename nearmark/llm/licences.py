"""Detect licence notices: classify every paragraph, then confirm each candidate family against its templates.

The scan is a single projection of built-in SQL functions. The model is embedded as array literals, so there is no
join, no shuffle and no Python on the executors.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    arrays_overlap,
    concat,
    crc32,
    exists,
    exp,
    explode,
    flatten,
    forall,
    from_json,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from nearmark.llm.corpus import thinned, sanitize_text
from nearmark.llm.licence_classifier import (
    ANY_VERSION,
    WORD_SEPARATOR_PATTERN,
    BIGRAM_HASH_MULTIPLIER,
    CLASSES,
    VERSION,
    LicenceClassifier,
    ngram_keys,
    get_templates,
    word_keys,
)
from nearmark.llm.licence_texts import LICENCE_NAME_WORDS, UNKNOWN

# A line break ends a paragraph unless it falls in the middle of a sentence, so wrapped lines stay together.
PARAGRAPH_END = r"""\n(?:(?<![\p{L}\p{N},;:)"'/-] ?\r?\n)|(?=[ \t\r]*+\n))"""
HASH_SLOTS = 8191
# Two families are related (e.g. GPL and LGPL) if a template of one contains at least this fraction of the n-grams
# of a template of the other.
RELATED_FAMILY_OVERLAP = 0.8


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _paragraphs() -> Column:
    return split(sanitize_text(), PARAGRAPH_END)


def train_classifier(
    documents: DataFrame, sample_size: int = 1000
) -> LicenceClassifier:
    """Train with at most ``sample_size`` whole paragraphs of ``documents`` as examples of the unknown class."""
    sampled_df = thinned(documents.select("doc_id", "text"), sample_size)
    paragraphs = (
        sampled_df.select(explode(_paragraphs()).alias("text"))
        .where("text != ''")
        .distinct()
    )
    return LicenceClassifier.train(
        [row.text for row in paragraphs.orderBy(xxhash64("text")).take(sample_size)]
    )


def _word_keys(paragraph: Column) -> Column:
    words = split(
        regexp_replace(lower(paragraph), VERSION, ANY_VERSION), WORD_SEPARATOR_PATTERN
    )
    return transform(array_remove(words, ""), lambda word: crc32(word))


def _feature_indices(words: Column, keys: list[int]) -> Column:
    """Return the indices in ``keys`` of a paragraph's distinct known n-grams, using a literal chained hash table."""
    buckets: list[dict[int, int]] = [{} for _ in range(HASH_SLOTS)]
    for index, key in enumerate(keys):
        buckets[key % HASH_SLOTS][key] = index
    bucket_keys = _json_literal(
        [list(bucket) for bucket in buckets], "array<array<bigint>>"
    )
    bucket_indices = _json_literal(
        [list(bucket.values()) for bucket in buckets], "array<array<int>>"
    )
    bigrams = zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda first, second: first * BIGRAM_HASH_MULTIPLIER + second,
    )
    known_ngrams = F.filter(
        concat(words, bigrams),
        lambda key: array_contains(bucket_keys[key % HASH_SLOTS], key),
    )

    def lookup_index(key: Column) -> Column:
        return bucket_indices[key % HASH_SLOTS][
            array_position(bucket_keys[key % HASH_SLOTS], key) - 1
        ]

    return transform(array_distinct(known_ngrams), lookup_index)


def _logits(features: Column, classifier: LicenceClassifier) -> Column:
    weights = _json_literal(list(classifier.weights.values()), "array<array<double>>")
    bias = _json_literal(classifier.bias, "array<double>")
    return aggregate(
        features,
        bias,
        lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
    )


def _related_family_matrix() -> list[list[bool]]:
    """Return, for each pair of classes, whether their templates overlap enough to be mistaken for each other."""
    template_ngrams = [
        [set(ngram_keys(text)) for text in get_templates(family)] for family in CLASSES
    ]
    return [
        [
            any(
                len(a & b) >= RELATED_FAMILY_OVERLAP * min(len(a), len(b))
                for a in left
                for b in right
            )
            for right in template_ngrams
        ]
        for left in template_ngrams
    ]


def _template_features(keys: list[int]) -> Column:
    """Return, per class and template, the feature indices of its n-grams, licence name words and family-unique words."""
    index_by_key = {key: index for index, key in enumerate(keys)}
    family_counts = Counter(
        word
        for family in CLASSES
        for word in set(word_keys(" ".join(get_templates(family))))
    )

    def encode_template(text: str) -> dict[str, list[int]]:
        unique_words = [
            index_by_key[word] for word in word_keys(text) if family_counts[word] == 1
        ]
        name_words = [
            index_by_key[word]
            for word in word_keys(text)
            if word in word_keys(LICENCE_NAME_WORDS)
        ]
        return {
            "grams": [index_by_key[key] for key in ngram_keys(text)],
            "names": name_words,
            "own_words": unique_words,
        }

    templates = [
        [encode_template(text) for text in get_templates(family)] for family in CLASSES
    ]
    return _json_literal(
        templates,
        "array<array<struct<grams: array<int>, names: array<int>, own_words: array<int>>>>",
    )


def _candidate_families(
    scored_paragraph: Column, keys: list[int], least_share: float
) -> Column:
    """Return every family that outscores the unknown class, with its pairwise probability against that class.

    ``template_share`` is the highest n-gram coverage among the templates whose licence name words are all present.
    ``is_distinct`` is true if a template matches in full, or if its coverage is at least ``least_share`` and the
    match includes a word unique to the family.
    """
    logits = scored_paragraph["logits"]
    features = scored_paragraph["features"]
    templates = _template_features(keys)

    def template_share(template: Column) -> Column:
        coverage = size(array_intersect(template["grams"], features)) / size(
            template["grams"]
        )
        return when(
            size(array_except(template["names"], features)) == 0, coverage
        ).otherwise(0.0)

    def is_distinct(template: Column) -> Column:
        return template_share(template) >= when(
            arrays_overlap(template["own_words"], features), least_share
        ).otherwise(1)

    def build_candidate(class_index: Column) -> Column:
        return struct(
            scored_paragraph["paragraph_no"].alias("paragraph_no"),
            _json_literal(list(CLASSES), "array<string>")[class_index].alias("family"),
            (1 / (1 + exp(logits[0] - logits[class_index]))).alias("probability"),
            array_max(transform(templates[class_index], template_share)).alias(
                "template_share"
            ),
            exists(templates[class_index], is_distinct).alias("is_distinct"),
            class_index.alias("number"),
        )

    family_indices = _json_literal(list(range(1, len(CLASSES))), "array<int>")
    return transform(
        F.filter(family_indices, lambda class_index: logits[class_index] > logits[0]),
        build_candidate,
    )


def _drop_redundant_findings(confirmed: Column) -> Column:
    """Drop a paragraph's non-distinct findings that a related family outranks, such as GPL within LGPL's name."""
    related_matrix = _json_literal(_related_family_matrix(), "array<array<boolean>>")

    def rank_key(finding: Column) -> Column:
        return array(finding["template_share"], finding["probability"])

    def should_keep(finding: Column) -> Column:
        related_findings = F.filter(
            confirmed, lambda other: related_matrix[finding["number"]][other["number"]]
        )
        return finding["is_distinct"] | forall(
            related_findings, lambda other: rank_key(other) <= rank_key(finding)
        )

    return transform(
        F.filter(confirmed, should_keep),
        lambda finding: finding.dropFields("is_distinct", "number"),
    )


def scan_licences(
    documents: DataFrame,
    classifier: LicenceClassifier,
    min_probability: float = 0.5,
    least_share: float = 0.8,
) -> DataFrame:
    """Classify every paragraph of every row and keep the candidate families confirmed by a template match.

    Returns doc_id; findings, zero or more per paragraph, each with paragraph_no, family, probability (pairwise
    against the unknown class) and template_share; families, their sorted distinct names; and licence, the family of
    the most probable finding (the first on ties) or "unknown".

    Null and empty texts have no findings, and texts and paragraphs are never truncated. Duplicate rows and rows with
    a null id are scanned like any other, extra columns are ignored, and an empty input returns no rows.
    """
    keys = list(classifier.weights)

    def score_paragraph(features: Column, paragraph_no: Column) -> Column:
        logits = _logits(features, classifier)
        return struct(
            paragraph_no.alias("paragraph_no"),
            features.alias("features"),
            logits.alias("logits"),
        )

    def is_confirmed(finding: Column) -> Column:
        return (finding["probability"] >= min_probability) & (
            finding["template_share"] >= least_share
        )

    def get_confirmed_findings(row: Column) -> Column:
        return F.filter(_candidate_families(row, keys, least_share), is_confirmed)

    features = transform(
        transform(_paragraphs(), _word_keys),
        lambda words: _feature_indices(words, keys),
    )
    predicted = F.filter(
        transform(features, score_paragraph),
        lambda row: array_max(row["logits"]) > row["logits"][0],
    )
    findings = flatten(
        transform(
            transform(predicted, get_confirmed_findings), _drop_redundant_findings
        )
    )
    top_family_sql = "get(findings.family, int(array_position(findings.probability, array_max(findings.probability))) - 1)"
    return documents.select("doc_id", findings.alias("findings")).selectExpr(
        "doc_id",
        f"coalesce({top_family_sql}, '{UNKNOWN}') AS licence",
        "sort_array(array_distinct(findings.family)) AS families",
        "findings",
    )
