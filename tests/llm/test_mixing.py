from collections import Counter

import pytest

from nearmark.llm import jobs, mixing
from nearmark.llm.mixing import (
    DIMENSIONS,
    MixtureConfig,
    mix_to_targets,
    profile_documents,
)
from tests.llm import plain
from tests.llm.making import collect_by_doc_id, documents, prose

WEIGHTS = {
    "source": {"s0": 2, "s1": 1, "s2": 1},
    "lang": {"l0": 1, "l1": 1},
    "topic": {"t0": 3, "t1": 2},
}


@pytest.fixture
def profiles(spark):
    """Return document profiles skewed towards one source, with language correlated with source."""
    return spark.range(20_000).selectExpr(
        "id AS doc_id",
        "concat('s', greatest(id % 6 - 2, 0)) AS source",
        "concat('l', int(pmod(xxhash64(id), 10) < 3 + id % 6 DIV 3)) AS lang",
        "concat('t', id DIV 7 % 2) AS topic",
        "10 + id % 13 AS n_tokens",
        "'extra' AS probability",
    )


def test_expected_and_sampled_tokens_match_target_marginals(profiles):
    rows = mix_to_targets(profiles, MixtureConfig(0.4, WEIGHTS)).documents.collect()
    budget = 0.4 * sum(row.n_tokens for row in rows)
    for dimension, weights in WEIGHTS.items():
        for value, weight in weights.items():
            group_rows, target = [
                row for row in rows if row[dimension] == value
            ], budget * weight / sum(weights.values())
            assert sum(
                row.n_tokens * row.probability for row in group_rows
            ) == pytest.approx(target, rel=1e-4)
            assert sum(
                row.n_tokens for row in group_rows if row.sampled
            ) == pytest.approx(target, rel=0.05)
    assert {row.probability for row in rows if row.source == "s3"} == {0}


def test_distributed_raking_matches_in_memory_raking(profiles, monkeypatch):
    config = MixtureConfig(0.6, WEIGHTS, most_rounds=2)
    in_memory = collect_by_doc_id(
        mix_to_targets(profiles, config).documents, "probability"
    )
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    assert collect_by_doc_id(
        mix_to_targets(profiles.repartition(5), config).documents, "probability"
    ) == pytest.approx(in_memory)


def test_infeasible_target_uses_all_available_tokens_and_reports_shortfall(profiles):
    marginals = mix_to_targets(
        profiles, MixtureConfig(0.5, {"source": {"s0": 1, "s1": 9}})
    ).marginals.collect()
    infeasible = next(row for row in marginals if row.value == "s1")
    assert (
        infeasible.expected == pytest.approx(infeasible.available)
        and infeasible.target > 2 * infeasible.available
    )
    assert {row.dimension for row in marginals} == set(DIMENSIONS)


def test_raking_matches_reference_and_reports_missed_targets_on_early_stop(profiles):
    rows = (
        mix_to_targets(profiles, MixtureConfig(0.4, WEIGHTS, most_rounds=1))
        .with_misses()
        .collect()
    )
    tokens = Counter()
    for row in rows:
        tokens[row.source, row.lang, row.topic] += row.n_tokens
    factors = dict.fromkeys(tokens, 0.4)

    def compute_ratio(axis, value):
        weights = WEIGHTS[DIMENSIONS[axis]]
        expected = sum(
            tokens[cell] * min(factors[cell], 1)
            for cell in tokens
            if cell[axis] == value
        )
        return (
            0.4
            * tokens.total()
            * weights.get(value, 0)
            / sum(weights.values())
            / expected
            if expected
            else 1
        )

    for axis in range(3):
        factors = {
            cell: factors[cell] * compute_ratio(axis, cell[axis]) for cell in tokens
        }
    missed = {
        cell: [
            DIMENSIONS[n]
            for n in range(3)
            if abs(1 / compute_ratio(n, cell[n]) - 1) > 0.001
        ]
        for cell in tokens
    }
    assert {row[1:4]: row.probability for row in rows} == pytest.approx(
        {c: min(f, 1) for c, f in factors.items()}
    )
    assert {row[1:4]: row.missed_targets for row in rows} == missed and any(
        missed.values()
    )


def test_smoothing_topics_within_languages_preserves_language_targets(spark):
    sizes = {
        ("en", "news"): 900,
        ("en", "law"): 99,
        ("en", "verse"): 1,
        ("de", "Sport"): 300,
        ("de", "Recht"): 100,
    }
    cells = [cell for cell, size in sizes.items() for _ in range(size)]
    rows = [
        (doc_id, "web", lang, subject, "two\twords")
        for doc_id, (lang, subject) in enumerate(cells)
    ]
    df = spark.createDataFrame(
        rows, "doc_id int, source string, lang string, subject string, text string"
    )
    marginals = mix_to_targets(
        profile_documents(df.coalesce(2), "subject")
    ).marginals.collect()
    targets = {row.value: row.target for row in marginals}
    assert {row.value: row.expected for row in marginals} == pytest.approx(
        targets, rel=1e-4
    )
    assert targets["en"] / targets["de"] == pytest.approx(2.5**0.7) and targets[
        "web"
    ] == pytest.approx(1400)
    assert targets["Sport"] / targets["Recht"] == pytest.approx(3**0.7) and targets[
        "verse"
    ] == pytest.approx(2)


def test_rare_language_is_capped_at_available_tokens_and_all_targets_are_met(profiles):
    rare_lang_df = profiles.selectExpr(
        "* EXCEPT (lang, topic)", "IF(doc_id < 100, 'rare', lang) AS lang"
    )
    with_topics_df = rare_lang_df.selectExpr(
        "*", "concat(lang, doc_id DIV 7 % 2) AS topic"
    )
    marginals = mix_to_targets(with_topics_df).marginals.collect()
    assert [row.expected for row in marginals] == pytest.approx(
        [row.target for row in marginals], rel=1e-3
    )
    languages = {row.value: row for row in marginals if row.dimension == "lang"}
    assert languages["rare"].target == languages["rare"].available
    assert sum(
        2 * row.target - row.available for row in languages.values()
    ) == pytest.approx(0, abs=1e-6)


def test_job_smooths_language_distribution(spark, corpus, corpus_texts):
    rows = jobs.mix_sources(spark, corpus).collect()
    available = Counter()
    expected = Counter()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(plain.split_words(text)) for doc_id, text in corpus_texts.items()
    }
    for row in rows:
        available[row.lang] += row.n_tokens
        expected[row.lang] += row.n_tokens * row.probability
    scale = available.total() / 2 / sum(tokens**0.7 for tokens in available.values())
    assert expected == pytest.approx(
        {lang: scale * tokens**0.7 for lang, tokens in available.items()}, rel=0.01
    )


def test_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(1, 100_000)),
        (4, "twice over"),
        (4, "twice over"),
        (None, "no number"),
    ]
    actual = mix_to_targets(
        profile_documents(documents(spark, rows, lang=None, source=None))
    ).documents.collect()
    assert [row.n_tokens for row in actual] == [0, 0, 100_000, 2, 2, 2] and actual[
        3
    ] == actual[4]
    assert [row.probability > 0 for row in actual] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert {(row.source, row.lang) for row in actual} == {("unknown", "unknown")}
    assert (
        mix_to_targets(profile_documents(documents(spark, []))).documents.collect()
        == []
    )
