import random

import pytest

from nearmark.llm import jobs, quality
from nearmark.llm.kneser_ney import KneserNeyModel
from nearmark.llm.quality import (
    BASE_COLUMNS,
    QualityRules,
    evaluate_quality,
    select_training_texts,
)
from nearmark.runtime import BROADCAST_LIMIT_SETTING
from tests.llm import plain
from tests.llm.making import collect_by_doc_id, documents, prose


def test_job_computes_metrics_and_filters_most_low_quality_documents(
    spark, corpus, corpus_texts, corpus_labels
):
    results = collect_by_doc_id(
        jobs.quality_rules(spark, corpus), *BASE_COLUMNS, "base_failed", "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in results.items()} == {
        doc_id: plain.compute_quality_metrics(text)
        for doc_id, text in corpus_texts.items()
    }
    assert not any(failed and kept for *_, failed, kept in results.values())
    high_quality, low_quality = (
        [
            results[doc_id]
            for doc_id, label in corpus_labels.items()
            if label["quality"] == level
        ]
        for level in (1, 0)
    )
    assert sum(failed or kept for *_, failed, kept in high_quality) >= 0.99 * len(
        high_quality
    )
    assert sum(kept for *_, kept in low_quality) <= 0.3 * len(low_quality)


def test_reference_model_probabilities_sum_to_one():
    model = plain.KneserNey([prose(seed, 50) for seed in range(5)], 3)
    for context in (b"ba", b"?a", b"??", b"\xff\xff"):
        assert sum(
            model.probability(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_bytes", [(5, 1 << 26), (4, 5000), (1, 0)])
def test_perplexity_matches_reference_regardless_of_broadcast_limit(
    spark, configure, order, broadcast_bytes
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_bytes})
    get_language = ["en", "de", None].__getitem__
    train_texts = {
        doc_id: prose(doc_id, 80, ["ab", "ü", "ko", "st", "e", "r"][doc_id % 3 :])
        for doc_id in range(30)
    }
    eval_texts = {**train_texts, 30: "abü never seen ☃", 31: "k", 32: prose(5, 40)}
    model = KneserNeyModel.fit(
        select_training_texts(
            documents(spark, train_texts, lambda doc_id: get_language(doc_id % 3))
        ),
        order,
    )
    actual = collect_by_doc_id(
        evaluate_quality(
            documents(spark, eval_texts, lambda doc_id: get_language(doc_id % 3)),
            model=model,
        ),
        "perplexity",
    )
    reference_models = [
        plain.KneserNey(list(train_texts.values())[i::3], order) for i in range(3)
    ]
    length_ratios = {
        doc_id: len(text.encode()) / len(text.replace(" ", "").encode())
        for doc_id, text in eval_texts.items()
    }
    assert actual == pytest.approx(
        {
            doc_id: reference_models[doc_id % 3].perplexity(eval_texts[doc_id])
            ** length_ratios[doc_id]
            for doc_id in eval_texts
        },
        rel=1e-4,
    )


def test_perplexity_bounds_and_edge_case_rows(spark):
    # Synthetic gibberish, and synthetic spam with no repeated windows.
    gibberish = " ".join(random.Random(seed).randbytes(4).hex() for seed in range(80))
    spam = " ".join("z" * length for length in range(5, 60))
    edge_cases = {
        1: None,
        2: "",
        3: gibberish,
        4: spam,
        5: prose(5, 100_000),
        6: "a #\n \n \na #\né<",
        7: "go on " * 20,
    }
    edge_cases[8] = " ".join(
        word + random.Random(position).choice("#$%&*") * 3
        for position, word in enumerate(prose(8, 150).split())
    )
    rows = [
        *edge_cases.items(),
        *((doc_id, prose(doc_id, 150)) for doc_id in range(10, 70)),
        (10, prose(10, 150)),
        (None, prose(8, 150)),
    ]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    assert all(
        tuple(row[1:7]) == plain.compute_quality_metrics(edge_cases[row.doc_id])
        for row in results
        if row.doc_id in edge_cases
    )
    rejected = {row.doc_id: row.reason for row in results if not row.kept}
    perplexity_rejections = {
        3: "too_predictable",
        4: "too_predictable",
        8: "too_surprising",
    }
    assert rejected == perplexity_rejections | dict.fromkeys([1, 2, 6, 7], "base_rules")
    assert {row.doc_id for row in results if row.perplexity is None} == {1, 2}


def _make_bilingual_corpus(spark, extra_texts=(), extra_language=None):
    """Score 550 English and 50 German texts (every 50th is synthetic noise), plus ``extra_texts`` from ID 600."""
    texts = [
        prose(doc_id, 150).replace(
            " ", " " if doc_id % 50 else f"{'#$%&*'[doc_id % 3] * 3} "
        )
        for doc_id in range(600)
    ]
    languages = ["en"] * 550 + ["de"] * 50 + [extra_language] * len(extra_texts)
    scored_df = evaluate_quality(
        documents(spark, enumerate([*texts, *extra_texts]), languages.__getitem__)
    )
    return collect_by_doc_id(
        scored_df, "kept", "perplexity", "lowest_perplexity", "highest_perplexity"
    )


@pytest.fixture(scope="module")
def without_copies(spark):
    return _make_bilingual_corpus(spark)


@pytest.mark.parametrize("language, original", [("en", 1), ("de", 551)])
def test_heavily_duplicated_text_is_counted_once(
    spark, without_copies, language, original
):
    results = _make_bilingual_corpus(spark, [prose(original, 150)] * 300, language)
    assert {doc_id for doc_id, (kept, *_) in results.items() if not kept} == set(
        range(0, 600, 50)
    )
    assert results == without_copies | dict.fromkeys(
        range(600, 900), without_copies[original]
    )


@pytest.mark.parametrize("language, original", [("en", 1), ("de", 551)])
def test_perplexity_bounds_are_robust_to_many_near_duplicates(
    spark, without_copies, language, original
):
    words = prose(original, 150).split()
    variants = [
        " ".join([*words[: n // 2], prose(1000 + n, 1), *words[n // 2 + 1 :]])
        for n in range(300)
    ]
    results = _make_bilingual_corpus(spark, variants, language)
    assert {doc_id for doc_id, (kept, *_) in results.items() if not kept} == set(
        range(0, 600, 50)
    )
    assert results[original][2:] == pytest.approx(
        without_copies[original][2:], rel=0.05
    )


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_perplexity_bounds_are_inclusive(spark, monkeypatch):
    def get_first_doc_stats(metrics_df, rules):
        return metrics_df.where("doc_id = 0").selectExpr(
            "lang", "log_perplexity AS median", "1D AS deviation"
        )

    monkeypatch.setattr(quality, "_typical", get_first_doc_stats)
    rules = QualityRules(deviations_below=0, deviations_above=0)
    scored_df = evaluate_quality(
        documents(spark, {doc_id: prose(doc_id, 50) for doc_id in range(3)}), rules
    )
    assert collect_by_doc_id(scored_df, "kept") == {0: True, 1: False, 2: False}
