"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearmark.llm import jobs
from nearmark.llm.abuse_grammar import NUM_SYMBOLS, build_cascade, clause_grammar
from nearmark.llm.corpus import read_table
from nearmark.llm.toxicity import ToxicityModel
from tests.llm.making import collect_by_doc_id, documents, prose

CASCADE = build_cascade()
COMPOSED = clause_grammar()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, NUM_SYMBOLS - 1)))
def test_composed_transducer_matches_cascade(symbols):
    output, total_weight = symbols, 0
    for transducer in CASCADE:
        output, weight = transducer.run(output)
        total_weight += weight
    assert COMPOSED.run(symbols) == (output, pytest.approx(total_weight))


def test_scores_clauses_rather_than_individual_words(spark):
    toxic = [
        "You are an IDIOT.",
        "I’ll kill you!",
        "It is not late. You stupid moron",
        'He said "hi". You idiot.',
    ]
    toxic += [
        "No, you are an idiot.",
        "I told you, you are an idiot.",
        "I said I will kill you.",
        "Kill yourself.",
    ]
    toxic += [
        "Never mind, you cretin.",
        "We are going to hurt your family.",
        "Go on, stab him!",
        "You should die.",
    ]
    harmless = [
        "You are not an idiot.",
        "She called him an idiot.",
        "“Leave. You are an idiot,” the villain hisses.",
        "I will never hurt you.",
        "You can kill the process.",
        "Take out the trash. You will be glad.",
        "He will shoot the film next year.",
        "You will hurt your back.",
        "You will hurt yourself.",
        "Kill the lights when you leave.",
        "She said, you are a moron.",
        "The plants will die if you forget them.",
        "Die Katze schläft.",
    ]
    results = collect_by_doc_id(
        ToxicityModel().score(documents(spark, enumerate(toxic + harmless))),
        "score",
        "clauses",
    )
    assert [results[doc_id][0] >= 0.5 for doc_id in sorted(results)] == [True] * len(
        toxic
    ) + [False] * len(harmless)
    assert [clause.clause for clause in results[2][1]] == ["you stupid moron"]


def test_job_is_accurate_on_held_out_labels(spark, corpus, corpus_texts, corpus_labels):
    results = collect_by_doc_id(
        jobs.toxicity(spark, corpus), "held_out", "score", "predicted"
    )
    assert set(results) == set(corpus_texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in results.values()
    )
    outcomes = [
        (label["toxic"], results[doc_id][2])
        for doc_id, label in corpus_labels.items()
        if results[doc_id][0]
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )


def test_held_out_recall_with_only_learned_insults(spark, data_folder):
    tables_dir = str(data_folder / "sf0.1")
    held_out_df = (
        jobs.toxicity(spark, tables_dir)
        .where("held_out")
        .join(read_table(spark, tables_dir, "labels"), "doc_id")
    )
    outcomes = [
        tuple(row) for row in held_out_df.select("toxic", "predicted").collect()
    ]
    assert outcomes.count((1, 1)) >= 9 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1))
    )


def test_fit_learns_inflected_insults_but_ignores_duplicated_text(spark):
    duplicated_text = " ".join(f"rare{i}" for i in range(200))
    texts = {
        doc_id: prose(doc_id, 40) + " blorgax blorgaxen" * (doc_id < 10)
        for doc_id in range(100)
    }
    texts |= {
        doc_id: f"{duplicated_text} {doc_id} blorgax blorgax"
        for doc_id in range(100, 105)
    }
    labels = [(doc_id, int("blorgax" in text)) for doc_id, text in texts.items()] + [
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        documents(spark, texts),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )
    eval_texts = {
        1: f"{prose(1, 40)} Blorgaxes, blorgax!",
        2: f"{prose(2, 40)} rare1 rare2 rare3",
    }
    assert collect_by_doc_id(model.score(documents(spark, eval_texts)), "score") == {
        1: pytest.approx(1, abs=0.4),
        2: pytest.approx(0, abs=0.1),
    }


def test_fit_learns_stem_repeated_in_toxic_texts_even_if_more_clean_texts_contain_it(
    spark,
):
    def make_text(doc_id, n_mentions):
        return ". ".join(
            [
                prose(doc_id, 60),
                *(f"blorgax{doc_id}x{variant}" for variant in range(n_mentions)),
            ]
        )

    texts = {
        doc_id: make_text(doc_id, 6 if doc_id < 4 else int(doc_id < 10))
        for doc_id in range(100)
    }
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 4)) for doc_id in texts], "doc_id bigint, toxic int"
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    scores = collect_by_doc_id(
        model.score(documents(spark, {200: make_text(200, 6), 201: make_text(201, 1)})),
        "score",
    )
    assert scores[200] > 0.5 > scores[201]


def test_handles_edge_case_rows_and_empty_tables(spark):
    model = ToxicityModel()
    empty_fit_model = ToxicityModel.fit(
        documents(spark, []), spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert (
        empty_fit_model.weights == model.weights
        and empty_fit_model.lexicon.items() < model.lexicon.items()
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "' … ©"),
        (4, f"{prose(1, 100_000)}. You idiot, you moron"),
        (None, "fool"),
        (None, "fool"),
    ]
    results = model.score(documents(spark, rows)).collect()
    assert [len(row.clauses) for row in results] == [0, 0, 0, 1, 1, 1] and results[
        4
    ] == results[5]
    assert 0 < results[0].score == results[1].score < 0.1 and results[3].score > 0.5
    assert model.score(documents(spark, [])).collect() == []
