import zlib

import numpy as np
import pytest

from nearmark.llm import jobs
from nearmark.llm.byte_network import ByteNetwork, NetworkShape
from nearmark.llm.language import LanguageIdentifier
from tests.llm.making import collect_by_doc_id, documents, prose

CYRILLIC_SYLLABLES = "жи ст ор ва ны ке".split()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        NetworkShape(window=12, embedding=3, widths=(1, 3), filters=4), 3, rng
    )
    network.weights = [
        layer + rng.normal(size=layer.shape) * (layer.ndim == 1 or not layer.any())
        for layer in network.weights
    ]
    windows = rng.integers(0, 5, (6, 12)).astype(np.uint8)
    labels = rng.integers(0, 3, 6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for layer, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = rng.normal(size=layer.shape) * (layer != 0) * 1e-7
        initial_loss = compute_loss()
        layer += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )
        layer -= perturbation


def test_job_is_accurate_on_held_out_documents(spark, corpus, corpus_rows):
    actual = collect_by_doc_id(
        jobs.language_id(spark, corpus), "held_out", "lang_pred", "score"
    )
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in corpus_rows
    }
    assert (
        np.mean(
            [
                lang == corpus_rows[doc_id]["lang"]
                for doc_id, (held_out, lang, _) in actual.items()
                if held_out
            ]
        )
        >= 0.97
    )
    assert all(0 <= score <= 1 for *_, score in actual.values())


def test_predicts_from_full_text_and_handles_edge_case_rows(spark):
    texts = {
        doc_id: (
            prose(doc_id, 60, CYRILLIC_SYLLABLES)
            if doc_id % 3 == 1
            else prose(doc_id, 60)
        )
        for doc_id in range(60)
    } | {60: None}
    identifier = LanguageIdentifier.fit(
        documents(spark, texts, lambda doc_id: ["aa", "bb", None][doc_id % 3]),
        steps=100,
    )
    mostly_cyrillic = f"{prose(1, 2000)} {prose(2, 100_000, CYRILLIC_SYLLABLES)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 … ٣"),
        (4, mostly_cyrillic),
        (5, "bakomi rute"),
        (5, "bakomi rute"),
        (None, "стор"),
    ]
    actual = identifier.predict(documents(spark, rows, lang="misleading")).collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "aa",
        "bb",
    ]
    assert [row.score for row in actual[:3]] == [0, 0, 0] and 0.9 < actual[3].score < 1


def test_empty_table(spark):
    identifier = LanguageIdentifier.fit(documents(spark, []))
    assert identifier.predict(documents(spark, [])).collect() == []
    assert collect_by_doc_id(
        identifier.predict(documents(spark, {1: "words"})), "lang_pred"
    ) == {1: "und"}


def reference_probabilities(text, shape, weights):
    """Return class probabilities averaged over the text's windows, weighted by the bytes each window adds."""
    embedding, kernels, conv_bias, output_weights, output_bias = weights
    data = b" " + text.encode().lower()
    max_width = max(shape.widths)
    stride, total = shape.window - max_width + 1, 0
    for start in range(0, len(data), stride):
        window = list(data[start : start + shape.window].ljust(shape.window))
        pooled = np.max(
            [
                embedding[window[offset : offset + max_width]].ravel() @ kernels
                for offset in range(stride)
            ],
            0,
        )
        exp_logits = np.exp(
            np.maximum(pooled + conv_bias, 0) @ output_weights + output_bias
        )
        total += (
            exp_logits / exp_logits.sum() * min(stride, len(data) - start) / len(data)
        )
    return total


def test_predictions_match_reference_and_ties_resolve_to_first_language(spark):
    shape = NetworkShape(window=16)
    rng = np.random.default_rng(2)
    identifier = LanguageIdentifier(
        ["aa", "bb", "cc"], shape, ByteNetwork(shape, 3, rng)
    )
    texts = {
        count: prose(count, count, ["Ba", "жи", "7"]) + "x"
        for count in (0, 1, 2, 3, 9, 400)
    }
    assert set(
        collect_by_doc_id(
            identifier.predict(documents(spark, texts)), "lang_pred"
        ).values()
    ) == {"aa"}
    identifier.network.weights[3][:] = (
        rng.normal(size=identifier.network.weights[3].shape) / 9
    )
    for doc_id, (lang, score) in collect_by_doc_id(
        identifier.predict(documents(spark, texts)), "lang_pred", "score"
    ).items():
        probabilities = reference_probabilities(
            texts[doc_id], shape, identifier.network.weights
        )
        assert (lang, score) == (
            identifier.languages[probabilities.argmax()],
            pytest.approx(probabilities.max(), rel=1e-4),
        )
