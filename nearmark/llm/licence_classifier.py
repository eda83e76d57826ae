"""A multinomial logistic regression that predicts a paragraph's licence family from its word unigrams and bigrams."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import regex

from nearmark.llm.learning import Adam, softmax
from nearmark.llm.licence_texts import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    NAMES,
    NOTICES,
    UNKNOWN,
)

CLASSES = (UNKNOWN, *dict.fromkeys([*NAMES, *NOTICES]))
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
# Normalise every number, with any "v" or "version" prefix, to the same token. The 0 in "CC0" is part of the name.
VERSION = r"(?:v(?:ersion |\.? ?))?(?<!cc)[0-9][0-9.]*+"
ANY_VERSION = " 0 "
# A word's key is its CRC-32. A bigram's key is first_key * BIGRAM_HASH_MULTIPLIER + second_key.
BIGRAM_HASH_MULTIPLIER = 1_000_003
NUM_VARIANTS = 4
WORD_DROPOUT_RATE = 0.1
EPOCHS = 150
LEARNING_RATE = 0.3
WEIGHT_DECAY = 2e-5


def word_keys(paragraph: str) -> list[int]:
    words = regex.split(
        WORD_SEPARATOR_PATTERN, regex.sub(VERSION, ANY_VERSION, paragraph.lower())
    )
    return [zlib.crc32(word.encode()) for word in words if word]


def ngram_keys(paragraph: str) -> list[int]:
    """Return the distinct hash keys of a paragraph's word unigrams and bigrams."""
    words = word_keys(paragraph)
    return list(
        dict.fromkeys(
            words
            + [
                first * BIGRAM_HASH_MULTIPLIER + second
                for first, second in pairwise(words)
            ]
        )
    )


def get_templates(family: str) -> tuple[str, ...]:
    return (*NAMES.get(family, ()), *NOTICES.get(family, ()))


def _generate_examples(
    background: Sequence[str], rng: np.random.Generator
) -> list[tuple[str, str]]:
    """Generate (paragraph, label) training examples.

    Notices, grants and hard negatives appear both standalone and surrounded by ``background`` text. The background
    paragraphs themselves are included as negatives.
    """

    def apply_word_dropout(sentence: str) -> str:
        return " ".join(
            word
            for word in sentence.split()
            if "{}" in word or rng.random() > WORD_DROPOUT_RATE
        )

    def add_context(sentence: str) -> str:
        before, after = (
            background[index] for index in rng.integers(len(background), size=2)
        )
        return f"{before} {sentence} {after}"

    examples = [(paragraph, UNKNOWN) for paragraph in background]
    for variant in range(NUM_VARIANTS):
        sentences = [(sentence, UNKNOWN) for sentence in HARD_NEGATIVES]
        for family in CLASSES:
            grants = [
                apply_word_dropout(grant) if variant else grant
                for grant in GRANT_TEMPLATES
            ]
            sentences += [
                (grant.format(name), family)
                for name, grant in product(NAMES.get(family, ()), grants)
            ]
            sentences += [
                (notice, family) for notice in NOTICES.get(family, ())
            ] * NUM_VARIANTS
        examples += [
            (add_context(text) if variant % 2 and background else text, family)
            for text, family in sentences
        ]
    return examples


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and unknown-class bias that minimise cross-entropy on held-out examples.

    Targets are smoothed as in Platt scaling, so that separable examples do not cause overconfidence.
    """
    smoothing = 1 / (np.bincount(labels, minlength=len(CLASSES))[labels, None] + 2)
    targets = np.eye(len(CLASSES))[labels] * (1 - smoothing) + smoothing / len(CLASSES)

    def loss(params: tuple[float, float]) -> float:
        probs = softmax(params[0] * logits + params[1] * (np.array(CLASSES) == UNKNOWN))
        return -np.sum(targets * np.log(probs + 1e-30))

    return min(
        product(np.linspace(0.4, 1.6, 13).tolist(), np.linspace(-2, 2, 17).tolist()),
        key=loss,
    )


@dataclass(frozen=True)
class LicenceClassifier:
    """Per-class weights for each known n-gram key, plus per-class biases. The first class is "unknown"."""

    weights: dict[int, list[float]]
    bias: list[float]

    @classmethod
    def train(cls, background: Sequence[str] = (), seed: int = 0) -> LicenceClassifier:
        """Train on licence templates with ``background`` paragraphs as negatives, and calibrate on a 20% holdout.

        The vocabulary is limited to n-grams from the templates and hard negatives, so a long paragraph does not dilute
        a notice. Background paragraphs that contain all n-grams of a template are excluded from the negatives.
        """
        rng = np.random.default_rng(seed)
        template_keys = [
            set(ngram_keys(template))
            for family in CLASSES
            for template in get_templates(family)
        ]
        negatives = [
            text
            for text in background
            if not any(map(set(ngram_keys(text)).issuperset, template_keys))
        ]
        vocab = sorted(
            {key for text, _ in _generate_examples((), rng) for key in ngram_keys(text)}
        )
        key_to_index = {key: index for index, key in enumerate(vocab)}
        examples = _generate_examples(negatives, rng)
        features = np.zeros((len(examples), len(vocab)), np.float32)
        for row, (text, _) in zip(features, examples):
            row[
                [key_to_index[key] for key in ngram_keys(text) if key in key_to_index]
            ] = 1
        labels = np.array([CLASSES.index(family) for _, family in examples])

        held_out = rng.random(len(examples)) < 0.2
        x_train = features[~held_out]
        y_train = np.eye(len(CLASSES), dtype=np.float32)[labels[~held_out]]
        weights = np.zeros((len(vocab), len(CLASSES)), np.float32)
        bias = np.zeros(len(CLASSES), np.float32)
        optimiser = Adam([weights, bias])
        for _ in range(EPOCHS):
            errors = (softmax(x_train @ weights + bias) - y_train) / len(x_train)
            optimiser.step(
                [x_train.T @ errors + WEIGHT_DECAY * weights, errors.sum(axis=0)],
                LEARNING_RATE,
            )

        logit_scale, unknown_bias = _fit_calibration(
            features[held_out] @ weights + bias, labels[held_out]
        )
        weights = logit_scale * weights.astype(float)
        bias = logit_scale * bias.astype(float)
        bias[0] += unknown_bias
        return cls(dict(zip(vocab, weights.round(3).tolist())), bias.round(3).tolist())
