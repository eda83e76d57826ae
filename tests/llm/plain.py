"""Reference implementations of the corpus operators, written for clarity rather than speed."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_covered_positions(windows, predicate):
    return {
        start + offset
        for start, window in enumerate(windows)
        if predicate(window)
        for offset in range(len(window))
    }


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows := sliding_windows(words, 8))
    n_repeated = len(find_covered_positions(windows, lambda window: counts[window] > 1))
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def remove_repeated_spans(texts, width):
    """Return each document's words after removing spans that occur in a document with a lower doc_id."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        windows = sliding_windows(words := split_words(texts[doc_id]), width)
        removed = find_covered_positions(windows, seen.__contains__)
        remaining_words[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen.update(windows)
    return remaining_words


def build_shingles(text, width):
    words = split_words((text or "").translate(LOWER_CASE))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def find_near_duplicates(texts, width, threshold=Fraction(4, 5)):
    """Return each document's shingle count and component ID, using all-pairs Jaccard similarity."""
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(a, b):
        n_shared = len(shingles[a] & shingles[b])
        return n_shared > 0 and n_shared >= threshold * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        )

    component_ids = components(
        shingles, (pair for pair in combinations(shingles, 2) if is_similar(*pair))
    )
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


class KneserNey:
    """Modified Kneser-Ney language model, using the textbook recursion over dicts of byte n-grams."""

    def __init__(self, texts, order):
        self.order = order
        self.discounts = {}
        self.contexts = defaultdict(dict)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            estimates = [
                (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if n[k] and n[1] + n[2]
                    else 0
                )
                for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(
                    value if value > 0 else k / 2
                    for k, value in enumerate(estimates, 1)
                ),
            ]
            for ngram, count in counts.items():
                self.contexts[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        data = b"\xff" * (self.order - 1) + (text or "").encode()
        return [
            data[start : start + self.order]
            for start in range(len(data) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (next_counts := self.contexts.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discounted_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        counts = Counter(self.grams(text))
        return math.exp(
            -sum(n * math.log(self.probability(ngram)) for ngram, n in counts.items())
            / counts.total()
        )
