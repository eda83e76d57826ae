import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from nearmark.llm import components, jobs, near_duplicates
from nearmark.llm.hashing import mix64
from nearmark.llm.hyperminhash import LshBanding, SketchComparison, compute_sketches
from nearmark.llm.near_duplicates import find_near_copies
from nearmark.llm.rare_shingles import rare_buckets
from tests.llm import plain
from tests.llm.making import collect_by_doc_id, documents, prose


def make_overlapping_sets(n_pairs, n_shared, n_unique):
    for i in range(n_pairs):
        hashes = mix64(np.arange(n_shared + 2 * n_unique) + (i << 32))
        yield hashes[n_unique:], hashes[: n_shared + n_unique]


def compare(left, right):
    registers = compute_sketches([left, right])
    return SketchComparison.of(
        registers[0], len(left), registers[1:], np.array([len(right)])
    )


@pytest.mark.parametrize(
    "shared, own, tolerance", [(4000, 500, 0.005), (40, 40, 0.005), (0, 5000, 0.0004)]
)
def test_jaccard_estimates_are_unbiased(shared, own, tolerance):
    estimates = [
        compare(*pair).jaccard()[0] for pair in make_overlapping_sets(300, shared, own)
    ]
    assert np.mean(estimates) == pytest.approx(
        shared / (shared + 2 * own), abs=tolerance
    )


@pytest.mark.parametrize("own", [1, 5, 30, 400])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(own):
    pairs = list(make_overlapping_sets(1000, 8 * own, own))
    band_keys = LshBanding(0.8, 1e-8).keys(
        compute_sketches([hashes for pair in pairs for hashes in pair])
    )
    assert (band_keys[0::2] == band_keys[1::2]).any(axis=1).all()
    assert not (band_keys[:-2] == band_keys[2:]).any()
    assert all(compare(*pair).may_reach(0.8)[0] for pair in pairs)


def test_job_matches_brute_force(spark, corpus, corpus_texts):
    assert collect_by_doc_id(
        jobs.near_dedup(spark, corpus), "n_shingles", "component_id"
    ) == plain.find_near_duplicates(corpus_texts, 2)


def test_sparse_clusters_match_brute_force_with_small_tiles_and_cells(
    spark, cramped, monkeypatch
):
    for name, value in {
        "TILE_SIDE": 16,
        "CELL_SHINGLES": 300,
        "VISITORS_PER_TASK": 5,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng = random.Random(1)
    variants = [prose(1, 60).split()]
    for i in range(150):
        words = list(rng.choice(variants[:12]))
        for position in rng.sample(range(60), rng.randint(1, 5)):
            words[position] = f"edit{i}"
        variants.append(words)
    texts = dict(
        zip(rng.sample(range(-500, 500), len(variants)), map(" ".join, variants))
    )
    expected = plain.find_near_duplicates(texts, 2)
    assert 10 < len({component for _, component in expected.values()}) < 100
    assert (
        collect_by_doc_id(
            find_near_copies(documents(spark, texts), 2), "n_shingles", "component_id"
        )
        == expected
    )


def make_templated_pages(n_pages, suffix_length_fn):
    template = prose(-1, 320)
    return {
        doc_id: f"{template} {prose(doc_id + 2, suffix_length_fn(doc_id))}"
        for doc_id in range(n_pages)
    }


def test_comparisons_scale_linearly_on_templated_pages(spark, monkeypatch):
    original_confirm = near_duplicates._Candidates.confirm
    comparison_counts = []

    def confirm_spy(candidates, probe_df, build_df):
        comparison_counts[-1] += probe_df.join(build_df, "cell").count()
        return original_confirm(candidates, probe_df, build_df)

    monkeypatch.setattr(near_duplicates._Candidates, "confirm", confirm_spy)
    for n_pages in (2000, 8000):
        comparison_counts.append(0)
        pages_df = documents(spark, make_templated_pages(n_pages, lambda doc_id: 60))
        assert find_near_copies(pages_df).where("kept").count() == n_pages
    assert (
        comparison_counts[1] < 5 * comparison_counts[0]
        and comparison_counts[1] < 2 * 8000
    )


@pytest.mark.parametrize("threshold", [0.8, 2 / 3])
def test_pages_above_and_below_threshold_match_brute_force(spark, threshold):
    texts = make_templated_pages(300, lambda doc_id: 180 - doc_id // 2)
    texts |= {
        1000 + doc_id: f"{texts[doc_id]} {prose(-doc_id, 25)}"
        for doc_id in range(0, 300, 7)
    }
    shingles = {
        doc_id: set(zip(text.split(), text.split()[1:]))
        for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if len(shingles[a] & shingles[b])
        >= min_jaccard * len(shingles[a] | shingles[b])
    ]
    expected = plain.components(list(texts), edges)
    assert 20 < len(set(expected.values())) < 290
    assert (
        collect_by_doc_id(
            find_near_copies(documents(spark, texts), 2, threshold), "component_id"
        )
        == expected
    )


def test_similar_pairs_share_rare_bucket_within_size_bound(spark):
    rng = random.Random(5)
    shingles = {
        doc_id: set(rng.sample("abcdefghijklm", rng.randint(1, 12)))
        for doc_id in range(250)
    }
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in shingles.items()}
    )
    candidates_df = docs_df.selectExpr("doc_id", "doc_id % 99 AS component", "text")
    size_bounds = defaultdict(dict)
    for row in rare_buckets(candidates_df, 1, Fraction(4, 5)).collect():
        size_bounds[row.doc_id][row.key] = row.reach
    margins = {
        (a, b): 5 * len(shingles[a] & shingles[b]) - 4 * len(shingles[a] | shingles[b])
        for a, b in combinations(shingles, 2)
    }
    assert 0 in margins.values()
    for a, b in (
        pair
        for pair, margin in margins.items()
        if margin >= 0 and (pair[0] - pair[1]) % 99
    ):
        shared_keys = size_bounds[a].keys() & size_bounds[b].keys()
        assert any(
            size_bounds[a][key] >= len(shingles[b])
            and size_bounds[b][key] >= len(shingles[a])
            for key in shared_keys
        )


def test_edge_case_rows_and_ties(spark):
    long_text = prose(2, 200_000)
    words = [f"w{i}" for i in range(15)]
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "One",
        5: " one ",
        6: "É",
        7: "é",
        8: "one two",
        9: long_text,
        10: f"{long_text} more",
    }
    texts |= {
        11: " ".join(words[:12]),
        12: " ".join(words[:14]),
        13: " ".join(words[:10]),
        14: "la " * 50,
        15: "la " * 5,
    }
    result_df = find_near_copies(
        documents(spark, [*texts.items(), (4, "One"), (None, "one")])
    )
    expected = plain.find_near_duplicates(texts, 5)
    assert expected[12] == (10, 11) and expected[13] == (6, 13)
    assert collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == {
        doc_id: (*row, row[1] == doc_id) for doc_id, row in expected.items()
    }


def test_empty_input(spark):
    assert find_near_copies(documents(spark, [])).collect() == []


def test_connected_components_on_graph_exceeding_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    nodes = random.Random(3).sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[151:300]),
    ]
    edges += zip(nodes[300::2], nodes[301::2])
    labels = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).frame.collect()
    assert len(labels) == len(nodes) and dict(labels) == plain.components(nodes, edges)
