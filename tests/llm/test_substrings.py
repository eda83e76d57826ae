import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearmark.llm import jobs, postings, substrings
from nearmark.llm.jobs_sql import REMOVE_REPEATS_SQL
from nearmark.llm.substrings import find_long_factors, remove_repeated_passages
from tests.comparing import assert_matches_sql
from tests.llm import plain
from tests.llm.making import collect_by_doc_id, documents, prose

word_lists = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=30)


@settings(deadline=None, max_examples=300)
@given(word_lists, st.lists(word_lists, max_size=3), st.integers(1, 5))
def test_factors_cover_exactly_the_repeated_windows(block, references, window):
    encoded = [f" {' '.join(words)} ".encode() for words in (block, *references)]
    reference_windows = {
        ngram for words in references for ngram in plain.sliding_windows(words, window)
    }
    factors = find_long_factors(encoded[0], b"\n".join(encoded[1:]), window)
    expected = plain.find_covered_positions(
        plain.sliding_windows(block, window), reference_windows.__contains__
    )
    assert {pos for factor in factors for pos in range(*factor)} == expected


def test_job_matches_sql(spark, corpus):
    assert_matches_sql(jobs.substring_dedup(spark, corpus), corpus, REMOVE_REPEATS_SQL)


@pytest.mark.parametrize("window", [1, 8])
def test_removes_random_repeats_across_small_blocks_and_flushes(
    spark, cramped, monkeypatch, window
):
    monkeypatch.setattr(substrings, "BLOCK_WINDOWS", 3)
    monkeypatch.setattr(postings, "POSTINGS_PER_FLUSH", 100)
    rng = random.Random(window)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 25)]
    texts = {
        doc_id: " ".join(rng.choices("abcde", [9, 2, 1, 1, 1], k=rng.randrange(150)))
        for doc_id in ids
    }
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), window, keep_layout=False
    )
    assert collect_by_doc_id(cleaned_df, "text") == {
        doc_id: " ".join(words)
        for doc_id, words in plain.remove_repeated_spans(texts, window).items()
    }


def test_finds_passage_despite_earlier_partial_matches_in_source_document(spark):
    passage = [f"w{i}" for i in range(13)]
    source_text = " ".join([*passage[:12], "x", *passage[1:], prose(1, 600), *passage])
    assert collect_by_doc_id(
        remove_repeated_passages(
            documents(spark, {1: source_text, 2: " ".join(passage)})
        ),
        "n_removed",
    ) == {1: 0, 2: 13}


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    long_text = prose(2, 100_000)
    passage = prose(3, 13)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{passage} {passage}"),
        (3, f"{passage} {passage}"),
        (None, "x"),
    ]
    rows += [
        (4, f" Title\n\n{passage}\nend\tof it "),
        (5, passage.upper()),
        (6, long_text),
        (7, f"new {long_text}"),
    ]
    assert collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows)),
        "n_words",
        "n_removed",
        "spans",
        "text",
    ) == {
        1: (0, 0, [], ""),
        2: (0, 0, [], ""),
        3: (26, 0, [], f"{passage} {passage}"),
        4: (17, 13, [(1, 14)], " Title\n\nend\tof it "),
        5: (13, 0, [], passage.upper()),
        6: (100_000, 0, [], long_text),
        7: (100_001, 100_000, [(1, 100_001)], "new "),
    }


def test_remove_spans_runs_in_linear_time():
    text = (b"kept-word " * 12 + b"lost-word\n" * 13) * 40_000
    start_time = time.process_time()
    cleaned = substrings._remove_spans(
        text, [(25 * i + 12, 25 * i + 25) for i in range(40_000)]
    )
    assert (
        time.process_time() - start_time < 5 and cleaned == b"kept-word " * 12 * 40_000
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
