from itertools import combinations_with_replacement
from statistics import mean

from hypothesis import given
from hypothesis import strategies as st

from nearmark.llm import fingerprints
from nearmark.llm.fingerprints import compare_pairs, fingerprint_documents
from nearmark.llm.summaries import compare_revisions
from nearmark.runtime import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows
from tests.llm import plain_structures as plain
from tests.llm.making import collect_by_doc_id, documents, prose

PREFIX_TEXTS = [prose(1, count) for count in (9, 150, 200, 400, 900)]
TEXTS = dict(enumerate([None, "", "a", "é😀", "a" * 5000, "ab\n" * 700, *PREFIX_TEXTS]))


@given(st.text(max_size=300), st.integers(1, 9))
def test_vectorized_fingerprint_matches_reference(text, repeats):
    assert fingerprints._compute_fingerprint(
        (text * repeats).encode()
    ) == plain.fingerprint(text * repeats)


def test_fingerprints_full_text_of_every_row(spark):
    long_text = prose(2, 30_000)
    rows = [
        *TEXTS.items(),
        (2, "a"),
        (None, "no id"),
        (20, long_text),
        (21, long_text + " the end"),
    ]
    assert len(long_text) > 2 * fingerprints.CHUNK_BYTES
    expected = [(doc_id, plain.fingerprint(text)) for doc_id, text in rows]
    assert_same_rows(fingerprint_documents(documents(spark, rows)), expected)
    assert (
        expected[0][1] == expected[1][1] == "1::" and expected[-1][1] != expected[-2][1]
    )


def test_similarity_matches_reference_edit_distance_at_common_block_size(
    spark, configure
):
    configure({BROADCAST_LIMIT_SETTING: 0})
    fingerprints_by_id = {
        doc_id: plain.fingerprint(text) for doc_id, text in TEXTS.items()
    }
    pairs = [
        pair[::step]
        for pair in combinations_with_replacement(TEXTS, 2)
        for step in (1, -1)
    ]
    expected = [
        (*pair, plain.likeness(*map(fingerprints_by_id.get, pair)))
        for pair in set(pairs)
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (1, 99), (None, 1)], "doc_id bigint, other_id bigint"
    )
    fingerprints_df = spark.createDataFrame(
        [*fingerprints_by_id.items(), (2, "1::")], "doc_id bigint, fingerprint string"
    )
    assert_same_rows(
        compare_pairs(pairs_df, fingerprints_df),
        [*expected, (1, 99, None), (None, 1, None)],
    )
    assert {(0, 1, 1.0), (4, 4, 1.0), (6, 10, 0.0)} <= set(expected)


def test_small_insertion_keeps_similarity_high(spark):
    texts = [prose(seed, 400 + seed) for seed in range(60)]
    rows = [
        (n, text, f"{text[:99]} inserted words {text[99:]}", (n + 1) % 60)
        for n, text in enumerate(texts)
    ]
    revisions_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, edited string, next_id bigint"
    )
    edited_scores, unrelated_scores = zip(
        *collect_by_doc_id(
            compare_revisions(revisions_df), "near_edited", "near_next"
        ).values()
    )
    assert (
        min(edited_scores) > 0.8
        and mean(edited_scores) < 1
        and max(unrelated_scores) < 0.2
    )


def test_null_revisions_and_empty_tables(spark):
    revisions_df = spark.createDataFrame(
        [(1, None, None, None)], "doc_id long, text string, edited string, next_id long"
    )
    assert_same_rows(
        compare_revisions(revisions_df),
        [(1, 0, plain.sha256_hex(""), "1::", "1::", 1.0, None)],
    )
    assert (
        compare_revisions(revisions_df.limit(0)).isEmpty()
        and fingerprint_documents(documents(spark, [])).isEmpty()
    )
