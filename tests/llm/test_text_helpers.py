import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearmark.llm import joins
from nearmark.llm.corpus import deduplicate_by_id, exclude_documents
from nearmark.llm.hashing import HashArray
from nearmark.llm.words import Words
from nearmark.runtime import BROADCAST_LIMIT_SETTING, pin
from tests.llm import plain
from tests.llm.making import collect_by_doc_id, documents


@settings(deadline=None)
@given(st.lists(st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6))
def test_words_split_on_ascii_whitespace_and_hash_all_bytes(texts):
    words = Words.of(pa.array(texts))
    expected = [plain.split_words(text) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


@settings(deadline=None, max_examples=30)
@given(
    st.dictionaries(st.integers(-(2**63), 2**63 - 1), st.integers(0, 99)),
    st.lists(st.integers(-9, 9)),
)
def test_hash_array_lookup_matches_dict(entries, extra_keys):
    table = HashArray(
        np.array(list(entries), np.int64),
        np.array(list(entries.values()), np.int64),
        -1,
    )
    lookup_keys = [*entries, *extra_keys]
    assert table[np.array(lookup_keys, np.int64)].tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, cramped, configure, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    lookup = pin(spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value"))
    joined_rows = (
        joins.salted_join(skewed_df, lookup, "key", how="left")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.id for row in joined_rows) == list(range(3000))
    assert all(row.value == (None if row.key % 2 else -row.key) for row in joined_rows)
    assert len({row.task for row in joined_rows if row.key == 0}) > 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_shuffles_few_unmatched_rows_above_broadcast_limit(
    spark, configure, monkeypatch, how
):
    configure({BROADCAST_LIMIT_SETTING: 10_000})
    left_df = spark.range(5000).selectExpr(
        "nullif(int(id), 7) AS key", "string(id) AS text"
    )
    lookup = pin(spark.range(0, 5000, 10).selectExpr("id AS key", "-id AS value"))
    shuffled_counts = []
    original_attach = joins.attach

    def spy_attach(left, right, *on, how):
        if not joins.fits_broadcast(right):
            shuffled_counts.append(left.count())
        return original_attach(left, right, *on, how=how)

    monkeypatch.setattr(joins, "attach", spy_attach)
    joined_df = joins.bloom_filtered_join(left_df, lookup, "key", how)
    assert (
        joined_df.orderBy("text").collect()
        == left_df.join(lookup.frame, "key", how).orderBy("text").collect()
    )
    assert 500 <= sum(shuffled_counts) < 750


def test_deduplicates_and_excludes_documents_by_id_preserving_columns(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)],
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert collect_by_doc_id(deduplicated_df, "text") == {1: "b", 2: "c", 3: None}
    filtered_df = exclude_documents(deduplicated_df, spark.range(2, 3).toDF("doc_id"))
    assert filtered_df.columns == docs_df.columns and set(
        collect_by_doc_id(filtered_df, "text")
    ) == {1, 3}
