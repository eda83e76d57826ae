import hashlib

import numpy as np
import pytest

from nearmark.llm import exact_duplicates, jobs
from nearmark.llm.exact_duplicates import Snapshot, find_copies, ingest
from nearmark.llm.fuse_filter import FuseFilter
from nearmark.llm.jobs_sql import EXACT_DUPLICATES_SQL
from tests.comparing import assert_matches_sql
from tests.llm.making import collect_by_doc_id, documents, prose


@pytest.mark.parametrize("size", [0, 1, 2, 10, 1000, 200_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 50_000)
    fuse_filter = FuseFilter.of(np.r_[keys[:size], keys[: size // 2]])
    assert fuse_filter.may_hold(keys[:size]).all()
    assert fuse_filter.may_hold(keys[size:]).mean() < 1.5 / 256
    assert len(fuse_filter.slots) < 1.2 * size + 500


def test_job_matches_sql(spark, corpus):
    assert_matches_sql(jobs.exact_dedup(spark, corpus), corpus, EXACT_DUPLICATES_SQL)


def test_edge_case_rows_and_hot_key_without_broadcasts(spark, cramped, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "DIGESTS_PER_TASK", 8)
    long_text = prose(0, 200_000)
    rows = [
        (-5, "Ab"),
        (1, None),
        (2, "É"),
        (3, long_text),
        (4, long_text + "."),
        (5, "ab "),
        (5, "ab "),
        (None, "ab"),
    ]
    rows += [(doc_id, "hot") for doc_id in range(10, 60)] + [
        (96, long_text.upper()),
        (97, "é"),
        (98, ""),
        (99, "aB"),
    ]
    actual = collect_by_doc_id(
        find_copies(documents(spark, rows)), "keep_id", "group_size", "kept"
    )
    groups = [(-5, 99), (1, 98), (2,), (3, 96), (4,), (5,), (97,), range(10, 60)]
    assert actual == {
        doc_id: (group[-1], len(group), doc_id == group[-1])
        for group in groups
        for doc_id in group
    }


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates, "_digest", lambda text: hashlib.sha256(text[:1]).digest()
    )
    texts = dict(enumerate(["ab", "ac", "AB", "b", "ac", "ad", "ad", "bb"]))
    assert list(
        map(
            collect_by_doc_id(find_copies(documents(spark, texts)), "keep_id").get,
            texts,
        )
    ) == [2, 4, 2, 3, 4, 6, 6, 7]


def test_incremental_batches_are_deduplicated_against_snapshots(spark, tmp_path):
    ingest(documents(spark, {1: "one", 2: "two", 3: "two"})).snapshot().save(
        f"{tmp_path}/first"
    )
    first_snapshot = Snapshot.load(spark, f"{tmp_path}/first")
    second_batch = ingest(
        documents(spark, {4: "ONE", 5: "new", 6: "new"}), [first_snapshot]
    )
    assert collect_by_doc_id(second_batch.members.frame, "text_id") == {
        4: 1,
        5: 6,
        6: 6,
    }
    third_batch = ingest(
        documents(spark, {7: "Two", 8: "New", 9: "one", 10: "other"}),
        [first_snapshot, second_batch.snapshot()],
    )
    assert collect_by_doc_id(third_batch.members.frame, "text_id") == {
        7: 3,
        8: 6,
        9: 1,
        10: 10,
    }


def test_empty_table(spark):
    assert find_copies(documents(spark, [])).collect() == []


def test_duplicate_groups_match_reference(spark):
    texts = {
        doc_id: "".join(np.random.default_rng(doc_id).choice(list("aAéÉ "), doc_id % 4))
        or None
        for doc_id in range(300)
    }
    normalized = {
        doc_id: (text or "").encode().lower() for doc_id, text in texts.items()
    }
    groups = {
        text: [doc_id for doc_id in normalized if normalized[doc_id] == text]
        for text in normalized.values()
    }
    actual = collect_by_doc_id(
        find_copies(documents(spark, texts)), "keep_id", "group_size"
    )
    assert actual == {
        doc_id: (max(groups[text]), len(groups[text]))
        for doc_id, text in normalized.items()
    }
