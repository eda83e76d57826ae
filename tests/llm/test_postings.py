import numpy as np
import pytest

from nearmark.llm import postings
from nearmark.llm.hashing import mix64
from nearmark.llm.postings import Postings, find_repeats

KEYS_PER_DOCUMENT = 50


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_average_pack_size_meets_minimum_when_buckets_exceed_flush_size(
    spark, monkeypatch, key_type
):
    def make_postings(batches):
        for doc_id in (
            doc_id for batch in batches for doc_id in batch["doc_id"].to_pylist()
        ):
            positions = np.arange(KEYS_PER_DOCUMENT)
            values = np.r_[
                -1, -2 - doc_id % 500, doc_id * KEYS_PER_DOCUMENT + positions[2:]
            ]
            yield Postings(mix64(values), np.full(len(positions), doc_id), positions)

    def repack_spy(coarse_packs, *sizes):
        fine_packs = original_repack(coarse_packs, *sizes)
        avg_pack_sizes.extend(
            packs.selectExpr("avg(n)").first()[0]
            for packs in (coarse_packs, fine_packs)
        )
        return fine_packs

    original_repack = postings._repacked
    avg_pack_sizes = []
    for name, value in {
        "POSTINGS_PER_FLUSH": 1000,
        "POSTINGS_PER_BUCKET": 40,
        "_repacked": repack_spy,
    }.items():
        monkeypatch.setattr(postings, name, value)
    docs_df = spark.range(0, 1000, 1, 3).toDF("doc_id")
    repeats = find_repeats(
        docs_df, make_postings, 1000 * KEYS_PER_DOCUMENT, key_type=key_type
    ).collect()
    assert (
        len(avg_pack_sizes) == 2
        and min(avg_pack_sizes) >= postings.MIN_POSTINGS_PER_PACK
    )
    assert {
        row.doc_id for row in repeats if row.place == 0 and row.earlier_id < row.doc_id
    } == set(range(1, 1000))
    assert {tuple(row) for row in repeats if row.place} == {
        (n, 1, n - 500, 1) for n in range(500, 1000)
    }
