import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nearmark.llm import bpe, jobs
from nearmark.llm.pieces import SPLIT_PATTERN, ClassSplitter, PatternSplitter
from tests.llm.making import collect_by_doc_id, documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Codec(vocabulary)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_job_matches_tiktoken_and_round_trips(spark, corpus, corpus_texts, library_ids):
    def build_expected_row(text):
        ids = np.array(library_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = collect_by_doc_id(
        jobs.bpe_round_trip(spark, corpus), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == {
        doc_id: build_expected_row(text) for doc_id, text in corpus_texts.items()
    }


@pytest.fixture(scope="module")
def splitters():
    return ClassSplitter(), PatternSplitter(SPLIT_PATTERN)


@settings(deadline=None, max_examples=1000)
@given(
    texts=st.lists(
        st.text("'srevld \n\x1c\x85\u20031!é日😀", max_size=12), min_size=2, max_size=8
    )
)
def test_class_splitter_matches_pattern_splitter(splitters, texts):
    by_classes, by_pattern = (
        splitter.split(pa.array(texts)[1:]).to_pylist() for splitter in splitters
    )
    assert by_classes == by_pattern


@settings(deadline=None, max_examples=200)
@given(text=st.text("aab 's\n\t\x1c\x85\xa01!é日😀\0"))
def test_single_text_encoding_matches_tiktoken(encoder, library_ids, text):
    assert encoder.encode(pa.array([text]))[0].to_pylist() == [library_ids(text)]


def test_batch_encoding_with_cache_matches_tiktoken(encoder, library_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 70)))
        for alphabet in ("a", "an", "the rsé", "=-")
        for _ in range(500)
    ]
    _, cache = encoder.encode(pa.array(texts[::2]))
    assert encoder.encode(pa.array(texts), cache)[0].to_pylist() == list(
        map(library_ids, texts)
    )


def test_custom_split_pattern(vocabulary, library_ids):
    ids, _ = bpe.Codec(bpe.Vocabulary(vocabulary.ranks, r"\d|\D+")).encode(
        pa.array(["100", ""])
    )
    assert ids.to_pylist() == [library_ids("1") + 2 * library_ids("0"), []]


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a" * 30_001,
        prose(1, 100_000),
        "twice",
        "twice",
    ]
    encoded_df = bpe.encode(
        documents(spark, zip([1, 2, 3, 4, None, 5, 5], texts)), vocabulary
    )
    actual = encoded_df.select(
        "token_ids", bpe.decode("token_ids", vocabulary)
    ).collect()
    assert [tuple(row) for row in actual] == [
        (library_ids(text), (text or "").encode()) for text in texts
    ]
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_lists_with_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None],), ([-1],), ([10**6],), ([],), ([64],)], "ids array<int>"
    )
    decoded = ids_df.coalesce(1).select(bpe.decode("ids", vocabulary)).collect()
    assert [row[0] for row in decoded] == [None, None, None, None, b"", b"a"]
