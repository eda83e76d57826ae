import hashlib

import pytest

import corpus_pipeline
from tests.llm.making import collect_by_doc_id, documents, prose


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 300) for doc_id in range(100)} | {
        100: prose(100, 60_000)
    }
    noisy_texts = {
        101: None,
        102: "",
        103: "too short",
        104: texts[1].capitalize(),
        105: f"{texts[2]} {prose(0, 3)}",
    }
    rows = [
        *texts.items(),
        *noisy_texts.items(),
        (3, texts[3]),
        (None, prose(200, 300)),
    ]
    input_df = documents(
        spark, rows, lambda doc_id: "en" if doc_id and doc_id % 5 else None, source=None
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        collect_by_doc_id(stage_df, "text") for stage_df in stage_dfs
    )
    assert set(filtered) == {*texts, 104, 105}
    assert set(exact_deduped) == set(filtered) - {1}
    assert set(near_deduped) == set(exact_deduped) - {105}
    assert mixed and mixed.items() < near_deduped.items()
    assert collect_by_doc_id(tokens_df, "decoded_sha256") == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in mixed.items()
    }


LONG_TEXT = prose(1, 40_000)
EDGE_CASE_TEXTS = {1: None, 2: "", 3: LONG_TEXT, 4: LONG_TEXT, 5: prose(5, 300)}
KEPT_BY_STAGE = {
    "quality_rules": {3, 4, 5},
    "exact_dedup": {2, 4, 5},
    "near_dedup": {1, 2, 3, 5},
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (5, EDGE_CASE_TEXTS[5]),
        (5, "a lesser text"),
        (None, prose(6, 300)),
    ]
    input_df = documents(spark, rows, lang=None, source=None)
    result_df = stage(spark, input_df, "unused")
    if name == "tokenize":
        digests = [
            (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text in rows
        ]
        assert [
            (row.doc_id, row.decoded_sha256) for row in result_df.collect()
        ] == digests
        return
    output_texts = collect_by_doc_id(result_df, "text")
    assert (
        result_df.dtypes == input_df.dtypes
        and output_texts.items() <= EDGE_CASE_TEXTS.items()
    )
    assert (
        set(output_texts) <= {3, 4, 5}
        if name == "mix_sources"
        else set(output_texts) == KEPT_BY_STAGE[name]
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
