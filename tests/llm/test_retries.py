import pytest
from pyspark import TaskContext

from nearmark.llm.exact_duplicates import find_copies
from nearmark.llm.near_duplicates import find_near_copies
from nearmark.llm.substrings import remove_repeated_passages
from nearmark.runtime import BROADCAST_LIMIT_SETTING
from tests.llm.making import collect_by_doc_id, documents, prose

ORIGINALS, COPIES, WORDS = 60, 30, 40
TEXTS = {
    doc_id: prose(doc_id % ORIGINALS, WORDS) for doc_id in range(ORIGINALS + COPIES)
}
CASES = {
    "exact": (
        find_copies,
        "keep_id",
        lambda doc_id: doc_id + ORIGINALS * (doc_id < COPIES),
    ),
    "near": (find_near_copies, "component_id", lambda doc_id: doc_id % ORIGINALS),
    "passages": (
        remove_repeated_passages,
        "n_removed",
        lambda doc_id: WORDS * (doc_id >= ORIGINALS),
    ),
}


def with_first_attempt_failure(df):
    """Return the same rows, but fail each task's first attempt after it has yielded all its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(("operator", "column", "expected"), CASES.values(), ids=CASES)
def test_task_retries_and_prefiltered_joins_do_not_change_results(
    spark, configure, operator, column, expected
):
    configure({BROADCAST_LIMIT_SETTING: 1000})
    result_df = operator(
        with_first_attempt_failure(documents(spark, TEXTS).select("doc_id", "text"))
    )
    assert collect_by_doc_id(result_df, column) == {
        doc_id: expected(doc_id) for doc_id in TEXTS
    }
