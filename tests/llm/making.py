"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators also use, added to test inputs to expose name collisions.
COLLIDING_COLUMNS = "row key n count kept score place digest label node text_id component_id n_words cost topic findings".split()
SYLLABLES = "ba ko mi ru te so la ne pi du".split()


def prose(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def documents(spark, texts, lang="en", source="web"):
    """Build a documents DataFrame from (doc_id, text) pairs or a dict, adding ``COLLIDING_COLUMNS``."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        "lang": pa.array(
            [lang(doc_id) if callable(lang) else lang for doc_id, _ in pairs],
            pa.string(),
        ),
        "source": pa.array([source] * len(pairs), pa.string()),
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .coalesce(3)
        .withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})
    )


def collect_by_doc_id(df, *columns):
    """Collect ``columns`` into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
