"""Tests for training on datasets that are too skewed for their initial centroids or are slow to converge."""

import numpy as np
from nearmark.plans import models
from tests import laws
from tests.brute_force import Tables
from tests.comparing import collect_rows
from tests.making import write_tables


def test_codewords_left_unfilled_by_seeding_use_rare_subvectors(spark, tmp_path):
    rng = np.random.default_rng(11)
    points = np.zeros((40_000, 9))
    points[:20, :4] = 10000 + rng.normal(size=(20, 4))
    points[:, 4:8] = rng.normal(size=(len(points), 4))
    points[:5, 8] = [1e-40, 2e-40, 1, 3e38, -0.0]
    learn_rows = [
        ("lopsided", vec_id, row) for vec_id, row in enumerate(points.tolist())
    ]
    tables_dir = write_tables(
        tmp_path,
        vector_sets=[("lopsided", 9, "float32")],
        learn_vectors=learn_rows,
        base_vectors=learn_rows[:50],
    )
    codewords = collect_rows(models.train_product_quantizer(spark, tables_dir))
    laws.train_product_quantizer(Tables(tables_dir), codewords)
    assert len(codewords) == 16 + 16 + 5
