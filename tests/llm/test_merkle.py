import pytest
from pyspark.sql.functions import lit

from nearmark.llm.merkle import Manifest, TreeShape, verify_proofs
from nearmark.llm.ranking import rank_within_group
from nearmark.llm.summaries import audit_against
from nearmark.runtime import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows
from tests.llm import plain_structures as plain
from tests.llm.making import prose

pytestmark = pytest.mark.usefixtures("interpreted")

COLLIDING_COLUMNS = (
    "tree digest position height leaf proof root part serial total".split()
)
# Sources with 1, 2, 16, 17 and 257 rows. U+FFFD sorts before the emoji in UTF-8, but not in UTF-16.
SOURCE_SIZES = {None: 17, "": 1, "B": 2, "a": 257, "�": 16, "\U0001f600": 1}


def row(doc_id, source, text, lang="en"):
    return {
        "doc_id": doc_id,
        "source": source,
        "lang": lang,
        "n_chars": text and len(text) or None,
        "text": text,
    }


def table(spark, rows):
    df = spark.createDataFrame(
        rows, "doc_id bigint, source string, lang string, n_chars bigint, text string"
    )
    return df.coalesce(3).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS}
    )


def collect_proofs(df):
    return [
        (*record[:4], [tuple(step) for step in record.proof]) for record in df.collect()
    ]


SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    row(i * 7919 % 1009 - 500, source, f"Text {i}") for i, source in enumerate(SOURCES)
]
EDGE_CASE_ROWS = [
    row(2000, "x", None, None),
    row(2001, "x", ""),
    row(2002, "x", "-"),
    row(2**62, "x", prose(1, 200_000) + "é"),
]
DUPLICATE_ID_ROWS = [
    row(None, "y", "no id"),
    row(None, "y", "none either"),
    *[row(3000, "y", "copy")] * 3,
    row(3000, "y", "other"),
]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    manifest_dir = tmp_path_factory.mktemp("merkle") / "manifest"
    Manifest.build(
        table(spark, ROWS + EDGE_CASE_ROWS + DUPLICATE_ID_ROWS),
        TreeShape(fanout=3, stride=2),
    ).save(manifest_dir)
    return manifest_dir


def test_root_matches_hand_computed_hash(spark):
    first_leaf = plain.sha256_hex("1:11:a2:en1:12:é")
    second_leaf = plain.sha256_hex("1:2----")
    manifest = Manifest.build(
        table(spark, [row(1, "a", "é"), row(2, None, None, None)])
    )
    assert manifest.root == plain.sha256_hex(second_leaf + first_leaf)


def test_audit_matches_reference_and_flags_only_changed_rows(spark):
    # Simulated tampering: change the letter case, replace an empty text with null, and change the source.
    changes = {
        ROWS[20]["doc_id"]: {"text": "text 20"},
        2001: {"text": None},
        2002: {"source": "a"},
    }
    audited_rows = [
        {**original, **changes.get(original["doc_id"], {})}
        for original in ROWS + EDGE_CASE_ROWS
    ]
    expected = list(plain.audit(ROWS + EDGE_CASE_ROWS, audited_rows))
    assert_same_rows(
        audit_against(table(spark, ROWS + EDGE_CASE_ROWS), table(spark, audited_rows)),
        expected,
    )
    assert {record[0] for record in expected if not record[-1]} == set(changes)


def test_stores_every_second_level_and_regenerates_all_proofs(spark, saved, configure):
    configure({BROADCAST_LIMIT_SETTING: 0})
    level_dfs = [
        spark.read.parquet(str(path)) for path in sorted((saved / "rows").iterdir())
    ]
    assert [level_df.where("tree = '+a'").count() for level_df in level_dfs] == [
        257,
        29,
        4,
        1,
    ]
    assert_same_rows(
        collect_proofs(Manifest.load(spark, saved).proofs()),
        plain.build_merkle_proofs(ROWS + EDGE_CASE_ROWS + DUPLICATE_ID_ROWS, 3),
    )


def test_returns_proofs_for_requested_ids(spark, saved):
    requested_ids = [ROWS[0]["doc_id"], ROWS[200]["doc_id"], 3000]
    ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [*requested_ids, *requested_ids, 9999, None]],
        "doc_id bigint",
    )
    expected = [
        proof
        for proof in plain.build_merkle_proofs(
            ROWS + EDGE_CASE_ROWS + DUPLICATE_ID_ROWS, 3
        )
        if proof[0] in requested_ids
    ]
    assert_same_rows(
        collect_proofs(Manifest.load(spark, saved).proofs(ids_df)), expected
    )


def test_verify_accepts_duplicate_ids_and_rejects_unknown_rows(spark, saved):
    unknown_rows = [
        row(3000, "y", "forged"),
        row(9999, "y", "copy"),
        row(None, "y", "forged"),
    ]
    result_df = Manifest.load(spark, saved).verify(
        table(spark, DUPLICATE_ID_ROWS + unknown_rows)
    )
    expected = [(record["doc_id"], True, True) for record in DUPLICATE_ID_ROWS]
    expected += [(3000, True, False), (9999, False, False), (None, False, False)]
    assert_same_rows(
        result_df.selectExpr("doc_id", "leaf IS NOT NULL", "verified"), expected
    )


def make_proofs_df(spark, rows):
    fields = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    df = spark.createDataFrame(
        rows, f"{fields}, proof array<struct<before: string, after: string>>"
    )
    return df.coalesce(2).withColumns(
        {name: lit("extra") for name in ("step", "node", "verified", "root")}
    )


def test_verifies_proofs_against_root_without_manifest(spark):
    rows = ROWS[:40] + EDGE_CASE_ROWS
    reference_proofs = plain.build_merkle_proofs(rows)
    root = reference_proofs[0][3]
    proofs = {doc_id: proof for doc_id, *_, proof in reference_proofs}
    valid_rows = [
        {**record, "proof": proofs[record["doc_id"]]} for record in rows + rows[:1]
    ]
    # Simulated corruption of the text or the proof.
    corruptions = [
        {"text": "other"},
        {"proof": None},
        {"proof": []},
        {"proof": [None]},
        {"proof": [(None, "")]},
    ]
    proofs_df = make_proofs_df(
        spark,
        valid_rows + [{**valid_rows[0], **corruption} for corruption in corruptions],
    )
    expected = [(record["doc_id"], True) for record in valid_rows] + [
        (valid_rows[0]["doc_id"], False)
    ] * len(corruptions)
    assert_same_rows(verify_proofs(proofs_df, root), expected)
    assert verify_proofs(proofs_df, None).where("verified").isEmpty()


def test_rejects_forged_proof_that_uses_leaf_as_internal_node(spark):
    # Simulated second-preimage attack: a committed row's text is the leaf hash of a forged row.
    forged_row = row(2, "a", "never committed")
    committed_row = row(1, "a", plain.leaf(forged_row))
    root = plain.leaf(committed_row)
    proof = [("1:11:a2:en2:6464:", "")]
    assert plain.compute_root_from_proof(plain.leaf(forged_row), proof) == root
    assert_same_rows(
        verify_proofs(make_proofs_df(spark, [{**forged_row, "proof": proof}]), root),
        [(2, False)],
    )


def test_version_diff_traverses_only_changed_subtrees(spark, saved, configure):
    configure({BROADCAST_LIMIT_SETTING: 0})
    edited_row = {**ROWS[100], "text": None}
    moved_row = {**EDGE_CASE_ROWS[1], "source": "new"}
    rows = [
        *ROWS[:100],
        edited_row,
        *ROWS[101:],
        EDGE_CASE_ROWS[0],
        moved_row,
        EDGE_CASE_ROWS[3],
        *DUPLICATE_ID_ROWS[1:],
        DUPLICATE_ID_ROWS[2],
        row(4000, "y", ""),
    ]
    old_manifest = Manifest.load(spark, saved)
    new_manifest = Manifest.build(table(spark, rows), TreeShape(fanout=3, stride=2))
    expected = [
        (edited_row["doc_id"], 1, 1, "changed"),
        (2001, 1, 1, "changed"),
        (2002, 0, 1, "removed"),
    ]
    expected += [(None, 0, 1, "removed"), (3000, 1, 0, "added"), (4000, 1, 0, "added")]
    assert_same_rows(new_manifest.changes_since(old_manifest), expected)
    assert (
        new_manifest._rows.leaves_unlike(old_manifest._rows)
        .where("tree = '+a'")
        .count()
        == 9
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()


def test_version_diff_handles_empty_baseline_and_rejects_shape_mismatch(spark, saved):
    empty_manifest = Manifest.build(table(spark, []))
    small_manifest = Manifest.build(table(spark, DUPLICATE_ID_ROWS))
    assert_same_rows(
        small_manifest.changes_since(empty_manifest),
        [(None, 2, 0, "added"), (3000, 4, 0, "added")],
    )
    with pytest.raises(ValueError, match="Cannot compare"):
        small_manifest.changes_since(Manifest.load(spark, saved))


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    leaf_hash = plain.leaf(ROWS[0])
    assert collect_proofs(Manifest.build(table(spark, ROWS[:1])).proofs()) == [
        (ROWS[0]["doc_id"], leaf_hash, leaf_hash, leaf_hash, [])
    ]
    empty_manifest = Manifest.build(table(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(table(spark, ROWS[:1])).first().verified is False
    )


@pytest.mark.parametrize("settings", [{"fanout": 1}, {"stride": 0}])
def test_rejects_invalid_tree_shapes(settings):
    with pytest.raises(ValueError):
        TreeShape(**settings)


def test_ranks_tied_rows_across_partitions(spark):
    rows = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'cold', 'hot') AS tree", "IF(id % 3 = 1, NULL, id) AS id"
    )
    ranked_df = rank_within_group(rows, "tree", "id").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    agg_exprs = "count(DISTINCT position)", "max(position)", "count(DISTINCT task) > 1"
    assert tuple(ranked_df.where("id IS NULL").selectExpr(*agg_exprs).first()) == (
        100_000,
        99_999,
        True,
    )
    assert ranked_df.where("position = id DIV 3 + total - 100000").count() == 200_000
