"""Edge-case rows for the input tables. All data is synthetic, including the corrupt records."""

import struct
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np

from tests.brute_force import file_bytes
from tests.making import NOON, make_line_rows, make_stored_file_rows


def _make_collections(rng):
    grid = rng.integers(0, 3, (260, 5))
    zero_heavy = np.where(rng.random((400, 1)) < 0.5, 0.0, rng.normal(size=(400, 3)))
    extreme = np.array(
        [
            [3e38, -3e38],
            [-2e38, 2e38],
            [1e-44, 0],
            [0, 1e-44],
            [0, 0],
            [-0.0, 0],
            [1, 1],
            [2**31, -(2**31)],
        ]
    )
    # Dataset name -> (element type, metric, base vectors, query vectors, learn vectors).
    return {
        "grid": ("uint8", "IP", grid, grid[:4] + 0.5, grid[:90]),
        "crowd": (
            "float32",
            "cosine",
            zero_heavy,
            np.vstack([zero_heavy[:5], -zero_heavy[:2]]),
            zero_heavy[:70],
        ),
        "../up/ä 100%": ("float32", "ip", extreme, extreme[[0, 2, 4]], []),
        "": (
            "uint8",
            None,
            [[0.9], [255], [255.5], [-0.5], [-0.0]],
            [[1]],
            [[1], [1], [2]],
        ),
        "_reports": (
            "float32",
            "l2",
            np.full((130, 2), 0.1),
            [[0.1, 0.1], [5, 5]],
            np.full((9, 2), 0.1),
        ),
        "Single": ("UINT8", "cosine", [[1, 2, 3]], [[1, 2, 3]], [[1, 2, 3]]),
        "only learn": ("float32", "l2", [], [[0] * 6], rng.normal(size=(40, 6))),
    }


def _vectors(rng):
    tables = {
        name: []
        for name in (
            "vector_sets",
            "base_vectors",
            "query_vectors",
            "learn_vectors",
            "candidate_pairs",
        )
    }
    boundary = datetime(2025, 3, 22, tzinfo=UTC)
    timestamps = [
        None,
        boundary,
        boundary - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
        NOON,
    ]
    for name, (element_type, metric, *splits) in _make_collections(rng).items():
        dim = len(splits[1][0])
        tables["vector_sets"].append((name, dim, element_type, metric))
        invalid = [
            None,
            [],
            [1.0] * (dim + 1),
            [None] * dim,
            [nan] * dim,
            [-inf] * dim,
            ([inf, nan, None] * dim)[:dim],
        ]
        step = 2**53 + 1 if name == "crowd" else 37
        for role, vectors in zip(("base", "query", "learn"), splits):
            values = [*invalid[:2], *np.array(vectors, float).tolist(), *invalid[2:]]
            rows = [
                (name, (i - 3) * step, vector, timestamps[i % 5])
                for i, vector in enumerate(values)
            ]
            tables[f"{role}_vectors"] += rows[::-1] + rows[::3]
        candidates = [None, None, -1, 1, 2**63 - 1, *range(-3 * step, 150 * step, step)]
        tables["candidate_pairs"] += [
            (name, query * step, vec_id)
            for query in (-3, -2, 0, 99)
            for vec_id in candidates
        ]
    tables["vector_sets"].append(("no components", 0, "float32", "l2"))
    for name in ("no components", "undeclared"):
        for role in ("base", "query", "learn"):
            tables[f"{role}_vectors"] += [(name, 0, [], NOON), (name, 1, [1.0], NOON)]
        tables["candidate_pairs"] += [(name, 0, 0), (name, 1, 1)]
    tables["candidate_pairs"].append(("only nulls", 0, None))
    tables["embeddings"] = [
        (-3, None),
        (-2, []),
        (-1, [nan] * 64),
        (2**40, [0.0] * 64),
        (2**41, [0.0] * 63),
    ]
    return tables


def _files(rng):
    small = rng.integers(0, 3, (40, 3))
    signed = rng.integers(-128, 128, (12, 3))
    special_floats = np.array(
        [[nan, 0, 0], [0.03125, -0.00001, -0.0], [inf, -inf, 3e38], [1, 1, 1]]
    )
    base = file_bytes(small, "fvecs")
    queries = file_bytes(small[:2], "fvecs")
    contents = {
        "odd/base.fvecs": base,
        "odd/query.BVECS": file_bytes(small[:3], "bvecs"),
        "odd/holes.fvecs": file_bytes(special_floats, "fvecs"),
        "odd/wide.fvecs": file_bytes(rng.random((7, 300)) * 255, "fvecs"),
        "odd/second header.bvecs": struct.pack("<i2Bi2B", 2, 1, 2, -7, 3, 4),
        "odd/negative.fvecs": struct.pack("<i", -1),
        "odd/enormous.ivecs": struct.pack("<ii", 2**31 - 1, 0),
        "odd/signalling.fbin": struct.pack(
            "<5I", 1, 3, 0x7F800001, 0xFFC12345, 0x80000000
        )
        + b"trailing",
        "odd/partial.i8bin": struct.pack("<II", 2**32 - 1, 3)
        + signed.astype("i1").tobytes()
        + b"x",
        "odd/no rows.fbin": struct.pack("<II", 0, 3),
        "odd/no columns.ibin": struct.pack("<II", 3, 0),
        "odd/enormous.fbin": struct.pack("<III", 2**32 - 1, 2**32 - 1, 0),
        "odd/stub.i8bin": b"abcde",
        "odd/ids.fvecs": file_bytes([[1, -1], [2**31 - 1, 1]], "ibin"),
        "odd/ids.ibin": file_bytes(signed, "ibin"),
        "../outside.fbin": file_bytes(small, "fbin"),
        "odd.fvecs/no extension": base,
        "shards/mixed/a.fvecs": base,
        "shards/mixed/b.bvecs": file_bytes(small, "bvecs"),
        "shards/order/\U0001f600.fvecs": base,
        "shards/order/～.FVECS": queries,
        "shards/order/deeper/ignored.fvecs": b"",
        "datasets/holes/_base.fvecs": file_bytes(special_floats, "fvecs"),
        "datasets/holes/_query.fvecs": file_bytes(special_floats, "fvecs"),
        "datasets/holes/_groundtruth.ivecs": file_bytes(
            [[0, 1, 2], [1, 3, 2], [3, 2, 1], [3, 1, 1]], "ivecs"
        ),
        "datasets/deep/x_base_base.bvecs": file_bytes(small[:2], "bvecs"),
        "datasets/deep/x_base_query.fvecs": queries,
        "datasets/deep/x_base_groundtruth.ivecs": file_bytes(
            [[0, 1, 1], [1, 1, 1]], "ivecs"
        ),
        "datasets/a=b%20/a_base.fvecs": base,
        "datasets/a=b%20/a-_base.fvecs": queries,
        "datasets/a=b%20/a-_query.bvecs": file_bytes(small[:2], "bvecs"),
        "datasets/007/b_base.fvecs": base,
        "datasets/007/b_query.fvecs": file_bytes(special_floats, "fvecs"),
    }
    tables = make_stored_file_rows(
        contents,
        ["odd/partial.i8bin"],
        {"datasets/holes/_query.fvecs": NOON + timedelta(microseconds=1)},
    )
    tables["file_blocks"].append(("unlisted.fbin", 0, file_bytes(small, "fbin")))
    return tables


def _make_recipes():
    fvecs_path = "odd/base.fvecs"
    ids_path = "odd/ids.fvecs"
    return [
        ("capitals", "Split", fvecs_path, fvecs_path),
        (
            "../split",
            "split",
            "odd/holes.fvecs",
            "odd/query.BVECS",
            None,
            None,
            None,
            1,
            -5,
        ),
        ("matrix split", "split", "../outside.fbin", fvecs_path),
        ("no paths", "split"),
        ("", "corpus", "odd/holes.fvecs", None, None, None, None, 0, 2),
        ("wide corpus", "corpus", "odd/wide.fvecs", None, None, None, None, None, 6),
        ("no queries", "corpus", fvecs_path, None, None, None, None, None, 0),
        (
            "absurd count",
            "corpus",
            fvecs_path,
            None,
            None,
            None,
            None,
            2**63 - 1,
            -(2**63),
        ),
        (
            "as shipped",
            "published",
            "odd/second header.bvecs",
            "odd/signalling.fbin",
            "odd/ids.ibin",
            ids_path,
        ),
        (
            "partial",
            "published",
            "odd/partial.i8bin",
            fvecs_path,
            fvecs_path,
            ids_path,
            None,
            9,
            4,
        ),
        ("lost truth", "published", fvecs_path, "odd/query.BVECS", None, "odd/absent"),
        (
            "zero queries",
            "published",
            fvecs_path,
            fvecs_path,
            None,
            ids_path,
            None,
            None,
            0,
        ),
        *(
            {
                "dataset": f"{parent} {size}",
                "flow": "subset",
                "parent": parent,
                "num_vectors": size,
            }
            for parent in (
                "partial",
                "lost truth",
                "zero queries",
                "as shipped",
                "../split",
            )
            for size in (None, 5, 20)
        ),
        ("_converted", "headed_text", "odd/words.VEC", None, None, None, None, None, 2),
        ("capped words", "headed_text", "odd/words.VEC", None, None, None, None, 4, 1),
        ("no words", "headed_text", "odd/words.VEC", None, None, None, None, -1, 1),
        ("header as text", "plain_text", "odd/words.VEC", None, None, None, None, 1, 3),
        ("lost text", "plain_text", "odd/absent.txt"),
    ]


def _make_text_lines():
    body = [
        "a 1 2",
        "b 7. .5\x1f",
        "\t3\x855E-1　+2e+0\r",
        "a -NaN +Infinity",
        "huge 1e39 -1e999",
        "zero​width -0 1e-60",
        *(
            f"false 1 {number}"
            for number in (
                "1f",
                "0x1p3",
                "1_0",
                "١",
                ".",
                "e5",
                "1e",
                "infinit",
                "--1",
                "1,5",
            )
        ),
        "two words 3 4",
        "",
        "last 8 9",
        "beyond 1 1",
    ]
    lines_by_path = {
        "odd/words.VEC": ["007 2", *body],
        "odd/words.TXT": ["x", *body],
        "odd/other": body[6:],
        "odd/zero.vec": ["0 2", "a 1 2"],
    }
    return make_line_rows(lines_by_path) * 2


def _make_neighbor_lists():
    ids = [
        None,
        [],
        [None],
        [3, 3, -1, -1],
        [-1, -1],
        [1, None, 2],
        list(range(130)),
        [*range(100), 2**40],
    ]
    dists = [[], None, [nan], [1, 0.5, 2, 3], [0.0, -0.0], [None, 2, 1], [-1], [inf]]
    rows = [
        ("odd/suite", idx - 2, "published", *pair)
        for idx, pair in enumerate(zip(ids, dists))
    ]
    rows += [
        ("odd/suite", idx - 1, "mirror", values and values[::-1], None)
        for idx, values in enumerate(ids[2:] + ids[:3])
    ]
    rows += [
        ("other origin", 0, "Published", [1], None),
        ("nothing wanted", 0, "published", [-1], None),
    ]
    hits = [
        None,
        [],
        [None, (None, 1), (1, None), (-1, 0), (2, nan), (3, -inf)],
        [(5, 0.0), (4, -0.0), (5, -2), (1, 7)],
    ]
    shard_hits = [
        ("odd/suite", query_id, 0, values, None) for query_id, values in enumerate(hits)
    ]
    shard_hits += [
        ("odd/suite", 4, offset, [(i, (i * offset) % 7) for i in range(60)], NOON)
        for offset in (0, 30, 30, 2**40)
    ]
    shard_hits += [("odd/suite", 4, 30, [(59, -1)], NOON + timedelta(days=1))]
    return {"neighbor_lists": rows * 2, "shard_hits": shard_hits}


def _make_hdf5_rows():
    return [
        ("../odd.hdf5", "train", 2**40, [None, 1e300, 0.1]),
        ("../odd.hdf5", "train", -1, [-0.0, -inf, nan]),
        (
            "../odd.hdf5",
            "neighbors",
            0,
            [None, nan, inf, 2.0**31, 2.0**31 - 0.5, -(2.0**31) - 0.5, -1.9],
        ),
        ("ragged.hdf5", "test", 0, [1.0]),
        ("ragged.hdf5", "test", 1, []),
        ("unknown.hdf5", "weights", 0, [1.0]),
    ]


def make_edge_case_rows():
    rng = np.random.default_rng(7)
    other_tables = {
        "recipes": _make_recipes(),
        "text_lines": _make_text_lines(),
        "container_rows": _make_hdf5_rows() * 2,
    }
    return {**_vectors(rng), **_files(rng), **_make_neighbor_lists(), **other_tables}
