"""Single-machine, in-memory reference implementations of the file jobs, used to compute expected results."""

import hashlib
import json
import re
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

DTYPES = {
    "fvecs": "<f4",
    "bvecs": "u1",
    "ivecs": "<i4",
    "fbin": "<f4",
    "i8bin": "i1",
    "ibin": "<i4",
}
OUTPUT_LAYOUTS = {
    "fvecs": "fvecs",
    "bvecs": "bvecs",
    "ivecs": "ivecs",
    "fbin": "fvecs",
    "i8bin": "fvecs",
    "ibin": "ivecs",
}
NUMBER_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)", re.ASCII | re.IGNORECASE
)


def extension(path):
    name = (path or "").rpartition("/")[2]
    return name.rpartition(".")[2].lower() if "." in name else ""


def record(values, layout):
    return (
        struct.pack("<i", len(values))
        + np.asarray(values).astype(DTYPES[layout]).tobytes()
    )


def file_bytes(rows, layout):
    if layout.endswith("vecs"):
        return b"".join(record(row, layout) for row in rows)
    return (
        struct.pack("<II", *np.shape(rows))
        + np.asarray(rows).astype(DTYPES[layout]).tobytes()
    )


def parse_matrix(content, layout, ranged=False):
    """Parse file content into a matrix, or return None if it is missing or invalid."""
    if (
        layout not in DTYPES
        or content is None
        or len(content) < (4 if layout.endswith("vecs") else 8)
    ):
        return None
    dtype = np.dtype(DTYPES[layout])
    if layout.endswith("vecs"):
        (dim,) = struct.unpack_from("<i", content)
        stride = 4 + dim * dtype.itemsize
        if dim < 1 or len(content) % stride:
            return None
        return np.array(
            [
                np.frombuffer(content, dtype, dim, start + 4)
                for start in range(0, len(content), stride)
            ]
        )
    n_declared, dim = struct.unpack_from("<II", content)
    n_rows = min(n_declared, (len(content) - 8) // (dim * dtype.itemsize)) if dim else 0
    if n_rows < 1 or (n_rows < n_declared and not ranged):
        return None
    return np.frombuffer(content, dtype, n_rows * dim, 8).reshape(n_rows, dim)


def read_file_bytes(path):
    """Read the bytes of an output file, concatenating its parts if it is sharded."""
    path = Path(path)
    if not path.is_dir():
        return path.read_bytes()
    generation = path / json.loads((path / "_MANIFEST").read_text())["generation"]
    return b"".join(part.read_bytes() for part in sorted(generation.glob("part-*")))


def read_file(path):
    return parse_matrix(read_file_bytes(path), extension(str(path)))


def md5(content):
    return hashlib.md5(content).hexdigest()


def drawn(ids, size, seed=42):
    return sorted(sorted(ids, key=lambda value: md5(f"{seed}:{value}".encode()))[:size])


def squared_distances(base, query):
    """Compute squared L2 distances, summing left to right. Non-finite components give an infinite distance."""
    with np.errstate(invalid="ignore"):
        dists = np.cumsum(
            (np.asarray(base, np.float64) - np.asarray(query, np.float64)) ** 2, axis=1
        )[:, -1]
    return np.where(np.isfinite(dists), dists, np.inf)


def neighbors(base, queries, k=100):
    """Yield ``(query index, rank, base index, distance)`` for each query's top k, skipping non-finite vectors."""
    for query_id, query in enumerate(queries):
        dists = squared_distances(base, query)
        nearest = [
            row
            for row in np.argsort(dists, kind="stable")[:k].tolist()
            if dists[row] < np.inf
        ]
        for rank, row in enumerate(nearest, 1):
            yield query_id, rank, row, float(dists[row])


def top_k_rows(base, query, k, metric):
    base = base.astype(np.float64)
    query = query.astype(np.float64)
    with np.errstate(all="ignore"):
        products = (base * query).sum(axis=1)
        norms = np.linalg.norm(base, axis=1) * np.linalg.norm(query)
        scores = {
            "l2": squared_distances(base, query),
            "ip": -products,
            "cosine": -products / norms,
        }[metric]
    return set(
        [row for row in np.argsort(scores, kind="stable") if np.isfinite(scores[row])][
            :k
        ]
    )


def compute_holdout_neighbors(vectors, labels, num_queries):
    size = 1000 if num_queries is None else num_queries
    if vectors is None or not 1 <= size < len(vectors):
        return None
    query_ids = drawn(range(len(vectors)), size)
    base_ids = sorted(set(range(len(vectors))) - set(query_ids))
    pairs = [
        (*pair, labels[query_ids[pair[0]]], labels[base_ids[pair[2]]])
        for pair in neighbors(vectors[base_ids], vectors[query_ids])
    ]
    return {"base": vectors[base_ids], "query": vectors[query_ids], "rows": pairs}


class Tables:
    """In-memory view of a folder of input tables. Methods named after a job return its expected rows."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.listing = {row["file_path"]: row for row in self.rows("stored_files")}
        blocks = self._ordered("file_blocks", "file_path", "block_no", "payload")
        self.contents = {path: b"".join(blocks[path].values()) for path in self.listing}
        self.lines = self._ordered("text_lines", "file_path", "line_no", "line_text")
        self.recipes = {row["dataset"]: row for row in self.rows("recipes")}
        self.sets = {row["dataset"]: row for row in self.rows("vector_sets")}

    def rows(self, table):
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def _ordered(
        self, table, group_col, order_col, value_col, predicate=lambda row: True
    ):
        groups = defaultdict(dict)
        for row in sorted(
            filter(predicate, self.rows(table)), key=lambda row: row[order_col]
        ):
            groups[row[group_col]][row[order_col]] = row[value_col]
        return groups

    def usable(self, role):
        """Return each dataset's valid vectors as ``(ids, matrix)``, sorted by id."""

        def is_valid(row):
            vector = row["embedding"]
            dim = self.sets.get(row["dataset"], {}).get("dim")
            return (
                bool(vector)
                and len(vector) == dim
                and None not in vector
                and np.isfinite(vector).all()
            )

        groups = self._ordered(
            f"{role}_vectors",
            "dataset",
            "query_id" if role == "query" else "vec_id",
            "embedding",
            is_valid,
        )
        return {
            name: (np.array(list(rows)), np.array(list(rows.values())))
            for name, rows in groups.items()
        }

    def matrix(self, path, layout=None):
        return parse_matrix(
            self.contents.get(path),
            layout or extension(path),
            self.listing.get(path, {}).get("ranged"),
        )

    def _sound(self, *layouts):
        parsed = (
            (path, self.matrix(path))
            for path in self.listing
            if extension(path) in layouts
        )
        return [(path, rows) for path, rows in parsed if rows is not None]

    def _vectors(self, layout):
        return [
            (path, *row)
            for path, rows in self._sound(layout)
            for row in enumerate(rows.tolist())
        ]

    def scan_fvecs(self):
        return self._vectors("fvecs")

    def convert_fbin(self):
        return self._vectors("fbin")

    def convert_i8bin(self):
        return self._vectors("i8bin")

    def convert_gt_bin(self):
        gt_paths = {recipe["gt_path"] for recipe in self.recipes.values()}
        paths = [
            p
            for p in self.listing
            if extension(p) == "ibin" or (p in gt_paths and extension(p) != "ivecs")
        ]
        parsed = [(path, self.matrix(path, "ibin")) for path in paths]
        return [
            (path, *row)
            for path, rows in parsed
            if rows is not None
            for row in enumerate(rows.tolist())
        ]

    def convert_vectors(self):
        result = []
        for path, rows in self._sound("fvecs", "bvecs"):
            layout = "fvecs" if extension(path) == "bvecs" else "bvecs"
            if ((rows >= 0) & (rows <= 255)).all():
                result += [
                    (path, idx, layout, md5(record(row, layout)))
                    for idx, row in enumerate(rows)
                ]
        return result

    def preview_vectors(self):
        result = []
        for path, content in self.contents.items():
            layout, dim = extension(path), int.from_bytes(
                content[:4], "little", signed=True
            )
            if layout in ("fvecs", "bvecs", "ivecs") and dim >= 1:
                record_size = 4 + dim * np.dtype(DTYPES[layout]).itemsize
                for idx in range(min(5, len(content) // record_size)):
                    values = np.frombuffer(
                        content, DTYPES[layout], min(dim, 10), idx * record_size + 4
                    ).tolist()
                    formatted = [
                        f"{value:.4f}" if layout == "fvecs" else str(value)
                        for value in values
                    ]
                    result.append(
                        (path, idx, f"[{', '.join(formatted + ['...'] * (dim > 10))}]")
                    )
        return result

    def _shard_collections(self):
        """Yield ``(folder, [(shard path, row), ...])`` for folders whose shards are valid and share a dtype and dim."""
        folders = defaultdict(list)
        for path in sorted(self.listing):
            if re.fullmatch("shards/[^/]+/[^/]*", path) and extension(path) in (
                "fvecs",
                "bvecs",
            ):
                folders[path.split("/")[1]].append((path, self.matrix(path)))
        for folder, shards in folders.items():
            shapes = {
                None if rows is None else (rows.dtype, rows.shape[1])
                for _, rows in shards
            }
            if len(shapes) == 1 and None not in shapes:
                yield folder, [(path, row) for path, rows in shards for row in rows]

    def scan_shard_folders(self):
        return [
            (folder, idx, path, row.tolist())
            for folder, rows in self._shard_collections()
            for idx, (path, row) in enumerate(rows)
        ]

    def join_shard_files(self):
        return [
            (folder, idx, idx * len(data), md5(data))
            for folder, rows in self._shard_collections()
            for idx, data in enumerate(
                record(row, extension(path)) for path, row in rows
            )
        ]

    def repeat_published_draw(self):
        result = []
        for name, recipe in self.recipes.items():
            rows, layout = self.matrix(recipe["base_path"]), extension(
                recipe["base_path"]
            )
            size = 1000 if recipe["num_queries"] is None else recipe["num_queries"]
            if (
                recipe["flow"] == "corpus"
                and layout in ("fvecs", "bvecs")
                and rows is not None
                and 0 < size < len(rows)
            ):
                query_ids = set(
                    np.random.default_rng(42)
                    .choice(len(rows), size, replace=False)
                    .tolist()
                )
                for role, ids in (
                    ("query", query_ids),
                    ("base", set(range(len(rows))) - query_ids),
                ):
                    result += [
                        (name, role, new, old, md5(record(rows[old], layout)))
                        for new, old in enumerate(sorted(ids))
                    ]
        return result

    def verify_catalog(self):
        recipes = (
            recipe
            for recipe in self.recipes.values()
            if recipe["flow"] in ("split", "corpus", "published")
        )
        return [
            (recipe["dataset"], *self._listed_findings(recipe)) for recipe in recipes
        ]

    def _listed_findings(self, recipe):
        exists = {
            role: recipe[f"{role}_path"] in self.listing
            for role in ("base", "query", "gt")
        }
        base = self.matrix(recipe["base_path"])
        query = self.matrix(recipe["query_path"])
        gt = self.matrix(
            recipe["gt_path"],
            "ivecs" if extension(recipe["gt_path"]) == "ivecs" else "ibin",
        )
        (n_base, dim), (n_query, query_dim), (n_gt, depth) = (
            getattr(rows, "shape", (None, None)) for rows in (base, query, gt)
        )
        checks = {
            "base_missing": not exists["base"],
            **{
                f"{role}_corrupt": exists[role] and rows is None
                for role, rows in zip(exists, (base, query, gt))
            },
            "dim_mismatch": dim and query_dim and dim != query_dim,
            "gt_rows": n_query and n_gt and n_query != n_gt,
            "gt_id_too_big": dim and depth and gt.max() >= n_base,
            "gt_id_negative": dim and depth and gt.min() < 0,
        }
        errors = [error for error, failed in checks.items() if failed]
        warnings = [f"{role}_missing" for role in ("query", "gt") if not exists[role]]
        return (
            dim,
            n_base,
            n_query,
            depth,
            errors,
            warnings,
            "FAIL" if errors else "WARN" if warnings else "OK",
        )

    @staticmethod
    def _records(name, ids, rows, layout):
        records = [record(row, layout) for row in rows]
        return [
            (name, idx, int(ids[idx]), idx * len(data), md5(data))
            for idx, data in enumerate(records)
        ]

    def write_fvecs(self):
        return [
            row
            for name, (ids, rows) in self.usable("base").items()
            for row in self._records(name, ids, rows, "fvecs")
        ]

    def write_bvecs(self):
        result = []
        for name, (ids, rows) in self.usable("base").items():
            is_uint8 = ((rows >= 0) & (rows <= 255)).all(axis=1) & (
                self.sets[name]["elem_type"] == "uint8"
            )
            result += self._records(name, ids[is_uint8], rows[is_uint8], "bvecs")
        return result

    def write_ivecs(self):
        result = []
        suites = self._ordered(
            "neighbor_lists",
            "suite",
            "query_id",
            "neighbor_ids",
            lambda row: row["origin"] == "published",
        )
        for suite, lists in suites.items():
            rows = [
                ([-1 if value is None else value for value in ids or []] + [-1] * 100)[
                    :100
                ]
                for ids in lists.values()
            ]
            if -(2**31) <= np.min(rows) and np.max(rows) < 2**31:
                result += self._records(suite, list(lists), rows, "ivecs")
        return result

    def _words(self, path, has_header, limit):
        lines = [line.split() for line in self.lines.get(path, {}).values()]
        if not has_header:
            dim, limit = (
                next((len(tokens) - 1 for tokens in lines if len(tokens) >= 3), None),
                None,
            )
        elif (
            lines
            and len(lines[0]) >= 2
            and all(re.fullmatch(r"\+?0*[1-9][0-9]*", token) for token in lines[0][:2])
        ):
            count, dim = map(int, lines.pop(0)[:2])
            limit = count if limit is None else max(0, min(count, limit))
        else:
            return [], None
        valid_lines = [
            tokens
            for tokens in lines
            if len(tokens) - 1 == dim and all(map(NUMBER_PATTERN.fullmatch, tokens[1:]))
        ][:limit]
        with np.errstate(over="ignore"):
            return [tokens[0] for tokens in valid_lines], np.array(
                [list(map(float, tokens[1:])) for tokens in valid_lines], np.float32
            )

    def _source(self, recipe, role):
        path = recipe["gt_path" if role == "groundtruth" else f"{role}_path"]
        layout = (
            "ibin"
            if role == "groundtruth" and extension(path) != "ivecs"
            else extension(path)
        )
        return path, layout, self.matrix(path, layout)

    def _imported(self, recipe, roles):
        roles = [
            role
            for role in roles
            if role != "learn" or recipe["learn_path"] is not None
        ]
        limits = {"base": recipe["num_vectors"], "query": recipe["num_queries"]}
        matrices = {role: self._source(recipe, role)[2] for role in roles}
        if any(rows is None for rows in matrices.values()) or any(
            limit is not None and limit < 1 for limit in limits.values()
        ):
            return None
        return {role: rows[: limits.get(role)] for role, rows in matrices.items()}

    def _published(self, recipe):
        matrices = self._imported(recipe, ["base", "query", "learn", "groundtruth"])
        rows = []
        for role, vectors in (matrices or {}).items():
            path, layout, _ = self._source(recipe, role)
            content = (
                self.contents[path]
                if layout == OUTPUT_LAYOUTS[layout]
                else file_bytes(vectors, OUTPUT_LAYOUTS[layout])
            )
            size = len(record(vectors[0], OUTPUT_LAYOUTS[layout]))
            rows += [
                (
                    role,
                    i,
                    OUTPUT_LAYOUTS[layout],
                    md5(content[i * size : (i + 1) * size]),
                )
                for i in range(len(vectors))
            ]
        return matrices and {**matrices, "rows": rows}

    @staticmethod
    def _searched(matrices):
        if not matrices or any(rows is None for rows in matrices.values()):
            return None
        if matrices["base"].shape[1] != matrices["query"].shape[1]:
            return None
        return {
            **matrices,
            "rows": list(neighbors(matrices["base"], matrices["query"])),
        }

    def _subset(self, recipe):
        parent = self.recipes.get(recipe["parent"])
        size = recipe["num_vectors"]
        if parent is None or parent["flow"] != "published" or size is None or size < 1:
            return None
        matrices = self._imported(parent, ["base", "query", "learn"]) or {}
        return self._searched(
            {
                role: rows if role == "query" else rows[:size]
                for role, rows in matrices.items()
            }
        )

    def built(self, name):
        """Return a recipe's matrices keyed by role plus its result ``rows``, or None if the build fails."""
        recipe = self.recipes[name]

        def load_vectors(role):
            _, layout, rows = self._source(recipe, role)
            return rows if layout in ("fvecs", "bvecs") else None

        match recipe["flow"]:
            case "split":
                return self._searched(
                    {"base": load_vectors("base"), "query": load_vectors("query")}
                )
            case "corpus":
                return compute_holdout_neighbors(
                    load_vectors("base"), range(2**31), recipe["num_queries"]
                )
            case "headed_text" | "plain_text" as flow:
                words, rows = self._words(
                    recipe["base_path"], flow == "headed_text", recipe["num_vectors"]
                )
                return compute_holdout_neighbors(rows, words, recipe["num_queries"])
            case "published":
                return self._published(recipe)
            case "subset":
                return self._subset(recipe)
        return None

    def _flow(self, flow):
        names = [
            name for name, recipe in self.recipes.items() if recipe["flow"] == flow
        ]
        return [
            (name, *row)
            for name in names
            for row in (self.built(name) or {"rows": []})["rows"]
        ]

    def build_from_split(self):
        return self._flow("split")

    def build_from_corpus(self):
        return self._flow("corpus")

    def build_from_headed_text(self):
        return self._flow("headed_text")

    def build_from_plain_text(self):
        return self._flow("plain_text")

    def build_from_published(self):
        return self._flow("published")

    def build_subset(self):
        return self._flow("subset")

    def build_all_datasets(self):
        result = []
        for name in self.recipes:
            if dataset := self.built(name):
                n_learn = len(dataset["learn"]) if "learn" in dataset else None
                depth = (
                    dataset["groundtruth"].shape[1] if "groundtruth" in dataset else 100
                )
                result.append(
                    (
                        name,
                        "built",
                        dataset["base"].shape[1],
                        len(dataset["base"]),
                        len(dataset["query"]),
                        n_learn,
                        depth,
                    )
                )
            else:
                result.append((name, "failed", None, None, None, None, None))
        return result

    def check_published_ground_truth(self):
        result = []
        for name, recipe in self.recipes.items():
            if recipe["flow"] == "published" and (dataset := self.built(name)):
                n_base = len(dataset["base"])
                n_query = len(dataset["query"])
                gt = dataset["groundtruth"]
                n_out_of_range = int(((gt < 0) | (gt >= n_base)).any(axis=1).sum())
                result.append(
                    (
                        name,
                        n_base,
                        n_query,
                        len(gt),
                        n_out_of_range,
                        len(gt) == n_query and not n_out_of_range,
                    )
                )
        return result

    def check_presence(self):
        roles_by_flow = {
            "split": ["base", "query"],
            "corpus": ["base"],
            "published": ["base", "query", "groundtruth", "learn"],
        }
        result = []
        for name, recipe in self.recipes.items():
            if recipe["flow"] in ("headed_text", "plain_text"):
                count = len(self.lines.get(recipe["base_path"], {}))
                result.append(
                    (
                        name,
                        "base",
                        recipe["base_path"],
                        "ok" if count else "missing",
                        count or None,
                    )
                )
            for role in roles_by_flow.get(recipe["flow"], []):
                path, _, rows = self._source(recipe, role)
                status = (
                    "missing"
                    if path not in self.listing
                    else "corrupt" if rows is None else "ok"
                )
                if role != "learn" or path is not None:
                    result.append(
                        (name, role, path, status, None if rows is None else len(rows))
                    )
        return result

    def datasets(self):
        """Yield the name and the base, query and ground-truth paths of each dataset under ``datasets/``."""
        base_paths = {}
        for path in sorted(
            self.listing, key=lambda path: (path.endswith("bvecs"), path)
        ):
            match = re.fullmatch(r"datasets/([^/.][^/]*)/[^/]*_base\.[fb]vecs", path)
            if match and match[1] != "__pycache__":
                base_paths.setdefault(match[1], path)
        for name, base in base_paths.items():
            stem = base[: -len("base.fvecs")]
            candidates = [f"{stem}query.{extension(base)}", f"{stem}query.fvecs"], [
                f"{stem}groundtruth.ivecs"
            ]
            yield name, base, *(
                next((path for path in paths if path in self.listing), None)
                for paths in candidates
            )

    def load_vector_store(self):
        result = []
        for name, base, query, _ in self.datasets():
            for role, rows in (
                ("base", self.matrix(base)),
                ("query", self.matrix(query)),
            ):
                if rows is not None:
                    result += [
                        (name, role, idx, rows.dtype.name, row)
                        for idx, row in enumerate(rows.tolist())
                    ]
        return result

    def refresh_ground_truth(self):
        result = []
        for name, base, query, gt in self.datasets():
            dataset = self._searched(
                {"base": self.matrix(base), "query": self.matrix(query)}
            )
            mtimes = [
                self.listing.get(path, {}).get("modified_at")
                for path in (gt, base, query)
            ]
            if dataset and (self.matrix(gt) is None or mtimes[0] < max(mtimes[1:])):
                result += [(name, *row) for row in dataset["rows"]]
        return result

    def _structures(self):
        for name, *paths in self.datasets():
            base, queries, gt = matrices = [self.matrix(path) for path in paths]
            is_invalid = (
                any(path and rows is None for path, rows in zip(paths, matrices))
                or (queries is not None and base.shape[1] != queries.shape[1])
                or (queries is not None and gt is not None and len(gt) != len(queries))
                or (gt is not None and (gt.min() < 0 or gt.max() >= len(base)))
            )
            yield name, (
                "FAIL" if is_invalid else "WARN" if None in paths else "OK"
            ), base, queries, gt

    def publish_datasets(self):
        result = []
        passed = {name for name, status, *_ in self._structures() if status != "FAIL"}
        for name, base, query, gt in self.datasets():
            paths = {
                "base": base,
                "query": query,
                "groundtruth": gt,
                "learn": f"{base[:-10]}learn{base[-6:]}",
            }
            for role, path in paths.items():
                if name in passed and (content := self.contents.get(path)) is not None:
                    result.append(
                        (
                            name,
                            role,
                            path.rpartition("/")[2],
                            len(content),
                            zlib.crc32(content),
                        )
                    )
        return result

    def verify_datasets_audited(self):
        result = []
        for name, status, base, queries, gt in self._structures():
            if status != "OK":
                result.append((name, None, None, status))
                continue
            sample = drawn(range(len(queries)), 20)
            n_passed = sum(
                set(gt[i].tolist())
                == {row[2] for row in neighbors(base, [queries[i]], gt.shape[1])}
                for i in sample
            )
            result.append(
                (
                    name,
                    len(sample),
                    n_passed,
                    "OK" if n_passed == len(sample) else "FAIL",
                )
            )
        return result

    def audit_ground_truth_full(self):
        result = []
        for name, status, base, queries, gt in self._structures():
            for query_id, gt_ids in enumerate(gt.tolist() if status == "OK" else []):
                dists = squared_distances(base, queries[query_id])
                exact_ids = np.argsort(dists, kind="stable")[: len(gt_ids)].tolist()
                gt_dists = dists[gt_ids].tolist()
                is_valid = (
                    len(set(gt_ids)) == len(gt_ids)
                    and sorted(gt_dists) == dists[exact_ids].tolist()
                )
                result.append(
                    (
                        name,
                        query_id,
                        len(set(gt_ids) & set(exact_ids)),
                        set(gt_ids) == set(exact_ids),
                        is_valid,
                        gt_dists == sorted(gt_dists),
                    )
                )
        return result

    def identify_ground_truth_metric(self):
        result = []
        for name, status, base, queries, gt in self._structures():
            if status == "OK":
                query_ids = np.flatnonzero(np.isfinite(queries).all(axis=1))
                recalls = {
                    metric: sum(
                        len(
                            set(gt[i])
                            & top_k_rows(base, queries[i], gt.shape[1], metric)
                        )
                        for i in query_ids
                    )
                    / max(gt[query_ids].size, 1)
                    for metric in ("l2", "ip", "cosine")
                }
                best = [
                    metric
                    for metric, recall in recalls.items()
                    if 0.9 <= recall == max(recalls.values())
                ]
                result += [
                    (
                        name,
                        metric,
                        len(query_ids),
                        recalls[metric],
                        metric in best,
                        [*best, "none"][0],
                    )
                    for metric in recalls
                ]
        return result
