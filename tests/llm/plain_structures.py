"""Single-machine reference implementations of Merkle trees, piecewise hashes and tries."""

import hashlib
import zlib
from collections import defaultdict
from itertools import count

from nearmark.llm.fingerprints import BASE64_ALPHABET

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = (row[name] for name in FIELDS)
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, fanout):
    """The top of a tree, and the (before, after) siblings of each of its leaves level by level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            sha256_hex("".join(nodes[start : start + fanout]))
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def build_merkle_proofs(rows, fanout=16):
    """Return (doc_id, leaf, subroot, root, proof) for every row."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf(row))
    ):
        rows_by_source[
            row["source"] is not None, (row["source"] or "").encode()
        ].append(row)
    groups = [rows_by_source[source] for source in sorted(rows_by_source)]
    subtrees = [
        build_merkle_tree([leaf(row) for row in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row["doc_id"], leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(node, proof):
    for left, right in proof:
        node = sha256_hex(left + node + right)
    return node


def audit(rows, claimed_rows):
    """Yield the expected rows of ``summaries.audit_against``, assuming unique doc_ids."""
    claimed_leaves = {row["doc_id"]: leaf(row) for row in claimed_rows}
    for doc_id, leaf_hash, subroot, root, proof in build_merkle_proofs(rows):
        computed_root = compute_root_from_proof(claimed_leaves[doc_id], proof)
        yield doc_id, leaf_hash, subroot, root, sha256_hex(
            "".join(left + right for left, right in proof)
        ), computed_root, computed_root == root


def _rolling_hashes(data):
    """Yield the SplitMix64 hash of a sliding seven-byte window whose newest byte is the most significant."""
    window = 0
    for byte in data:
        window = window >> 8 | byte << 48
        state = (window + 0x9E3779B97F4A7C15) % 2**64
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        state = (state ^ state >> 27) * 0x94D049BB133111EB % 2**64
        yield state ^ state >> 31


def _signature(data, hashes, block_size):
    signature, start = "", 0
    for end, rolling_hash in enumerate(hashes, 1):
        if (
            rolling_hash % block_size == block_size - 1
            or end - start == 4 * block_size
            or end == len(data)
        ):
            signature = signature + BASE64_ALPHABET[zlib.crc32(data[start:end]) % 64]
            start = end
    return signature


def fingerprint(text):
    data = (text or "").encode()
    hashes = list(_rolling_hashes(data))
    block_size = next(
        2**level for level in count() if len(_signature(data, hashes, 2**level)) <= 64
    )
    return f"{block_size}:{_signature(data, hashes, block_size)}:{_signature(data, hashes, 2 * block_size)}"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def likeness(*fingerprints):
    parts = (text.split(":") for text in fingerprints)
    left, right = (
        {int(size): fine, 2 * int(size): coarse} for size, fine, coarse in parts
    )
    size = min(left.keys() & right.keys(), default=None)
    return (
        1
        - edit_distance(left[size], right[size])
        / max(len(left[size]), len(right[size]), 1)
        if size
        else 0.0
    )


def trie(conversations):
    """Return the expected rows of ``summaries.describe_trie`` for a dict of conv_id to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)
    leaf_counts, chars_saved, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        chars_saved[node] = sum(chars_saved[child] for child in child_nodes) + (
            len(ids) - 1
        ) * len(node[-1][1] if node else "")
        terminal_ids_hash = sha256_hex(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(node)
            )
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                chars_saved[node],
                terminal_ids_hash,
            )
        )
    return rows


def look_up_prefixes(stored, queries):
    """Yield the expected rows of ``PrefixTrie.look_up`` by comparing every prefix with every stored conversation."""

    def count_chars(turns):
        return sum(len(text) for _, text in turns)

    for conv_id, turns in queries.items():
        depths = reversed(range(len(turns) + 1))
        matches = (
            (depth, key)
            for depth in depths
            for key in sorted(stored)
            if stored[key][:depth] == turns[:depth]
        )
        depth, match_id = next(matches, (0, None))
        yield conv_id, len(turns), count_chars(turns), depth, count_chars(
            turns[:depth]
        ), match_id
