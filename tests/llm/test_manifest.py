"""The Merkle manifest against a plain build of the same trees, on made-up rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from replenish.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs(nodes: list, size: int = 3) -> list[list]:
    return [nodes[i : i + size] for i in range(0, len(nodes), size)]


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings, as texts before and after it."""
    proofs: list[list] = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for run in runs(nodes):
            for place, (_, below) in enumerate(run):
                texts = [node for node, _ in run]
                for i in below:
                    proofs[i].append(("".join(texts[:place]), "".join(texts[place + 1 :])))
            above.append((sha("".join(n for n, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], proofs


def document_leaf(doc: tuple) -> str:
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc]
    return sha("".join(fields))


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 28, 100])
def test_nodes_lie_where_their_subtrees_end(leaves):
    levels = manifest.height(leaves)
    log = manifest.append_log([str(i) for i in range(leaves)], levels)
    nodes = [str(i) for i in range(leaves)]
    for level in range(levels + 1):
        places = [int(manifest.position(level, manifest.np.array(i), leaves, levels)) for i in range(len(nodes))]
        assert [log[p] for p in places] == nodes
        nodes = [sha("".join(run)) for run in runs(nodes)]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_a_plain_build(spark, scratch, levels):
    """Small blocks make logs over logs; the result doesn't depend on the block size."""
    sources = ["b", None, "é", "a", "b", "", "b"]
    docs = [(i, sources[i * i % 7], "en", i if i % 5 else None, f"text {i}\nend" if i % 4 else "x") for i in range(90)]
    docs += [(200, "solo", None, 0, None), (201, "b", "en", 9, ""), (201, "b", "en", 9, ""), (201, "b", "en", 9, "\n" * 90_000)]
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars int, text string")
    table.selectExpr("*", "1 index", "'x' node", "2 tree").write.parquet(f"{scratch}/documents.parquet")

    groups = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    expected, subroots, own = [], [], []
    for group in groups:
        rows = sorted((d[0], document_leaf(d), d) for d in docs if d[1] == group)
        subroot, proofs = tree([leaf for _, leaf, _ in rows])
        subroots.append(subroot)
        own.append((rows, proofs))
    root, upper = tree(subroots)
    for (rows, proofs), subroot, above in zip(own, subroots, upper, strict=True):
        for (doc_id, leaf, doc), proof in zip(rows, proofs, strict=True):
            path = proof + above
            node = leaf
            if zlib.crc32(str(doc_id).encode()) % 2 == 0 and doc[4] is not None:
                node = document_leaf((*doc[:4], doc[4].replace("\n", "")))
            for before, after in path:
                node = sha(before + node + after)
            digest = sha("".join(b + a for b, a in path))
            expected.append((doc_id, leaf, subroot, root, digest, node, node == root))
    found = manifest.manifest_proofs(spark, scratch, block_levels=levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_manifest_of_one_and_of_no_record(spark):
    one = spark.createDataFrame([(None, 5, "leaf", "kept")], "tree string, key long, node string, more string")
    found = manifest.build_manifest(one)
    row = found.proofs.first()
    assert found.root == row["subroot"] == "leaf" and row["siblings"] == [] and row["more"] == "kept"
    none = manifest.build_manifest(one.limit(0))
    assert none.root is None and none.proofs.count() == 0
