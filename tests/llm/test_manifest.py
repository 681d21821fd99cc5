"""Merkle manifests against trees built in plain Python."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from ridegrid.llm import manifest, queries


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """(top digest, siblings before and after each leaf's branch by level)."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k in range(len(leaves)):
            run = at[k] // 16 * 16
            paths[k].append(("".join(nodes[run:at[k]]), "".join(nodes[at[k] + 1:run + 16])))
            at[k] //= 16
        nodes = [digest(*nodes[run:run + 16]) for run in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    """(key, digest, subroot, path) of every row(source, key, digest), and the root."""
    groups = {}
    for source, key, leaf in rows:
        groups.setdefault(source, []).append((key, leaf))
    trees = []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((leaves, *tree([leaf for _, leaf in leaves])))
    root, above = tree([top for _, top, _ in trees])
    return root, Counter((key, leaf, top, tuple(path + upper)) for (leaves, top, paths), upper in zip(trees, above) for (key, leaf), path in zip(leaves, paths))


def check(spark, rows):
    made = manifest.built(spark.createDataFrame(rows, "source string, key bigint, digest string"))
    found = manifest.proofs(made)
    root, leaves = expected(rows)
    assert made.root == root
    assert Counter((r.key, r.digest, r.subroot, tuple(map(tuple, r.path))) for r in found.collect()) == leaves
    assert found.where(manifest.folded(F.col("digest"), F.col("path")) != root).count() == 0


def test_proofs_equal_plain_trees(spark):
    # One source holds most rows; others have one row, a run and one more, or no name.
    sizes = {"hot": 700, None: 17, "": 16, "é": 1, "z": 2} | {f"s{k}": 1 for k in range(14)}
    rows = [(source, 1000 * g + k, digest(str(source), str(k))) for g, (source, n) in enumerate(sizes.items()) for k in range(n)]
    check(spark, [*rows, rows[3], rows[3], (None, None, digest("x")), ("hot", 5, digest("other"))])


def test_small_manifests(spark):
    check(spark, [("a", 1, digest("1"))])
    check(spark, [("a", 2, digest("2")), ("a", 1, digest("1"))])
    check(spark, [("a", 2, digest("2")), ("b", 1, digest("1"))])
    empty = manifest.built(spark.createDataFrame([], "source string, key bigint, digest string"))
    assert empty.root is None and manifest.proofs(empty).collect() == []


def test_altered_documents_are_found(spark, tmp):
    docs = [(k, text, "en", "s", None, "x") for k, text in enumerate(["Abc É", "plain", None, "", "LONG " * 100000] * 8)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint, root string").write.parquet(f"{tmp}/documents.parquet")
    found = queries.manifest_proofs(spark, tmp).collect()
    altered = {r.doc_id for r in found if not r.verified}
    assert len(found) == 40 and altered and all(docs[k][1] not in (None, "", "plain") for k in altered)
    assert {r.leaf for r in found if r.doc_id == 0} == {digest("1:0", "1:s", "2:en", "-", "6:Abc É")}
