"""Proofs of the dataset manifest against a plain tree built in one process."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from augur.llm import merkle
from tests.conftest import ODD


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int = 2) -> tuple[str, list[list[str]]]:
    """The top, and the siblings of every leaf from below."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            a = i // fanout * fanout
            path += [x for j, x in enumerate(nodes[a:a + fanout], a) if j != i]
        nodes = [h(*nodes[a:a + fanout]) for a in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], paths


def plain_manifest(rows: list[tuple], fanout: int = 2) -> set[tuple]:
    """(key, leaf, subroot, root, proof digest) of rows (key, group, leaf)."""
    groups = {}
    for key, group, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: plain_tree([leaf for _, leaf in groups[g]], fanout) for g in order}
    root, above = plain_tree([below[g][0] for g in order], fanout)
    return sorted((key is not None, key or 0, leaf, below[g][0], root, h(*path, *rest))
                  for g, rest in zip(order, above) for (key, leaf), path in zip(groups[g], below[g][1]))


def result(found) -> list[tuple]:
    return sorted((r.k is not None, r.k or 0, r.leaf, r.subroot, r.root, r.proof) for r in found.select(
        "k", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof")).collect())


@pytest.mark.parametrize("digits, fanout", [(2, 2), (3, 3)])
def test_manifest_matches_plain_trees(spark, monkeypatch, digits, fanout):
    monkeypatch.setattr(merkle, "BLOCK_DIGITS", digits)
    rows = [(i * 7 % 101, "b", h(str(i))) for i in range(45)]
    rows += [(1, "a", h("x")), (1, "a", h("x")), (1, "a", h("y")), (None, "a", h("z")), (5, None, h("n")), (6, "é", h("e"))]
    table = spark.createDataFrame(rows, "k long, size string, leaf string").withColumn("path", F.lit(1)).repartition(5)
    found = merkle.manifest(table, "k", "leaf", "size", fanout=fanout)
    assert result(found) == plain_manifest(rows, fanout)
    assert found.where(merkle.fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_empty_table(spark):
    none = spark.createDataFrame([], "k long, g string, leaf string")
    assert merkle.manifest(none, "k", "leaf", "g").collect() == []


def test_changed_documents_fail(spark):
    docs = spark.read.parquet(f"{ODD}/documents.parquet").collect()

    def write(v) -> str:
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def leaf(d, more=0) -> str:
        n = None if d.n_chars is None else d.n_chars + more
        return h(*map(write, (d.doc_id, d.source, d.lang, n, d.text)))

    found = merkle.document_proofs(spark, ODD).collect()
    want = plain_manifest([(d.doc_id, d.lang, leaf(d)) for d in docs])
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == want
    changed = {leaf(d) for d in docs
               if d.doc_id is not None and d.n_chars is not None and zlib.crc32(str(d.doc_id).encode()) % 7 == 0}
    assert changed and {r.leaf for r in found if not r.verified} == changed
