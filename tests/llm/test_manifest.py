"""Merkle manifests, against a tree built level by level, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from gridlens.llm.manifest import checked_copy, checked_documents

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, at int, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and the siblings of every leaf from the bottom up."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, i in zip(siblings, place, strict=True):
            own += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        place = [i // 2 for i in place]
    return nodes[0], siblings


def rows() -> list[tuple]:
    sizes = {None: 1, "": 2, "de": 37, "en": 8, "fr": 17, "é": 1}
    texts = [None, "", "é", "long " * 2000]
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [(i, lang, texts[i % 4], 1, "x") for i, lang in enumerate(langs)]


@pytest.mark.parametrize("block_levels", [1, 3, 12])
def test_manifest_equals_a_plain_tree(spark, block_levels):
    data = rows()
    table = spark.createDataFrame(data[::-1], SCHEMA)
    # every fifth row of the copy is changed, and one is missing
    changed = [(*r[:2], f"{r[2]}!", *r[3:]) if i % 5 == 0 else r for i, r in enumerate(data)][:-1]
    found = checked_copy(table, spark.createDataFrame(changed, SCHEMA), COLUMNS, "doc_id", "lang", block_levels).collect()
    groups = {lang: tree([leaf(r) for r in data if r[1] == lang]) for lang in [None, "", "de", "en", "fr", "é"]}
    root, above = tree([top for top, _ in groups.values()])
    expected = {}
    for (lang, (top, proofs)), more in zip(groups.items(), above, strict=True):
        for r, proof in zip((r for r in data if r[1] == lang), proofs, strict=True):
            expected[leaf(r)] = (top, root, proof + more)
    assert {r.leaf: (r.subroot, r.root, [s.digest for s in r.path if s.digest]) for r in found} == expected
    fine = {leaf(r) for i, r in enumerate(data[:-1]) if i % 5}
    assert {r.leaf for r in found if r.verified} == fine and len(found) == len(data)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_repeated_rows_and_null_keys_have_their_own_leaves(spark):
    table = spark.createDataFrame([(None, None, None, 1, "x"), (1, "en", "a", 1, "x"), (1, "en", "a", 1, "x")], SCHEMA)
    found = checked_copy(table, table, COLUMNS, "doc_id", "lang").collect()
    assert len(found) == 3 and all(r.verified for r in found) and len({r.root for r in found}) == 1


def test_an_empty_table_has_an_empty_manifest(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert checked_documents(docs.limit(0), docs).collect() == []


def test_document_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("lang is null or lang = 'es'")
    found = checked_documents(docs, docs)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    data = sorted(docs.select("doc_id", "source", "lang", "n_chars", "text").collect(), key=lambda r: (r.lang is not None, r.doc_id))
    tops = [tree([digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in data if r.lang == lang]) for lang in dict.fromkeys(r.lang for r in data)]
    root, above = tree([top for top, _ in tops])
    proofs = [digest(*proof, *more) for (_, own), more in zip(tops, above, strict=True) for proof in own]
    assert {r.doc_id: (r.root, r.proof_sha256, r.verified) for r in found.collect()} == {r.doc_id: (root, p, True) for r, p in zip(data, proofs, strict=True)}
