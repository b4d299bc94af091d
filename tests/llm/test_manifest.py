"""Merkle trees against a plain construction with hashlib."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tillwise.llm import manifest


def _sha(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of each leaf."""
    nodes, members, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        above, joined = [], []
        for i in range(0, len(nodes), fan_out):
            run = nodes[i:i + fan_out]
            for j, below in enumerate(members[i:i + fan_out]):
                for leaf in below:
                    siblings[leaf] += run[:j] + run[j + 1:]
            above.append(_sha(run))
            joined.append(sum(members[i:i + fan_out], []))
        nodes, members = above, joined
    return nodes[0], siblings


def _leaf(*values) -> str:
    return _sha(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def test_hash_states():
    state = np.repeat(manifest._START, 3, axis=1)
    digests = [hashlib.sha256(bytes([i])).digest() for i in range(3)]
    numbers = np.array([np.frombuffer(d, ">u4") for d in digests]).T.astype(np.uint32)
    ended = manifest._finished(manifest._with_digest(state, numbers), np.ones(3, np.int64))
    assert manifest._bytes(ended) == [hashlib.sha256(d.hex().encode()).digest() for d in digests]


@pytest.mark.parametrize("fan_out,levels", [(2, 12), (3, 1)])
def test_changed_rows_lead_elsewhere(spark, fan_out, levels):
    # Made-up rows: one group of many, one of one row, null groups and values, a repeated row, and a changed number.
    rows = [(i, f"s{i % 3}" if i % 5 else None, ["en", "en", "é", None][i % 4], i, "text é" * (i % 4)) for i in range(45)]
    rows += [(100, "s", "xx", None, None), (3, "s0", None, 3, ""), (None, None, "en", 1, "no id"), rows[6]]
    now = [None if r[3] is None else r[3] + (i % 7 == 0) for i, r in enumerate(rows)]
    docs = spark.createDataFrame([(*r, n, "x") for r, n in zip(rows, now)],
                                 "doc_id long, source string, lang string, n_chars long, text string, now long, tree string")
    groups: dict = {}
    for r, n in zip(rows, now):
        groups.setdefault(r[2], []).append((r[0], _leaf(*r), _leaf(*r[:3], n, r[4])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[g] = _tree([leaf for _, leaf, _ in groups[g]], fan_out)
    root, above = _tree([trees[g][0] for g in names], fan_out)
    want = [(doc_id, leaf, trees[g][0], root, _sha(siblings + up), leaf == new)
            for g, up in zip(names, above) for (doc_id, leaf, new), siblings in zip(groups[g], trees[g][1])]
    found = manifest.check_rows(docs, {"n_chars": "now"}, fan_out=fan_out, levels=levels).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    # A changed row leads to the root of a table that holds it.
    changed = next(i for i, (r, n) in enumerate(zip(rows, now)) if r[3] != n and r[2] == "en" and r[0] == 28)
    other = docs.withColumn("n_chars", manifest.F.when(manifest.F.col("doc_id") == rows[changed][0], manifest.F.col("now"))
                            .otherwise(manifest.F.col("n_chars")))
    there = manifest.check_rows(other, {}, fan_out=fan_out, levels=levels).first()
    assert there.verified and there.root == next(r.folded_root for r in found if r.doc_id == 28)


def test_one_row_and_none(documents):
    docs = documents([(1, "a", "en", None)]).selectExpr("*", "1L n_chars")
    row = manifest.check_rows(docs, {}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf(1, None, "en", 1, "a")
    assert row.proof_sha256 == hashlib.sha256().hexdigest()
    assert manifest.check_rows(docs.limit(0), {}).collect() == []
