"""The Merkle manifest against a tree built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelsift.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, for every leaf, the siblings before and after its node, level by level."""
    proofs, level, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [slice(i, i + merkle.FANOUT) for i in range(0, len(level), merkle.FANOUT)]
        for run in runs:
            for at, owned in enumerate(owners[run]):
                for leaf in owned:
                    proofs[leaf] += ["".join(level[run][:at]), "".join(level[run][at + 1 :])]
        level, owners = [digest("".join(level[run])) for run in runs], [sum(owners[run], []) for run in runs]
    return level[0], proofs


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: groups of one row up to more than a task holds at once, and null groups."""
    sizes = {None: 3, "": 1, "b": 16, "B": 17, "é": 300, "large": 4100, **{f"g{i}": 1 for i in range(20)}}
    groups = [group for group, size in sizes.items() for _ in range(size)]
    return [(i * 7 % 10007, group, digest(str(i))) for i, group in enumerate(groups)]


def test_manifest_equals_a_plain_tree(spark, rows):
    given = spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(5)
    claimed = F.when(F.col("doc_id") % 5 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    found = merkle.prove_rows(given.withColumn("claimed", claimed), claimed_col="claimed", proofs=True).collect()
    groups: dict = {}
    for doc_id, group, leaf in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(group, []).append((doc_id, leaf))
    order = sorted(groups, key=lambda group: (group is not None, (group or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[group]]) for group in order]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    want = {
        doc_id: (leaf, subroot, root, digest("".join(proof + top)), doc_id % 5 != 0, proof + top)
        for group, (subroot, proofs), top in zip(order, trees, tops)
        for (doc_id, leaf), proof in zip(groups[group], proofs)
    }
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified, r.proof) for r in found}
    assert len(found) == len(rows) and got == want
    assert all((r.folded_root == root) == r.verified for r in found)


def test_leaf_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(1, None, "é|"), (1, "-", "é|")], "id int, source string, text string")
    got = [r[0] for r in row.select(merkle.leaf_digest("id", "source", "text")).collect()]
    assert got == [digest("1:1-3:é|"), digest("1:11:-3:é|")]


def test_repeated_rows_lone_leaf_and_empty_table(spark):
    schema = "doc_id string, source string, leaf string"
    assert merkle.prove_rows(spark.createDataFrame([], schema)).collect() == []
    (alone,) = merkle.prove_rows(spark.createDataFrame([("a", None, digest("a"))], schema)).collect()
    assert (alone.root, alone.proof_sha256, alone.verified) == (digest("a"), digest(""), True)
    repeated = merkle.prove_rows(spark.createDataFrame([(None, "s", digest("a"))] * 3, schema)).collect()
    assert {(r.doc_id, r.root, r.verified) for r in repeated} == {(None, digest(digest("a") * 3), True)}
    assert len({r.proof_sha256 for r in repeated}) == 1 and len(repeated) == 3
