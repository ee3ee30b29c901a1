"""Witnesses against a tree that is built level by level from plain lists."""
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from voltlake.llm import merkle
from voltlake.llm.positions import add_positions


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and, for each leaf, the digests beside its path."""
    beside = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 8)
        for run in runs:
            for i in range(run, min(run + 8, len(leaves))):
                for leaf in below[i]:
                    beside[leaf] += [n for j, n in enumerate(leaves[run:run + 8], run) if j != i]
        below = [sum(below[run:run + 8], []) for run in runs]
        leaves = [h("".join(leaves[run:run + 8])) for run in runs]
    return leaves[0], beside


@pytest.mark.parametrize("size", [1, 2, 7, 8, 9, 64, 65, 150])
def test_an_open_tree_ends_like_a_plain_one(size):
    leaves = [h(str(i)) for i in range(size)]
    tree = merkle.OpenTree()
    witnesses = [tree.append(leaf) for leaf in leaves]
    root, beside = plain_tree(leaves)
    assert tree.close(merkle.levels(size)) == root
    assert ["".join(a + b for a, b in w) for w in witnesses] == ["".join(b) for b in beside]


def wanted_manifest(rows: list[tuple]) -> dict:
    """For each row (tree, key, leaf): subroot, root and the digests beside its path."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(row[0], []).append(row)
    built = {name: plain_tree([r[2] for r in members]) for name, members in trees.items()}
    root, above = plain_tree([subroot for subroot, _ in built.values()])
    return {row: (built[name][0], root, "".join(own + upper))
            for (name, members), upper in zip(trees.items(), above) for row, own in zip(members, built[name][1])}


def test_a_manifest_equals_a_plain_tree_of_trees(spark):
    names = ["en"] * 150 + [None] * 3 + ["", "Z", "é", "a"] * 5 + ["de"] * 64 + ["once"]
    rows = [(name, (i * 37) % 211 if i % 50 else None, h(f"{name} {i}")) for i, name in enumerate(names)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "lang string, key long, leaf string, root string")
    found = merkle.add_witnesses(frame, "leaf", "lang", ["key"], block_levels=1)  # blocks of blocks
    assert found.columns == ["lang", "key", "leaf", "witness", "subroot", "root"]
    got = found.withColumn("beside", merkle.beside_path("witness")).withColumn("folded", merkle.fold("leaf", "witness")).collect()
    assert {(r.lang, r.key, r.leaf): (r.subroot, r.root, r.beside) for r in got} == wanted_manifest(rows)
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)


def test_a_changed_row_gives_another_root(spark):
    frame = spark.range(20).select("id", F.lit("en").alias("lang"), merkle.row_digest(F.col("id")).alias("leaf"))
    found = merkle.add_witnesses(frame, "leaf", "lang", ["id"])
    changed = found.select((merkle.fold(merkle.row_digest(F.col("id") + 1), "witness") == F.col("root")).alias("same"))
    assert not any(r.same for r in changed.collect())


def test_row_digests_tell_nulls_empty_texts_and_borders_apart(spark):
    rows = [("ab", "c", 1), ("a", "bc", 1), (None, "abc", 1), ("", "abc", 1), ("é", None, None)]
    got = spark.createDataFrame(rows, "a string, b string, n int").select(
        merkle.row_digest(F.col("a"), F.col("b"), F.col("n")).alias("leaf")).collect()
    assert [r.leaf for r in got] == [h("2:ab1:c1:1"), h("1:a2:bc1:1"), h("-3:abc1:1"), h("0:3:abc1:1"), h("2:é--")]


def test_equal_rows_and_empty_tables(spark):
    twice = spark.createDataFrame([(1, "en", h("a"))] * 2, "id long, lang string, leaf string")
    got = merkle.add_witnesses(twice, "leaf", "lang", ["id"]).collect()
    assert [r.root for r in got] == [h(h("a") * 2)] * 2
    assert merkle.add_witnesses(twice.limit(0), "leaf", "lang", ["id"]).count() == 0


def test_positions_count_every_row_once(spark):
    rows = [(None if i % 3 == 0 else "hot" if i % 3 == 1 else f"g{i % 7}", i % 10) for i in range(300)]
    got = add_positions(spark.createDataFrame(rows, "g string, v int").repartition(9), ["v"], within="g").collect()
    groups = {}
    for r in got:
        groups.setdefault(r.g, []).append((r.position, r.v, r.size))
    assert len(got) == 300
    for members in groups.values():
        members.sort()
        assert [p for p, _, _ in members] == list(range(len(members)))
        assert [v for _, v, _ in members] == sorted(v for _, v, _ in members)
        assert {s for _, _, s in members} == {len(members)}
