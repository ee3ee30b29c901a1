import random
import re

import pytest

from voltlake.llm import substring_dedup
from voltlake.llm.substring_dedup import remove_repeats


def brute_force(rows, window):
    """Rows are distinct documents here, in the order in which they count."""
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0] if r[0] is not None else -1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        found.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return found


def corpus(seed):
    draw = random.Random(seed)
    names = [f"w{i}" for i in range(300)] + ["é", "x\x1cy", "a b"]
    passages = [[draw.choice(names) for _ in range(draw.randint(5, 60))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "a " * 200), (4, "a a b " * 40), (None, " ".join(passages[0]))]
    for i in range(5, 120):
        parts = []
        for _ in range(draw.randint(1, 5)):
            parts += draw.choice(passages) if draw.random() < 0.4 else [draw.choice(names) for _ in range(30)]
        rows.append((i, draw.choice([" ", "\n", "  \t"]).join(parts)))
    rows += [(i, rows[20][1]) for i in range(120, 180)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("window,together,seen", [
    (20, 16_000_000, 1 / 16), (20, 3_000, 1 / 16), (7, 1, 1 / 16), (2, 16_000_000, 1 / 16), (20, 3_000, 0.5), (7, 3_000, 1.0)])
def test_equals_brute_force(spark, monkeypatch, window, together, seen):
    monkeypatch.setattr(substring_dedup, "TOGETHER", together)
    monkeypatch.setattr(substring_dedup, "SEEN", seen)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        rows = corpus(window)
        docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, start int").repartition(5)
        got = sorted(map(tuple, remove_repeats(docs, window).collect()), key=lambda r: r[0] if r[0] is not None else -1)
        assert got == brute_force(rows, window)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_repeated_row_is_the_same_document(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").repartition(3)
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs, 20).collect()) == [(1, 0), (1, 0), (2, 50)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), 20).count() == 0


def test_windows_that_share_a_half_and_part_of_their_hash_differ(spark):
    common = " ".join(f"w{i}" for i in range(18))
    rows = [(1, f"a35 b1318 {common}"), (2, f"a496 b1517 {common}")]  # the last 40 bits of their hashes are equal
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 20)
    assert sorted((r.doc_id, r.n_removed) for r in found.collect()) == [(1, 0), (2, 0)]


def test_a_passage_amid_different_texts_is_spread(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [(i, " ".join([*(f"a{i}-{j}" for j in range(20)), passage, *(f"b{i}-{j}" for j in range(20))])) for i in range(2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "hash(text) text_hash")
    rows = substring_dedup.half_windows(docs, 20).groupBy("key").count()
    assert rows.agg({"count": "max"}).first()[0] < 100
    assert {r.n_removed for r in remove_repeats(docs, 20).where("doc_id > 0").collect()} == {60}
