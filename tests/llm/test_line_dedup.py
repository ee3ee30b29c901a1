import random

import pytest

from voltlake.llm.line_dedup import remove_repeated_lines


def brute_force(rows, run, alone=50):
    """Ids are distinct here."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0] if r[0] is not None else -1):
        groups = [[]]  # each visible line with the blank lines after it
        for line in (text or "").split("\n"):
            if line.strip():
                groups.append([])
            groups[-1].append(line)
        head, groups = groups[0], groups[1:]
        keys = ["<edge>", *(g[0].strip() for g in groups), "<edge>"]
        gone = set()
        for i in range(len(keys) - run + 1 if groups else 0):
            window = tuple(keys[i:i + run])
            if window in seen:
                gone.update(range(i - 1, i - 1 + run))
            seen.add(window)
        for i, group in enumerate(groups):
            if len(group[0].split()) >= alone:
                if keys[i + 1] in seen:
                    gone.add(i)
                seen.add(keys[i + 1])
        gone &= set(range(len(groups)))
        left = "\n".join([*head, *(line for i, g in enumerate(groups) if i not in gone for line in g)])
        found[doc_id] = (None if text is None else left, len(groups), len(gone))
    return found


@pytest.mark.parametrize("run", [2, 3, 5])
def test_equals_brute_force(spark, run):
    draw = random.Random(run)
    common = [f"common line {i}" for i in range(40)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "same\n" * 50), (None, "common line 1\ncommon line 2"), (4, " \n common line 1")]
    for i in range(5, 150):
        lines = ["a header"] if draw.random() < 0.5 else []
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, 35)
            lines += common[at:at + draw.randint(1, 5)] if draw.random() < 0.5 else [f"own {i} {draw.random()}", "", "  "]
        rows.append((i, "\n".join(lines)))
    rows += [(i, rows[30][1]) for i in range(150, 190)]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, starts int, n_lines string")
    found = remove_repeated_lines(docs.repartition(4), run)
    assert found.columns == ["doc_id", "text", "starts", "n_lines", "n_removed"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()} == brute_force(rows, run)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (2, "a\nb\nc")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in remove_repeated_lines(docs).collect()) == [(1, "a\nb"), (1, "a\nb"), (2, "c")]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_a_long_line_is_a_run_of_its_own(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49))
    unspaced = "\u6587\u5b57" * 200
    rows = [(i, f"before {i}\n{line}\nafter {i}") for i, line in enumerate([long, long, short, short, unspaced, unspaced])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for run in (2, 6):  # with both ends, the texts have five lines
        found = {r.doc_id: r.text for r in remove_repeated_lines(docs, run).collect()}
        assert found == {**dict(rows), 1: "before 1\nafter 1", 5: "before 5\nafter 5"}


def test_long_and_short_lines_equal_brute_force(spark):
    draw = random.Random(1)
    lines = [" ".join(f"w{draw.randrange(9999)}" for _ in range(draw.choice([1, 3, 5, 8]))) for _ in range(60)]
    rows = [(i, "\n".join(draw.choices([*lines, f"own {i}", ""], k=draw.randint(1, 8)))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeated_lines(docs, 2, alone=5)
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()} == brute_force(rows, 2, 5)
