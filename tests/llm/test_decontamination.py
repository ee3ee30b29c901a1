import random

import pytest

from voltlake.llm import decontamination
from voltlake.llm.decontamination import Passages, add_passages, edits_within, plain


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def brute_force(items, text):
    found = []
    for item_id, item in items:
        item, codes = plain(item), plain(text)
        if len(item) >= 8:
            allowed = min(int(len(item) * decontamination.RATE), len(item) // 8 - 1)
            if (edits := plain_edits(item, codes)) <= allowed:
                found.append((item_id, edits))
    return found


def changed(draw, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = draw.randrange(len(letters))
        letters[at] = draw.choice(["", "x", letters[at] + "y"])
    return "".join(letters)


def corpus(seed):
    draw = random.Random(seed)
    syllables = ["the ", "of ", "ing", "er", "tion ", "and ", "ö", "st", "on", ". ", "ha"]
    speak = lambda n: "".join(draw.choice(syllables) for _ in range(n))
    items = [(i, speak(draw.randint(4, 60))) for i in range(25)] + [(90, "short"), (91, ""), (92, "exactly!")]
    texts = [None, "", "a", "short", "EXACTLY", items[3][1], items[4][1].upper()]
    for _ in range(16):
        parts = [speak(draw.randint(0, 40))]
        for _ in range(draw.randint(0, 2)):
            parts += [changed(draw, draw.choice(items[:25])[1], draw.randint(0, 12)), speak(draw.randint(0, 30))]
        texts.append(" ".join(parts))
    return items, texts


@pytest.mark.parametrize("seed", range(3))
def test_equals_alignment_of_everything(seed):
    items, texts = corpus(seed)
    assert Passages(items).find(texts) == [brute_force(items, t) for t in texts]


def test_a_phrase_of_many_items_is_searched_in_fewer_texts_at_once(monkeypatch):
    monkeypatch.setattr(decontamination, "SHARED", 40)
    phrase = "which of the following answers is right: "
    items = [(i, f"{phrase} number {i * 7919} or {i * 104729}") for i in range(40)]
    texts = [f"{items[i][1]} {phrase}" for i in range(6)] + [phrase * 5, None, ""]
    assert Passages(items).find(texts) == [brute_force(items, t) for t in texts]


def test_alignment():
    assert edits_within(plain("kitten"), plain("my sitting")) == 2
    assert edits_within(plain("abc"), plain("")) == 3


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_CHARS", 900)
    items, texts = corpus(9)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, None, 1)], "doc_id long, text string, leaks int")
    benchmark = spark.createDataFrame([*items, items[0], (None, None)], "item_id long, text string")
    found = add_passages(docs, benchmark)
    assert found.columns == ["doc_id", "text", "leaks"]
    got = {r.doc_id: [tuple(x) for x in r.leaks] for r in found.collect()}
    assert got == {None: [], **{i: brute_force(items, t) for i, t in enumerate(texts)}}
    assert add_passages(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
    assert add_passages(docs.limit(0), benchmark).count() == 0
