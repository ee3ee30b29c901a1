import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from voltlake.llm import resampling
from voltlake.llm.resampling import Head, resample, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_features(text, longest):
    found = plain_words(text)
    return [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain_draw(docs, target, percent, longest, buckets, least):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    corpus = Counter(bucket(f) for _, t in docs for f in plain_features(t, longest))
    wanted = Counter(bucket(f) for t in target for f in plain_features(t, longest))
    all_s, all_t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        features = plain_features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (all_s + buckets) / ((corpus[b] + 1) * (all_t + buckets))))
                     for b in map(bucket, features))
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score, len(plain_words(text)) >= least))
    ranked = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(ranked[:len(ranked) * percent // 100], 1)}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in rows}


TEXTS = [None, "", " .,;! ", "ONE two-three 4x", "Größe STRASSE ÉTÉ 東京 x y", "a\x00b\x7fc`d{e[f", "same words here"]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_scores_and_ranks_equal_a_plain_version(spark, longest):
    docs = [(i, t) for i, t in enumerate(TEXTS)]
    docs += [(i, " ".join(f"w{i * k % 17}" for k in range(i % 40))) for i in range(10, 150)]
    docs += [(200, "long " * 50_000), (201, "x" * 300_000)]
    target = ["w1 w2 w3 w4", "w1 w2", None, "long w5"]
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, weight int").repartition(4)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 10, longest, 500, 6).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == plain_draw(docs, target, 10, longest, 500, 6)
    assert len(got) == len(docs)


def test_words_split_like_the_pattern():
    for text in [*TEXTS, "".join(map(chr, range(0x250)))]:
        assert [w.decode() for w in words(text)] == plain_words(text)


def test_features_dont_depend_on_the_table():
    found = words("to be or not to be that is the question")
    tables = [[], [b"to", b"be"], [b"to", b"be", b"to be", b"or not"]]
    first, *others = [Head(t).features(found, 3).tolist() for t in tables]
    assert all(o == first for o in others) and len(first) == 10 + 9 + 8


def test_the_table_holds_what_is_frequent(spark, monkeypatch):
    frame = spark.createDataFrame([("the cat the dog the cat",)] * 3, "text string")
    head = resampling.frequent_runs(frame, 2)
    assert set(head.words) == {b"the", b"cat", b"dog"} and (b"the", b"cat") in head.pairs


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 4 + [(None, "a b c")] * 6, "doc_id long, text string")
    got = resample(docs, docs.select("text").limit(0), 50, least_words=2).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5] and len(got) == 10
    assert resample(docs.limit(0), docs, 50).count() == 0
