import re

import numpy as np
import pytest
import xxhash

from voltlake.llm.components import components
from voltlake.llm.simhash import close_links, fingerprint, keep_first, near_duplicates


def plain_fingerprint(text, shingle=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a a a a a", "É \x1cx É\x85y z", "a\x0bb c d e f g" * 50])
def test_fingerprint_of_odd_texts(text):
    assert fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_what_pairwise_comparison_connects(spark, distance):
    draw = np.random.default_rng(7)
    values = {int(v) for v in draw.integers(0, 1 << 63, 60)} | {0, (1 << 64) - 1}
    for _ in range(250):  # crowds around one value, and chains
        seed = draw.choice(sorted(values)[:8])
        flips = draw.choice(64, draw.integers(1, 5), replace=False)
        values.add(int(seed) ^ sum(1 << int(f) for f in flips))
    nodes = sorted(map(signed, values))
    wanted = plain_components(nodes, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    prints = spark.createDataFrame([(n,) for n in nodes], "fingerprint long")
    found = {r.node: r.component for r in components(close_links(prints, distance)).collect()}
    assert {n: found.get(n, n) for n in nodes} == wanted


def test_long_chains_and_hubs_fold_up(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(200, 300)] + [(3, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == (
        {(i, 100) for i in range(100, 181)} | {(i, 7) for i in [7, *range(200, 300)]})


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base), (4, base), (12, base + " more"), (5, ""), (6, None), (7, "other words here entirely"), (None, base),
            (7, "other words here entirely"), (None, "nobody has this one")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    found = near_duplicates(docs, shingle=3, distance=2).collect()
    assert len(found) == len(rows)
    group = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert group[9] == group[4] == 4 and group[5] == group[6] == 5 and group[7] == 7
    assert sorted(str(r.component_id) for r in found if r.doc_id is None) == ["4", "None"]
    assert near_duplicates(docs.limit(0), shingle=3, distance=2).count() == 0
    kept = keep_first(docs, shingle=3, distance=2)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["12", "4", "5", "7", "None"]
