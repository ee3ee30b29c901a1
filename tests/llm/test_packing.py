import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltlake.llm.packing import Mixture, pack, sequences

END = 1


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("totals, weights", [
    ([1000, 3000, 41], None),
    ([5], None),
    ([0, 0, 700], None),
    ([1, 1, 1, 5000], None),
    ([900, 900, 300], [1, 2, 0]),
    ([90, 1000, 1000], [0.7, 0.2, 0.1]),
])
def test_every_token_has_one_place_and_sequences_are_full(totals, weights):
    length = 64
    mixture = Mixture(totals, weights or totals, length)
    places, held = set(), defaultdict(Counter)
    for queue, total in enumerate(totals):
        first = 0
        for count in [3, 200, 1] * total:
            count = min(count, total - first)
            if not count:
                break
            for sequence, offset, size in mixture.pieces(queue, first, count):
                new = {(sequence, offset + i) for i in range(size)}
                assert not places & new
                places |= new
                held[sequence][queue] += size
            first += count
    assert places == {divmod(i, length) for i in range(sum(totals))}
    if weights is None:  # each sequence, and all up to it, keep the proportions but for rounding
        seen = Counter()
        for sequence in range(sum(totals) // length):
            seen += held[sequence]
            for queue, total in enumerate(totals):
                assert abs(seen[queue] - (sequence + 1) * length * total / sum(totals)) < len(totals)


def test_given_shares_hold_until_a_source_runs_dry():
    mixture = Mixture([900, 900, 300], [1, 2, 0], 60)
    assert [mixture.given(q, 1350) for q in range(3)] == [450, 900, 0]
    assert [mixture.given(q, 60) for q in range(3)] == [20, 40, 0]
    assert [mixture.given(q, 1800) for q in range(3)] == [900, 900, 0]


def packed(docs, **options):
    return [r.asDict() for r in pack(docs, path(), END, **options).collect()]


def test_documents_come_back_from_their_pieces(spark):
    texts = [None, "", "a b", "word " * 700, "tie", "tie", "<|endoftext|> inside", " " * 3000 + "x", "Größe 東京"] * 5
    rows = [(i // 2 if i < 4 else i, f"s{i % 4}" if i % 5 else None, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, length int").repartition(5)
    pieces = packed(docs, length=128)
    library = Tokenizer.from_file(path())
    wanted = Counter((d, tuple([*library.encode(t or "", add_special_tokens=False).ids, END])) for d, _, t, _ in rows)

    by_place = sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))
    at = 0
    for piece in by_place:  # no gap, no overlap, only the last sequence is short
        assert piece["sequence_id"] * 128 + piece["offset"] == at and piece["offset"] + piece["length"] <= 128
        assert len(piece["ids"]) == 4 * piece["length"]
        at += piece["length"]
    assert at == sum(len(ids) * n for (_, ids), n in wanted.items())

    unique = {d: ids for (d, ids) in wanted if d >= 4}
    for doc_id, ids in unique.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == np.array(ids, "<u4").tobytes()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    joined = sequences(pack(docs, path(), END, length=128)).collect()
    assert sorted(len(r.ids) // 4 for r in joined)[1:] == [128] * (len(joined) - 1)


def test_shares_decide_the_mixture(spark):
    rows = [(i, "ab"[i % 2], "one two three " * 20) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first = [p for p in packed(docs, length=100, shares={"a": 3, "b": 1}) if p["sequence_id"] < 5]
    share = sum(p["length"] for p in first if p["doc_id"] % 2 == 0) / sum(p["length"] for p in first)
    assert share == pytest.approx(0.75, abs=0.01)
    with pytest.raises(ValueError):
        pack(docs, path(), END, shares={"a": 0})


def test_an_empty_table_gives_no_sequences(spark):
    assert packed(spark.createDataFrame([], "doc_id long, source string, text string")) == []
