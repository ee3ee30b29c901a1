import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltlake.llm import token_store
from voltlake.llm.token_store import WaveletMatrix, occurrences, token_checksums, write_tokens


def test_planes_answer_like_the_plain_list():
    draw = np.random.default_rng(5)
    for size, top in ((1, 1), (7, 3), (511, 50_000), (512, 2), (513, 70_000), (3000, 40)):
        ids = draw.integers(0, top, size).astype(np.uint32)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
        assert matrix.tokens().tolist() == ids.tolist()
        for position in draw.integers(0, size, 20):
            token = int(ids[position])
            assert matrix.token(position) == token
            assert matrix.count(token) == (ids == token).sum()
            assert matrix.count(token, position) == (ids[:position] == token).sum()
            assert matrix.locate(token, matrix.count(token, position)) == position
        assert matrix.count(top + 1) == 0 and matrix.count(1 << 20) == 0
    assert WaveletMatrix.from_bytes(WaveletMatrix.build(np.empty(0, np.uint32)).to_bytes()).tokens().size == 0


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "a b", "word " * 120, "tie", "tie", " " * 200_000 + "x", "<|endoftext|> inside"] * 4
    rows = [(97 * i % 31, t, i) for i, t in enumerate(texts[:31])] + [(None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    write_tokens(docs, str(tmp_path / "store"), path, end_id=2)
    start, wanted = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_checksums(spark, str(tmp_path / "store")).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == wanted
    special = {r.doc_id: r.times for r in occurrences(spark, str(tmp_path / "store"), 50256).collect()}
    assert special == {d: 1 for d, t, _ in rows if t and "<|endoftext|>" in t}


def test_an_empty_table_gives_an_empty_store(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "store"), path, end_id=2)
    assert token_checksums(spark, str(tmp_path / "store")).count() == 0


@pytest.mark.parametrize("position", [-1, 3])
def test_positions_outside_are_refused(position):
    with pytest.raises(IndexError):
        WaveletMatrix.build(np.array([1, 2, 3], np.uint32)).token(position)
