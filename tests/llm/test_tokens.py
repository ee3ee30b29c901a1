import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltlake.llm.bpe import Encoder, TokenTable, decode_ids, encode_texts
from voltlake.llm.token_counts import PrefixCounter, count_tokens

#: Texts made up for the test: white space of all kinds, contractions, scripts, repeats, added tokens' strings.
TEXTS = [
    "", " ", "  a", "a  b", "a \n  b", "x\n\n\nabc", "tab\t\t tab", "\r\n\r\n a", "x\n ", " x  ", "a　 b  c",
    "it's I'll we've they're '", "DON'T 'LL 're'", "<|endoftext|>x <|endoftext|>", "a <|endoftext", "a" * 300,
    "abcabcabc" * 20, "x\x1c y\x85z", "日本語 テスト 🎉👩‍👩‍👧", "Él niño café", "1234 5678,.;!?? !!", "uń dé",
    "The quick brown fox jumps over the lazy dog. " * 5, "supercalifragilisticexpialidocious antidisestablishment",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_and_texts_equal_the_library(path, library):
    encoder, table = Encoder(path), TokenTable(path)
    for text in TEXTS:
        ids = encoder.encode(text)
        assert ids.tolist() == expected(library, text), text
        assert table.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_random_letters_take_backtracking(path, library):
    encoder, draw = Encoder(path), np.random.default_rng(3)
    for _ in range(400):
        text = "".join(draw.choice(list("aeinorstth 's"), draw.integers(1, 40)))
        assert encoder.encode(text).tolist() == expected(library, text), text


def test_ids_that_end_within_a_character_decode_as_the_library_does(path, library):
    encoder, table = Encoder(path), TokenTable(path)
    ids = encoder.encode("🎉日本")
    for n in range(len(ids)):
        assert table.decode(ids[:n]) == library.decode(ids[:n].tolist(), skip_special_tokens=False)


def test_every_prefix_is_counted(path, library):
    counter = PrefixCounter(path)
    for text in TEXTS:
        if "<|endoftext|>" in text:
            assert counter.count(text) == len(expected(library, text))
            continue
        got, total = [], 0
        for unit in counter.units(text):
            got.extend(total + n for n in unit[1:])
            total += unit[-1]
        assert got == [len(expected(library, text[:n])) for n in range(1, len(text) + 1)], text


def test_budget_gives_the_longest_prefix(path, library):
    counter = PrefixCounter(path)
    for text in TEXTS:
        if "<|endoftext|>" in text:
            continue
        counts = [len(expected(library, text[:n])) for n in range(len(text) + 1)]
        for budget in (0, 1, 3, 10):
            fits = max(n for n, c in enumerate(counts) if c <= budget)
            assert counter.measure(text, budget) == (counts[-1], fits), (text, budget)


def test_tables_with_odd_rows(spark, path, library):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None, None])] + [(0, "again", None), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    tokens = encode_texts(docs, path)
    assert tokens.columns == ["doc_id", "text", "token_ids"]
    for row in decode_ids(tokens, path).collect():
        assert row.token_ids == expected(library, row.text)
        assert row.decoded == (row.text or "")
    for row in count_tokens(docs, path, 5).collect():
        assert row.n_tokens == len(expected(library, row.text))
        assert row.n_tokens > 5 or row.fits_chars == len(row.text or "")
    assert count_tokens(docs.limit(0), path, 5).count() == 0
