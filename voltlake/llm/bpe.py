"""Byte-pair encoding and decoding of whole texts in linear time.

A greedy left-to-right tokenizer is not the merge procedure a BPE vocabulary was
trained with.  The encoder here gives exactly the merge result without merging:

1. An Aho-Corasick automaton over the vocabulary finds the longest token that
   starts at every position of a piece.
2. Tokens are taken left to right.  A token may follow its left neighbour only if
   the two would have stayed apart under the merge order (the pair table); if
   not, the next shorter token is tried, and when none is left the previous
   token is taken back.  A position found to be a dead end is never tried again,
   so the work is linear in the length of the piece.

Decoding joins slices of one byte string, addressed by a table of offsets.

Texts are cut into units before each space between two visible characters.  The
vocabulary's own splitting rule always has a boundary there, so units are encoded
on their own, and the ids of frequent units are remembered.
"""
from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import pre_tokenizers

from voltlake.llm.batches import with_text_columns

#: Bytes that each memory of units may take in a Python worker, about what an entry takes beside its content, and
#: the longest unit that is remembered.
MEMORY_BYTES, ENTRY_BYTES = 80_000_000, 200
MEMORY_UNIT_CHARS = 48

#: The characters on which every Unicode version agrees about the splitting rule.
_SETTLED = re.compile("[\t-\r -\u024f]*").fullmatch

_WIDE_SPACE = re.compile(r" (?:\s|\Z)|\s ")
_UNIT_START = re.compile(r"(?<=\S)(?= \S)")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabulary files."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in kept}
    hidden = (b for b in range(256) if b not in letters)
    letters.update({b: chr(0x100 + i) for i, b in enumerate(hidden)})
    return [letters[b] for b in range(256)]


_LETTERS = dict(enumerate(byte_alphabet()))


def in_letters(text: str) -> str:
    """The UTF-8 bytes of a text, each written as its printable character."""
    return text.encode().decode("latin-1").translate(_LETTERS)


class TokenTable:
    """The bytes of all tokens in one string, and where each token's bytes begin in it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        value = {c: b for b, c in enumerate(byte_alphabet())}
        tokens = {i: bytes(value[c] for c in t) if all(c in value for c in t) else t.encode()
                  for t, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        pieces = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.cumsum([0, *map(len, pieces)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence; bytes that are no UTF-8 become replacement characters."""
        if not len(ids):
            return ""
        start, size = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(size)
        data = self.bytes[np.repeat(start - ends + size, size) + np.arange(ends[-1])]
        return data.tobytes().decode("utf-8", "replace")


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer file in JSON form."""

    #: The splitting rule of byte-level vocabularies: merges happen within what it finds.
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    _pieces = regex.compile(PATTERN)

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if model["type"] != "BPE" or not plain or spec["normalizer"]:
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens that take neighbouring text")
        self.ids: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]

        size = max([*self.ids.values(), *self.added.values()]) + 1
        self.rank = [-1] * size  # when a token is made; single bytes are there from the start
        self.halves: list[tuple[int, int] | None] = [None] * size
        self.merged: dict[tuple[int, int], int] = {}  # the rank at which a pair of tokens merges
        for rank, (left, right) in enumerate(merges):
            pair, token = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.merged.setdefault(pair, rank)
            if self.halves[token] is None:
                self.rank[token], self.halves[token] = rank, pair

        self.length = [0] * size
        self.automaton = ahocorasick.Automaton()
        letters = set(byte_alphabet())
        for text, token in self.ids.items():
            if text in letters or self.halves[token]:  # other entries can't come out of merges
                self.length[token] = len(text)
                self.automaton.add_word(text, (len(text), token))
        self.automaton.make_automaton()
        self.shorter = [-1] * size  # the longest token that begins a token
        for text, token in self.ids.items():
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)

        self.apart: dict[int, bool] = {}

    def added_pattern(self) -> re.Pattern | None:
        """Finds the strings of added tokens, the longest first."""
        found = sorted(self.added, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, found)) + ")") if found else None

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what merging leaves of their joined text.

        The tokens are taken apart again, newest merge first.  At each step the two
        symbols that touch must not merge before either of them has grown.
        """
        key = left << 32 | right
        if (known := self.apart.get(key)) is not None:
            return known
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        rank, never = self.rank, len(self.merged) + 1
        left_grows = right_grows = never
        a, b, good = left, right, True
        while True:
            meets = self.merged.get((a, b), never)
            if meets < left_grows and meets <= right_grows and meets != never:
                good = False
                break
            if rank[a] < 0 and rank[b] < 0:
                break
            if rank[a] > rank[b]:
                left_grows, a = rank[a], self.halves[a][1]
            else:
                right_grows, b = rank[b], self.halves[b][0]
        self.apart[key] = good
        return good

    def pieces(self, text: str) -> list[str]:
        """The pieces within which merges happen, written in the byte alphabet."""
        if _SETTLED(text):
            return list(map(in_letters, self._pieces.findall(text)))
        return [p for p, _ in self.split.pre_tokenize_str(text)]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, written in the byte alphabet."""
        size = len(piece)
        longest = [-1] * (size + 1)
        for end, (length, token) in self.automaton.iter(piece):
            longest[end + 1 - length] = token  # ends ascend, so the longest one stays
        token = longest[0]
        length_of = self.length
        if length_of[token] == size:
            return [token]
        known, stay_apart, shorter = self.apart.get, self.stay_apart, self.shorter
        dead = set()
        taken = [token]
        at = length_of[token]
        token = longest[at]
        while at < size:
            before = taken[-1] << 32 if taken else -1
            while token >= 0:
                end = at + length_of[token]
                if end not in dead:
                    if before < 0:
                        break
                    fits = known(before | token)
                    if fits or fits is None and stay_apart(before >> 32, token):
                        break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at = end
                token = longest[at]
            else:
                dead.add(at)
                token = taken.pop()
                at -= length_of[token]
        return taken


class UnitMemory(dict):
    """Remembers what ``make`` returned for frequent units.

    When half of the room is used, what wasn't asked for since the last time is forgotten.
    """

    def __init__(self, make, prefix: str, room: int = MEMORY_BYTES):
        super().__init__()
        self.make, self.prefix, self.half = make, prefix, room // 2
        self.older: dict = {}
        self.left = self.half

    def __missing__(self, unit: str):
        value = self.older.get(unit)
        if value is None:
            value = self.make(self.prefix + unit)
        if len(unit) <= MEMORY_UNIT_CHARS:
            self.left -= ENTRY_BYTES + 4 * len(unit)
            if self.left < 0:
                self.older, self.left = dict(self), self.half
                self.clear()
            self[unit] = value
        return value


class Units:
    """Applies a function of a unit to all units of a text, in order."""

    def __init__(self, make, room: int = MEMORY_BYTES):
        self.first, self.spaced = UnitMemory(make, ""), UnitMemory(make, " ", room)

    def __call__(self, text: str) -> list:
        if not text:
            return []
        if not _WIDE_SPACE.search(text) and text[0] != " ":  # each space begins a unit
            head, *rest = text.split(" ")
            found = [self.first[head]]
            found.extend(map(self.spaced.__getitem__, rest))
            return found
        return [self.spaced[u[1:]] if u[0] == " " else self.first[u] for u in _UNIT_START.split(text)]


class Encoder:
    """Encodes texts to arrays of ids with one vocabulary."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.added = self.vocabulary.added_pattern()
        self.pieces = UnitMemory(self._piece, "")
        self.units = Units(self._unit)

    def _piece(self, piece: str) -> bytes:
        return array("I", self.vocabulary.encode_piece(piece)).tobytes()

    def _unit(self, unit: str) -> bytes:
        pieces = self.vocabulary.pieces(unit)
        if len(pieces) == 1:  # the unit is remembered, so its only piece needn't be
            return self._piece(pieces[0])
        return b"".join([self.pieces[p] for p in pieces])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; strings of added tokens inside it become those tokens."""
        if not text:
            return np.empty(0, np.uint32)
        if self.added and self.added.search(text):
            parts = [np.array([self.vocabulary.added[p]], np.uint32).tobytes() if i % 2 else b"".join(self.units(p))
                     for i, p in enumerate(self.added.split(text))]
        else:
            parts = self.units(text)
        return np.frombuffer(b"".join(parts), np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(path)


@lru_cache(maxsize=2)
def token_table(path: str) -> TokenTable:
    """One table per vocabulary and Python worker."""
    return TokenTable(path)


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    ids = np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``token_ids``, the ids of each whole text, to ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file in JSON form.  The ids are those
    of the tokenizers library without added begin or end tokens.  A null or empty text
    has no tokens.  An input column named ``token_ids`` is replaced.
    """
    def make(texts: list) -> dict:
        return {"token_ids": _lists([encoder(vocabulary).encode(t) for t in texts])}

    return with_text_columns(docs, "token_ids array<int>", make)


def encode_and_check(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``token_ids`` as ``encode_texts`` does, and ``restored``: whether they decode to the text again.

    Both are done at once, so a task needs one Python worker.  A null or empty text is restored.
    """
    def make(texts: list) -> dict:
        found = [encoder(vocabulary).encode(t) for t in texts]
        restored = [token_table(vocabulary).decode(ids) == (t or "") for t, ids in zip(texts, found)]
        return {"token_ids": _lists(found), "restored": restored}

    return with_text_columns(docs, "token_ids array<int>, restored boolean", make)


def decode_ids(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the text of each row's ``token_ids``; null ids give an empty text."""
    names = [n for n in tokens.columns if n != "decoded"]
    schema = StructType([*[tokens.schema[n] for n in names], StructField("decoded", StringType())])

    def work(batches):
        for batch in batches:
            step = 500
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                ids = part.column("token_ids")
                texts = [token_table(vocabulary).decode(x.values.to_numpy() if x.is_valid else ()) for x in ids]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], pa.array(texts, pa.string())],
                                                 names=[*names, "decoded"])

    return tokens.select(*[f"`{n}`" for n in names]).mapInArrow(work, schema)
