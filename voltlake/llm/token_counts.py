"""Exact token counts at every prefix of a text.

Merging is not monotone: one more character may lower the number of tokens, so a
budget can't be checked by counting as one goes.  But the tokens of a prefix are the
tokens of a shorter prefix and one last token, and there is exactly one such last
token that stays apart from its neighbour under the merge order.  A table filled from
left to right therefore holds the exact count of every prefix of a piece, and answers
how long a text is and where a budget of tokens ends without encoding again.
"""
from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame

from voltlake.llm.batches import with_text_columns
from voltlake.llm.bpe import MEMORY_BYTES, UnitMemory, Units, Vocabulary, byte_alphabet, in_letters

#: White space that gives up its last character to what follows, once something follows.
_SHARED_SPACE = re.compile(r"\s{2,}(?=\S)")
_WIDE = re.compile(r"\s\s").search
#: Endings that are a piece of their own only when complete.
_ENDINGS = {"'ll", "'re", "'ve"}
#: What stands for the bytes within a UTF-8 character.
_INNER = set(byte_alphabet()[0x80:0xC0])


class PrefixCounter:
    """Counts tokens at the prefixes of texts with one byte-level vocabulary."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.added = self.vocabulary.added_pattern()
        self.pieces = UnitMemory(self._piece, "")
        self.units = Units(self._unit, 2 * MEMORY_BYTES)  # counting a unit takes longer than encoding it

    def _piece(self, piece: str) -> array:
        """Tokens of each prefix of a piece in the byte alphabet, one entry for each whole character."""
        stay_apart, known = self.vocabulary.stay_apart, self.vocabulary.apart.get
        size = len(piece)
        last, count = [-1] * (size + 1), [0] * (size + 1)
        for end, (length, token) in self.vocabulary.automaton.iter(piece):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    fits = known(before << 32 | token)
                    if not fits and (fits is False or not stay_apart(before, token)):
                        continue
                last[end] = token
                count[end] = count[start] + 1
        if piece.isascii():
            if piece in _ENDINGS:
                count[2] = 2
            return array("I", count)
        return array("I", [0, *(count[i] for i in range(1, size + 1) if i == size or piece[i] not in _INNER)])

    def _unit(self, unit: str) -> array:
        pieces = self.vocabulary.pieces(unit)
        if len(pieces) == 1 and not unit.isspace():  # the unit is remembered, so its only piece needn't be
            return self._piece(pieces[0])
        counts = array("I", [0])
        total = 0
        for piece in pieces:
            own = self.pieces[piece]
            if len(own) == 2:  # mostly punctuation
                counts.append(total + own[1])
            else:
                counts.extend([total + n for n in own[1:]] if total else own[1:])
            total += own[-1]
        for run in _SHARED_SPACE.finditer(unit) if _WIDE(unit) else ():
            start = run.start()
            for i, n in enumerate(self.pieces[in_letters(run.group())][1:], start + 1):
                counts[i] = counts[start] + n
        if len(unit) + 1 != len(counts):
            raise AssertionError("a piece was cut within a character")
        counts[-1] = total
        return counts

    def _parts(self, text: str) -> list[array]:
        """Prefix counts of each unit; the string of an added token is a unit that can't be cut."""
        if not (self.added and self.added.search(text)):
            return self.units(text)
        found = []
        for i, part in enumerate(self.added.split(text)):
            found.extend([array("I", [0, *[2**31] * (len(part) - 1), 1])] if i % 2 else self.units(part))
        return found

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        return sum([u[-1] for u in self._parts(text)])

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of a whole text, and the characters of its longest prefix of at most ``budget`` tokens."""
        units = self._parts(text)
        totals = list(accumulate([u[-1] for u in units], initial=0))
        if totals[-1] <= budget:
            return totals[-1], len(text)
        unit = bisect_right(totals, budget) - 1
        room = budget - totals[unit]
        fits = max(i for i, n in enumerate(units[unit]) if n <= room)
        return totals[-1], sum([len(u) - 1 for u in units[:unit]]) + fits


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter per vocabulary and Python worker."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, budget: int) -> DataFrame:
    """Adds ``n_tokens`` and ``fits_chars`` to ``docs``.

    ``n_tokens`` counts the tokens of each whole text as the tokenizers library encodes
    it with the byte-level BPE file at ``vocabulary``, without added begin or end tokens.
    ``fits_chars`` is the length in characters of the longest prefix that encodes to at
    most ``budget`` tokens and doesn't end within an added token's string.  Null and empty
    texts have 0 of both.  Input columns of these names are replaced.
    """
    def make(texts: list) -> dict:
        found = [counter(vocabulary).measure(t, budget) if t else (0, 0) for t in texts]
        return {"n_tokens": [n for n, _ in found], "fits_chars": [n for _, n in found]}

    return with_text_columns(docs, "n_tokens bigint, fits_chars bigint", make)
