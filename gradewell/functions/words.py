"""The word rules of ``functions.text`` for tasks that hold a text in Python.

A text's words are found once and looked up in dictionaries, which is many times
faster than an array expression per word.
"""

from __future__ import annotations

import functools
import re
import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewell.functions.text import BRACKET_CHARS, MARKER_FEATURES, MARKERS

#: Chunks remembered by a task.
_REMEMBERED = 200_000


@functools.cache
def _letters(last: int) -> str:
    """The letters up to a code point, as the inside of a character class."""
    ranges: list[list[int]] = []
    for code in range(last + 1):
        if unicodedata.category(chr(code))[0] == "L":
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in ranges)


@functools.cache
def _patterns(last: int) -> tuple[re.Pattern, re.Pattern]:
    """(a run of letters with an @ before it, if there is one; what is no letter)."""
    return re.compile(f"(@?[{_letters(last)}]+)"), re.compile(f"[^{_letters(last)}]+")


def _for(text: str) -> tuple[re.Pattern, re.Pattern]:
    # Small classes are faster, and few texts hold characters beyond the basic plane.
    if text.isascii():
        return _patterns(0x7F)
    return _patterns(0xFFFF if len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text) else sys.maxunicode)


def written_words(text: str, min_letters: int = 3) -> list[str]:
    """Letter runs not preceded by '@', of at least ``min_letters``."""
    return [w for w in _for(text)[0].findall(text) if len(w) >= min_letters and w[0] != "@"]


def spelling_words(text: str, min_letters: int = 3) -> list[str]:
    """The written words in lower case."""
    return [w.lower() for w in written_words(text, min_letters)]


class UnknownWords(dict):
    """The written words of each chunk between white space whose lower-case form is not ``known``.

    Texts repeat most of their chunks, so a chunk is taken apart once.
    """

    def __init__(self, known: frozenset[str]):
        super().__init__()
        self.known = known

    def __missing__(self, chunk: str) -> list[str]:
        if len(self) >= _REMEMBERED:
            self.clear()
        found = self[chunk] = [w for w in written_words(chunk) if w.lower() not in self.known]
        return found

    def of(self, text: str) -> list[str]:
        """The unknown words of a text, in order, repeats kept."""
        return [w for found in map(self.__getitem__, text.split()) if found for w in found]


def apply_fixes(text: str, fixes: dict[str, str], written: list[str] | None = None) -> str:
    """Replace each spelling word found in ``fixes``, its first letter's case kept.

    ``written`` names, in order, the words that can have a fix, if they are known; others stay.
    """
    parts, at = [], 0
    for word in written_words(text) if written is None else written:
        if (fix := fixes.get(word.lower())) is None:
            continue
        start = text.find(word, at)
        # A find inside a longer word or a marker's name is another word.
        while text[start - 1 : start].isalpha() or text[start - 1 : start] == "@" or text[start + len(word) : start + len(word) + 1].isalpha():
            start = text.find(word, start + 1)
        parts += text[at:start], fix[:1].upper() + fix[1:] if word[0] != word[0].lower() else fix
        at = start + len(word)
    return "".join(parts) + text[at:]


class _Normalized(dict):
    """The normalised token of each chunk between white space; empty if it has no letter."""

    def __missing__(self, chunk: str) -> str:
        if len(self) >= _REMEMBERED:
            self.clear()
        lower = chunk.lower()
        token = self[chunk] = _for(lower)[1].sub("", lower)
        return token


_normalized = _Normalized()


def normalized_tokens(text: str) -> list[str]:
    """Lower-case tokens reduced to their letters, empty ones dropped.

    A chunk's leading and trailing marks are tokens without letters, so each chunk leaves one token at most.
    """
    return [token for chunk in text.split() if (token := _normalized[chunk])]


class PreparedTokens(dict):
    """The lemma of each normalised token; None for a stop word."""

    def __init__(self, lemmas: dict[str, str], stops: frozenset[str]):
        super().__init__()
        self.lemmas, self.stops = lemmas, stops

    def __missing__(self, token: str) -> str | None:
        if len(self) >= _REMEMBERED:
            self.clear()
        lemma = self.lemmas.get(token, token)
        found = self[token] = None if lemma.lower() in self.stops else lemma
        return found

    def of(self, text: str) -> list[str]:
        """The prepared tokens of a text, in order, repeats kept."""
        return [t for t in map(self.__getitem__, normalized_tokens(text)) if t is not None]


_MARKED = [(marker, re.compile(re.escape(marker) + "[^\n]")) for marker in MARKERS]


def without_marks(text: str) -> str:
    """Each bracket, slash and backslash, then each marker with one following character, replaced by a space."""
    for char in BRACKET_CHARS:
        text = text.replace(char, " ")
    for marker, pattern in _MARKED:
        if marker in text:
            text = pattern.sub(" ", text)
    return text


def words_of_chunks(texts: pa.Array, found: Callable[[str], list[str]]) -> pa.Array:
    """Each text's words in order, repeats kept, where ``found`` names those of a chunk between white space.

    Every different chunk of the batch is looked at once.  A null text has no words.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    named = lists.flatten().dictionary_encode()
    words = [found(chunk) for chunk in named.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    which = named.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes[which])])
    which = which[sizes[which] > 0]
    taken = sizes[which]
    places = np.repeat((np.cumsum(sizes) - sizes)[which] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())
    values = pa.array([w for of in words for w in of], pa.string()).take(pa.array(places))
    cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return pa.ListArray.from_arrays(pa.array(ends[cuts].astype(np.int32)), values)


def letter_runs(text: str) -> list[str]:
    """Maximal runs of letters, as written (markers' letters included)."""
    return [run for run in _for(text)[1].split(text) if run]


def counts_of_chunks(texts: pa.Array, groups: pa.Array, found: Callable[[str], list[str]]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(group, word, times): how often the texts of each group hold a word, where ``found`` names those of a chunk between white space.

    Every different chunk of the batch is looked at once.  A word found in several chunks has several rows, to be added up.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    named, grouped = lists.flatten().dictionary_encode(), groups.dictionary_encode("encode")
    words = [found(chunk) for chunk in named.dictionary.to_pylist()]
    group = np.repeat(grouped.indices.to_numpy(), lists.value_lengths().to_numpy()).astype(np.int64)
    pairs, times = np.unique(group * len(words) + named.indices.to_numpy(), return_counts=True)
    group, chunk = np.divmod(pairs, max(len(words), 1))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    taken = sizes[chunk]
    places = np.repeat((np.cumsum(sizes) - sizes)[chunk] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())
    values = pa.array([w for of in words for w in of], pa.string()).take(pa.array(places))
    return grouped.dictionary.take(pa.array(np.repeat(group, taken))), values, pa.array(np.repeat(times, taken))


def count_features(text: str) -> list[int]:
    """The nine count features of a raw text, in their fixed order."""
    return [len(text.split()), *(sum(map(text.count, markers)) for markers in MARKER_FEATURES.values())]
