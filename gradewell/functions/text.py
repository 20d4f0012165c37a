"""Column expressions over essay text.

All of these are built-in Spark SQL expressions (regular expressions,
``translate``, higher-order array functions), so they stay inside the JVM and
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace: ASCII space and controls, the information
# separators, NEL, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"

# Anonymisation markers, in the order in which they are stripped.
MARKERS = [
    "@ORGANIZATION",
    "@CAPS",
    "@PERSON",
    "@LOCATION",
    "@MONEY",
    "@TIME",
    "@DATE",
    "@PERCENT",
    "@MONTH",
    "@NUM",
    "@DR",
    "@CITY",
    "@STATE",
]

# Count features and the literal markers each one adds up.
MARKER_FEATURES = {
    "nb_organization": ["@ORGANIZATION"],
    "nb_caps": ["@CAPS"],
    "nb_person": ["@PERSON", "@DR"],
    "nb_location": ["@LOCATION", "@CITY", "@STATE"],
    "nb_money": ["@MONEY"],
    "nb_time": ["@TIME"],
    "nb_date": ["@DATE", "@MONTH"],
    "nb_percent": ["@PERCENT", "@NUM"],
}

COUNT_FEATURES = ["nb_words", *MARKER_FEATURES]

# Bracket, slash and backslash characters blanked before tokenising.
BRACKET_CHARS = "\\/()[]{}"

_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"
# A token is either the span between the first and last letter/digit of a
# whitespace-free chunk, or one single non-whitespace character around it.
TOKEN_PATTERN = (
    f"{_LETTER_OR_DIGIT}(?:[^{WHITESPACE_CLASS}]*{_LETTER_OR_DIGIT})?|[^{WHITESPACE_CLASS}]"
)

# Words for spelling: letter runs; a run right after '@' is a marker name.
# Segments alternate between such words and everything else so that joining
# the segments gives back the text exactly.
SEGMENT_PATTERN = r"@\p{L}+|\p{L}+|[^@\p{L}]+|@"
WORD_SEGMENT = r"^\p{L}+$"


def java_literal(text: str) -> str:
    """Quote ``text`` so that a Java regular expression matches it literally."""
    out = []
    for ch in text:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def count_literal(text: Column, literal: str | Column) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``literal`` in ``text``.

    ``replace`` removes exactly the occurrences a left-to-right scan finds, so
    the removed length divided by the literal's length is the count; this is
    a plain string operation, much cheaper than a regular expression.
    """
    literal = F.lit(literal)
    removed = F.length(text) - F.length(F.replace(text, literal, F.lit("")))
    return (removed / F.length(literal)).cast("int")


def nb_words(text: Column) -> Column:
    """Number of maximal runs of non-whitespace characters; null counts as empty.

    Each whitespace run becomes one space and the ends are trimmed, so the
    words are the spaces plus one.  This builds one string per row, where
    ``regexp_count`` would build an array of every word.
    """
    shrunk = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUN, " "))
    n = F.length(shrunk) - F.length(F.replace(shrunk, F.lit(" "), F.lit(""))) + F.lit(1)
    return F.when(F.length(shrunk) == 0, F.lit(0)).otherwise(n).cast("int")


def marker_count(text: Column, markers: list[str]) -> Column:
    safe = F.coalesce(text, F.lit(""))
    total = None
    for m in markers:
        c = count_literal(safe, m)
        total = c if total is None else total + c
    return total.cast("int")


def count_feature_columns(text: Column) -> dict[str, Column]:
    """The nine count features of a raw text, in their fixed order."""
    cols = {"nb_words": nb_words(text)}
    for name, markers in MARKER_FEATURES.items():
        cols[name] = marker_count(text, markers)
    return cols


def blank_brackets(text: Column) -> Column:
    """Each bracket, slash and backslash becomes one space; length is kept."""
    return F.translate(text, BRACKET_CHARS, " " * len(BRACKET_CHARS))


def strip_placeholders(text: Column, markers: list[str] = MARKERS) -> Column:
    """Replace each marker plus exactly one following non-line-feed character by a space.

    One pass per marker, in order, each on the previous pass's output.
    """
    out = text
    for m in markers:
        out = F.regexp_replace(out, java_literal(m) + "[^\\n]", " ")
    return out


def shrink_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def tokenize(text: Column) -> Column:
    """Word tokens with leading and trailing punctuation detached; null gives []."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def normalize_tokens(tokens: Column) -> Column:
    """Lower-case each token, keep only letters, drop tokens left empty."""
    cleaned = F.transform(tokens, lambda t: F.regexp_replace(F.lower(t), r"[^\p{L}]", ""))
    return F.filter(cleaned, lambda t: t != F.lit(""))


def segments(text: Column) -> Column:
    """Split text into word and non-word segments that concatenate back to it."""
    return F.regexp_extract_all(text, F.lit(SEGMENT_PATTERN), 0)


def spelling_words(text: Column, min_letters: int = 3) -> Column:
    """Lower-cased letter runs not preceded by '@', of at least ``min_letters``."""
    segs = segments(F.coalesce(text, F.lit("")))
    words = F.filter(
        segs,
        lambda s: s.rlike(WORD_SEGMENT) & (F.length(s) >= F.lit(min_letters)),
    )
    return F.transform(words, lambda s: F.lower(s))


def letter_terms(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters (markers' letters included)."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), 0)
    return F.transform(runs, lambda s: F.lower(s))
