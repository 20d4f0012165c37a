"""Exact token counts of every prefix of a text, by dynamic programming over places.

The tokens of a prefix are those of a shorter prefix and one more: the only
token ending there that stays whole after the token before it.  Two neighbours
stay whole unless merging them runs over the border between them, which the
order of their merges tells.  So one pass over a text gives the number of tokens
of every prefix, and cutting a text or fitting it into a budget needs no further
encoding.

Counts are those of the whole tokenizer: a prefix is split into pieces as if the
text ended there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.llm.bpe import LETTER, SPACE, Splitter, Tokens, Vocabulary, default_tokenizer, flat_index, load_vocabulary
from gradewell.llm.wordhash import mix, powers, row_slices, string_buffers
from gradewell.session import ship_package

TOKEN_LIMIT = 1024
#: Bytes of text handled at once.
_PART = 1 << 19
#: Longer pieces go through the places one by one.
_SIDE_BY_SIDE = 64
_NEVER = np.int64(1) << np.int64(40)
#: Pieces kept from earlier texts, as a power of two, and their counts at most.
_KEPT_BITS, _KEPT_COUNTS = 20, 6_000_000
_HASH_STEP = 0xA0761D6478BD642F
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Lookup:
    """Values by 64-bit key, for whole arrays of keys; ``missing`` where a key is unknown."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        order = np.argsort(keys)
        self.keys, self.values, self.missing = keys[order].astype(np.uint64), values[order], missing
        bits = max(8, (8 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        slots = self._slots(self.keys)
        self.at = np.zeros(1 << bits, dtype=np.int32)
        self.at[slots] = np.arange(len(keys))
        self.shared = np.bincount(slots, minlength=1 << bits) > 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        at = self.at[slots]
        again = np.flatnonzero(self.shared[slots])
        if len(again):
            at[again] = np.minimum(np.searchsorted(self.keys, keys[again]), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.missing)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros behind the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,)).copy()


class PrefixCounter:
    """Counts the tokens of all prefixes of pieces, and of whole texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.splitter = Splitter(vocabulary)
        self.special = vocabulary.special
        tokens: Tokens = vocabulary.tokens
        lengths = np.diff(tokens.offsets)
        ranks = vocabulary.merge_ranks
        left, right = (vocabulary.merge_keys >> 32).astype(np.int64), (vocabulary.merge_keys & 0xFFFFFFFF).astype(np.int64)
        made = vocabulary.merged[ranks]
        self.made_at = np.full(len(lengths), -1, dtype=np.int64)
        self.parts = np.zeros((2, len(lengths)), dtype=np.int64)
        self.made_at[made], self.parts[0, made], self.parts[1, made] = ranks, left, right
        if (np.maximum(self.made_at[left], self.made_at[right]) >= ranks).any():
            raise ValueError("a merge comes before those that make its parts")
        self.pair_ranks = Lookup(vocabulary.merge_keys, ranks, int(_NEVER))
        # A token that its own bytes don't lead to never comes up.
        whole = self.made_at < 0
        whole[list(self.special.values())] = False
        whole[made[self.apart(left, right, ranks)]] = True
        for i in vocabulary.merged:
            whole[i] &= whole[self.parts[0, i]] and whole[self.parts[1, i]]
        self.data, self.offsets = np.frombuffer(tokens.data, np.uint8), tokens.offsets
        words = _words(self.data)
        self.by_length: list[tuple[int, Lookup]] = []
        for n in np.unique(lengths[whole & (lengths > 0)]).tolist():
            ids = np.flatnonzero(whole & (lengths == n))
            self.by_length.append((n, Lookup(self._key(self.data, words, self.offsets[ids], n), ids, -1)))
        self._forget()

    def _forget(self) -> None:
        self.kept_keys = np.zeros((2, 1 << _KEPT_BITS), dtype=np.uint64)  # a hash of the piece, and its first eight bytes
        self.kept_at = np.zeros(1 << _KEPT_BITS, dtype=np.int32)
        self.counts = np.zeros(1 << 16, dtype=np.int32)
        self.used = 0

    @staticmethod
    def _key(data: np.ndarray, words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """The n bytes from each start on, exactly for up to eight, else the first and last eight and their distance mixed."""
        if n <= 8:
            return words[starts] & _MASKS[n]
        key = words[starts] ^ mix(words[starts + n - 8])
        for at in range(8, n - 8, 8):
            key = mix(key) ^ words[starts + at]
        return key

    def apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge before ``until`` crosses the border between two neighbouring tokens.

        Goes back in time: undo the later of the two tokens' last merges, and see
        whether the symbols that then met at the border would have merged first.
        """
        apart = np.ones(len(left), dtype=bool)
        open_ = np.arange(len(left))
        sides = np.stack([left, right])
        ends = np.full(sides.shape, _NEVER) if until is None else np.stack([until, until])
        first = until is not None  # the pair's own merge isn't one that comes before it
        while len(open_):
            ranks = self.pair_ranks((sides[0].astype(np.uint64) << np.uint64(32)) + sides[1].astype(np.uint64))
            # Of equal merges the leftmost comes first.
            crossed = (ranks < ends[0]) & (ranks <= ends[1]) & ~np.bool_(first)
            first = False
            apart[open_[crossed]] = False
            made = self.made_at[sides]
            later = (made[1] >= made[0]).astype(np.int64)
            go_on = ~crossed & (np.maximum(made[0], made[1]) >= 0)
            open_, later = open_[go_on], later[go_on]
            sides, ends, made = sides[:, go_on], ends[:, go_on], made[:, go_on]
            at = np.arange(len(open_))
            ends[later, at] = made[later, at]
            sides[later, at] = self.parts[1 - later, sides[later, at]]
        return apart

    def piece_counts(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every prefix of pieces of ``data``, from the empty one on, and where each piece's begin."""
        text = data[flat_index(starts, sizes)]
        begins = np.cumsum(sizes) - sizes
        gaps = begins + np.arange(len(sizes))  # a piece of n bytes has n + 1 places
        words = _words(text)
        left = np.repeat(begins + sizes, sizes) - np.arange(len(text))
        gap = np.arange(len(text)) + np.repeat(np.arange(len(sizes)), sizes)
        behind = np.arange(len(text)) - np.repeat(begins, sizes)
        hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        places = np.arange(len(text))
        for n, table in self.by_length:
            places = places[left[places] >= n]
            if not len(places):
                break
            ids = table(self._key(text, words, places, n))
            found = np.flatnonzero(ids >= 0)
            at, ids = places[found], ids[found]
            if n > 8 and len(at):  # compare byte by byte what a mixed key has found
                same = (text[at[:, None] + np.arange(n)] == self.data[self.offsets[ids][:, None] + np.arange(n)]).all(1)
                at, ids = at[same], ids[same]
            hits.append((gap[at], np.full(len(at), n, np.int32), ids))
            hits[-1] += (behind[at] + n,)
        froms, lengths, ids, ends = (np.concatenate(c) for c in zip(*hits)) if hits else (np.zeros(0, np.int64),) * 4
        last = np.full(len(text) + len(sizes), -1, dtype=np.int64)
        counts = np.zeros(len(last), dtype=np.int32)
        long = np.repeat(sizes > _SIDE_BY_SIDE, sizes + 1)
        short = np.flatnonzero(~long[froms])
        short = short[np.argsort(ends[short], kind="stable")]
        steps = np.searchsorted(ends[short], np.arange(1, _SIDE_BY_SIDE + 2))
        for a, b in zip(steps[:-1], steps[1:]):
            take = short[a:b]
            before, token = last[froms[take]], ids[take]
            fits = before < 0
            inner = np.flatnonzero(~fits)
            fits[inner] = self.apart(before[inner], token[inner])
            take = take[fits]
            to = froms[take] + lengths[take]
            last[to], counts[to] = ids[take], counts[froms[take]] + 1
        rest = np.flatnonzero(long[froms])
        if len(rest):
            self._one_by_one(froms[rest], lengths[rest], ids[rest], last, counts)
        return counts, gaps

    def known_counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where in ``self.counts`` those of each piece begin; pieces met before are not counted again."""
        if self.used > _KEPT_COUNTS:
            self._forget()
        n = len(data)
        up, down = powers(_HASH_STEP, n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(0x51ED27)) * up[:n], out=sums[1:])
        keys = mix((sums[ends] - sums[starts]) * down[starts]) + (ends - starts).astype(np.uint64) | np.uint64(1)
        heads = _words(data)[starts] & _MASKS[np.minimum(ends - starts, 8)]
        slots = (keys >> np.uint64(64 - _KEPT_BITS)).astype(np.int64)
        at = self.kept_at[slots].astype(np.int64)
        new = np.flatnonzero((self.kept_keys[0][slots] != keys) | (self.kept_keys[1][slots] != heads))
        if len(new):
            _, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            sizes = ends[first] - starts[first]
            counts, gaps = self.piece_counts(data, starts[first], sizes)
            if self.used + len(counts) > len(self.counts):
                self.counts = np.concatenate([self.counts[: self.used], np.zeros(self.used + 2 * len(counts), np.int32)])
            self.counts[self.used : self.used + len(counts)] = counts
            gaps += self.used
            self.used += len(counts)
            at[new] = gaps[which]
            # Several new pieces may want one slot: write whole entries in one order.
            slots = slots[first]
            self.kept_at[slots], self.kept_keys[0][slots], self.kept_keys[1][slots] = gaps, keys[first], heads[first]
        return at

    def _one_by_one(self, froms: np.ndarray, lengths: np.ndarray, ids: np.ndarray, last: np.ndarray, counts: np.ndarray) -> None:
        """The same for long pieces: the longest tokens first at each place, pairs met before from memory."""
        order = np.lexsort((-lengths, froms + lengths))
        met: dict[tuple[int, int], bool] = {}
        done = -1
        for start, n, token in zip(froms[order].tolist(), lengths[order].tolist(), ids[order].tolist()):
            to = start + n
            if to == done:
                continue
            pair = int(last[start]), token
            if pair[0] >= 0 and pair not in met:
                met[pair] = bool(self.apart(np.array(pair[:1]), np.array(pair[1:]))[0])
            if pair[0] < 0 or met[pair]:
                last[to], counts[to], done = token, counts[start] + 1, to

    def text_counts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every prefix (by character) of the texts between ``bounds``, and how many prefixes each has.

        Texts are split without regard to special tokens.
        """
        n = len(data)
        if not n:
            return np.zeros(0, np.int64), np.zeros(len(bounds) - 1, np.int64)
        kind = self.splitter.kinds(data)
        starts = self.splitter.pieces(data, bounds)
        # A prefix that ends in white space has all of it as one piece.
        space = kind == SPACE
        fresh = space.copy()
        fresh[1:] &= ~space[:-1]
        edge = bounds[bounds < n]
        fresh[edge] = space[edge]
        runs = np.flatnonzero(fresh)
        stop = np.ones(n + 1, dtype=bool)
        stop[:-1] = ~space
        stop[bounds] = True
        stops = np.flatnonzero(stop)
        run_ends = stops[np.searchsorted(stops, runs, side="right")]
        units = np.concatenate([starts, runs])
        ends = np.concatenate([np.append(starts[1:], n), run_ends])
        gaps = self.known_counts(data, units, ends)
        counts = self.counts
        # Tokens before each piece, from its text's start.
        totals = np.concatenate([[0], np.cumsum(counts[gaps[: len(starts)] + ends[: len(starts)] - starts])])
        text_of = np.searchsorted(bounds, starts, side="right") - 1
        before = totals[:-1] - totals[np.searchsorted(starts, bounds[text_of])]
        ahead = np.ones(n + 1, dtype=bool)
        ahead[:-1] = (data & 0xC0) != 0x80
        places = np.flatnonzero(ahead[1:])  # the last byte of each character
        piece = np.searchsorted(starts, places, side="right") - 1
        unit = piece.copy()
        in_space = np.flatnonzero(space[places])
        unit[in_space] = len(starts) + np.searchsorted(runs, places[in_space], side="right") - 1
        piece[in_space] = np.searchsorted(starts, units[unit[in_space]])
        out = before[piece] + counts[gaps[unit] + places + 1 - units[unit]]
        # The apostrophe of a contraction that isn't complete stands alone.
        padded = np.append(kind, [0])
        broken = starts[(data[starts] == 39) & (np.append(starts[1:], n) - starts == 3) & (padded[starts + 1] == LETTER)]
        at = np.searchsorted(places, broken + 1)
        out[at] = before[piece[at]] + 2
        return out, np.diff(np.searchsorted(places, bounds))

    def column_counts(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, bool]]:
        """Parts of a text column: (first row, characters before, counts, prefixes by row, whether the rows end here).

        A part holds several whole texts, or a piece of one long text, cut where
        no token can cross.
        """
        offsets, data = string_buffers(column)
        marks = re.compile(b"|".join(re.escape(t.encode()) for t in sorted(self.special, key=len, reverse=True))) if self.special else None
        for a, b in row_slices(offsets, _PART):
            at, chars, tokens = int(offsets[a]), 0, 0
            while True:
                to = int(offsets[b])
                if b == a + 1 and to - at > _PART:
                    to = self._cut(data, at, to)
                bounds = np.clip(offsets[a : b + 1], at, to) - at
                counts, sizes = self._with_special(data[at:to], bounds, marks)
                yield a, chars, counts + tokens, sizes, to == offsets[b]
                if to == offsets[b]:
                    break
                at, chars, tokens = to, chars + len(counts), tokens + int(counts[-1])

    def _cut(self, data: np.ndarray, at: int, end: int) -> int:
        """Where a long text can be cut: white space or another sign follows a letter, white space any other sign."""
        size = _PART
        while at + size < end:
            to = at + size
            while (data[to] & 0xC0) == 0x80:
                to -= 1
            kind = self.splitter.kinds(data[at:to])
            places = np.flatnonzero((kind[1:] != kind[:-1]) & ((kind[1:] == SPACE) | (kind[:-1] == LETTER))) + 1
            inside = [m for t in self.special for m in range(1, len(t.encode()))]
            for place in places[::-1][:1000].tolist():
                near = data[at + max(0, place - len(inside)) : at + place + len(inside)].tobytes()
                if not any(t.encode() in near for t in self.special):
                    return at + place
            size *= 2
        return end

    def _with_special(self, data: np.ndarray, bounds: np.ndarray, marks: re.Pattern | None) -> tuple[np.ndarray, np.ndarray]:
        """Counts where special tokens written out in a text are one token each; a prefix that cuts one has its letters."""
        spans = [m.span() for m in marks.finditer(data.data)] if marks else []
        spans = [(s, e) for s, e in spans if np.searchsorted(bounds, s, side="right") == np.searchsorted(bounds, e, side="left")]
        if not spans:
            return self.text_counts(data, bounds)
        cuts = np.unique(np.concatenate([bounds, [e for _, e in spans]]))
        counts, sizes = self.text_counts(data, cuts)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        for s, e in spans:  # in order, so that the counts before are final
            part = int(np.searchsorted(cuts, e)) - 1
            own = chars[s] > ends[part]
            counts[chars[e] - 1] = (counts[chars[s] - 1] if own else 0) + 1
        out = counts.copy()
        owner = np.searchsorted(bounds, cuts[:-1], side="right") - 1
        total = 0
        for part in range(len(sizes)):
            if part and owner[part] != owner[part - 1]:
                total = 0
            out[ends[part] : ends[part + 1]] += total
            if sizes[part]:
                total = int(out[ends[part + 1] - 1])
        return out, np.diff(chars[bounds])


def prefix_counts(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Replace the text by ``tokens``: entry i is the number of tokens of its first ``first_char`` + i characters.

    ``tokenizer`` is the path of a byte-level BPE file.  A text of up to half a
    megabyte gives one row; a longer one gives a row per part, of which ``last``
    marks the final one.  A null or empty text gives one row without entries.
    Other columns stay on each row, except those with the names of new ones.
    """
    ship_package(docs.sparkSession)
    vocabulary = load_vocabulary(tokenizer or default_tokenizer())
    made = ["first_char", "tokens", "last"]
    names = [c for c in docs.columns if c not in (text_col, *made)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(vocabulary)
        for batch in batches:
            for first, chars, counts, sizes, last in counter.column_counts(batch[text_col]):
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts.astype(np.int32)))
                rows = batch.slice(first, len(sizes))
                own = [pa.array(np.full(len(sizes), chars)), column, pa.array(np.full(len(sizes), last))]
                yield pa.RecordBatch.from_arrays([*own, *(rows[n] for n in names)], names=[*made, *names])

    ddl = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    kept = docs.select(text_col, *(F.col(f"`{n}`") for n in names))
    return kept.mapInArrow(run, "first_char long, tokens array<int>, last boolean" + ddl)


_counters: dict[int, PrefixCounter] = {}


def counter_for(vocabulary: Vocabulary) -> PrefixCounter:
    """This process's counter for a vocabulary, so that kept pieces serve later tasks."""
    key = hash(vocabulary.tokens.data)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PrefixCounter(vocabulary)
    return _counters[key]


def tokens_before(prefixes: DataFrame, chars: int, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text's first ``chars`` characters, or of the whole text if it is shorter.

    Takes the rows of ``prefix_counts`` and returns one row per text, without its counts.
    """
    place = F.lit(chars) - F.col("first_char")
    size = F.size("tokens")
    holds = (place <= size) | F.col("last")
    found = prefixes.where((place > 0) & holds | F.col("last") & (size == 0) | (F.lit(chars) <= 0) & (F.col("first_char") == 0))
    count = F.when((size == 0) | (place <= 0), 0).otherwise(F.get("tokens", F.least(place, size).cast("int") - 1))
    return found.withColumn(name, count.cast("long")).drop("first_char", "tokens", "last")


def fitting_prefix(prefixes: DataFrame, keys: list[str], budget: int, name: str = "n_chars") -> DataFrame:
    """For each text, named by ``keys``, the most characters from its start on that take at most ``budget`` tokens."""

    def last_within(tokens: Column) -> Column:
        from_end = F.array_position(F.transform(F.reverse(tokens), lambda n: n <= budget), True)
        return F.when(from_end > 0, F.size(tokens) + 1 - from_end).otherwise(0)

    fits = last_within(F.col("tokens"))
    return prefixes.groupBy(*keys).agg(F.max(F.when(fits > 0, F.col("first_char") + fits).otherwise(0)).alias(name))


def token_counts(spark, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it goes beyond the token limit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = prefix_counts(docs.withColumn("n_bytes", F.octet_length("text").cast("long"))).where("last")
    n_tokens = F.when(F.size("tokens") == 0, 0).otherwise(F.element_at("tokens", -1)).cast("long")
    return whole.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
