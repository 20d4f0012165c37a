"""Byte-level BPE in numpy: split text into pieces, merge pairs by a segment tree, decode.

A piece's adjacent symbol pairs are the leaves of a segment tree, each holding
the pair's merge rank and its place.  The root is the leftmost pair of lowest
rank, hence the next merge.  A merge changes three leaves, so each costs three
updates of logarithmic length, and merging ends when no pair at the root has a
rank.  Short pieces are merged side by side, one tree per column of an array.
Pieces met before come from a table of bounded size, as words repeat.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gradewell.llm.wordhash import mix, powers, row_slices, string_buffers

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
_NONE = np.int64(1) << np.int64(62)
_HASH_STEP = 0xA0761D6478BD642F
#: Pieces kept from earlier texts, as a power of two, and their ids at most.
_KEPT_BITS, _KEPT_IDS = 20, 8_000_000
#: Longer pieces are merged one by one.
_SIDE_BY_SIDE = 64
#: Bytes of text encoded at once: enough new pieces to merge side by side.
_SLICE = 1 << 20


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Tokens:
    """The bytes that each id stands for."""

    data: bytes
    offsets: np.ndarray

    def decode(self, ids: np.ndarray, bounds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the ids, ``step`` ids at a time, and where those of the ids before each bound end."""
        data = np.frombuffer(self.data, np.uint8)
        sizes = np.diff(self.offsets).astype(np.int32)[ids]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        out = np.empty(ends[-1], np.uint8)
        for at in range(0, len(ids), step):
            part = slice(at, at + step)
            out[ends[at] : ends[min(at + step, len(ids))]] = data[flat_index(self.offsets[ids[part]], sizes[part])]
        return out, ends[bounds]


@dataclass(frozen=True)
class Vocabulary:
    """What a byte-level BPE tokenizer file holds, as arrays."""

    merge_keys: np.ndarray  # left id * 2**32 + right id, ascending
    merge_ranks: np.ndarray  # in the order of merge_keys
    merged: np.ndarray  # id that the merge of each rank makes
    byte_ids: np.ndarray
    tokens: Tokens
    special: dict[str, int]
    class_starts: np.ndarray  # first code point of each run of one character class
    classes: np.ndarray


def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """First code point and class of each run of one class, in the tokenizers library's Unicode version."""
    from tokenizers import Regex, pre_tokenizers

    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    text = "".join(map(chr, points))
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        others = pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(text)
        inside = np.ones(len(points), dtype=bool)
        for _, (start, end) in others:
            inside[start:end] = False
        classes[points[inside]] = kind
    starts = np.concatenate([[0], np.flatnonzero(classes[1:] != classes[:-1]) + 1])
    return starts, classes[starts]


@functools.lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file of the ``tokenizers`` library with byte-level BPE."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab = spec["model"]["vocab"]
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    # Printable bytes stand for themselves in the file, the others for 256, 257, ...
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    shown = [chr(b if b in plain else next(others)) for b in range(256)]
    byte_of = {c: b for b, c in enumerate(shown)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items() if t not in special}
    tokens |= {i: t.encode() for t, i in special.items()}
    listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    keys = np.array([(vocab[a] << 32) + vocab[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys)
    starts, classes = _character_classes()
    return Vocabulary(
        keys[order], order.astype(np.int64), np.array([vocab[a + b] for a, b in merges], dtype=np.int64),
        np.array([vocab[c] for c in shown], dtype=np.int64),
        Tokens(b"".join(listed), np.concatenate([[0], np.cumsum([len(t) for t in listed])])), special, starts, classes,
    )


def flat_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, .. of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Splitter:
    """Cuts texts into the pieces that merges never cross."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        points = np.repeat(vocabulary.classes, np.diff(np.append(vocabulary.class_starts, 0x110000)))
        self.point_classes = points
        self.byte_classes = np.concatenate([points[:128], np.full(128, OTHER, np.uint8)])

    def kinds(self, data: np.ndarray) -> np.ndarray:
        """The class of the character that each byte belongs to."""
        kind = self.byte_classes[data]
        leads = np.flatnonzero(data >= 0xC0)
        if len(leads):
            lead = data[leads].astype(np.int32)
            wide = 1 + (lead >= 0xE0) + (lead >= 0xF0)
            point = np.where(wide == 1, lead & 0x1F, np.where(wide == 2, lead & 0x0F, lead & 0x07))
            for k in (1, 2, 3):
                use = np.flatnonzero(wide >= k)
                point[use] = (point[use] << 6) | (data[leads[use] + k] & 0x3F)
            of = self.point_classes[point]
            kind[leads] = of
            for k in (1, 2, 3):
                use = np.flatnonzero(wide >= k)
                kind[leads[use] + k] = of[use]
        return kind

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the pieces of texts start; ``bounds`` are the texts' ends and starts.

        Pieces are runs of letters, of numbers or of other characters, each with
        one space before it if there is one; English contractions; and the white
        space left.
        """
        kind = self.kinds(data)
        n = len(data)
        begins = np.ones(n + 1, dtype=bool)
        np.not_equal(kind[1:], kind[:-1], out=begins[1:n])
        text_start = np.zeros(n + 1, dtype=bool)
        text_start[bounds] = True
        begins |= text_start
        # The last white space before a word goes with it if it is a plain space, and stands alone otherwise.
        word = np.flatnonzero(begins[1:n] & (kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~text_start[1:n]) + 1
        last = word - 1
        for _ in range(2):
            last -= (data[last] & 0xC0) == 0x80
        begins[last] = True
        begins[word] = data[word - 1] != 32
        mark = np.flatnonzero((data == 39) & begins[:n])
        mark = mark[(mark + 1 < n)]
        mark = mark[~text_start[mark + 1] & ~((data[mark] == 39) & (kind[mark + 1] != LETTER))]
        if len(mark):
            padded = np.append(data, [0, 0])
            one, two = padded[mark + 1], padded[mark + 2]
            two = np.where(text_start[np.minimum(mark + 2, n)], 0, two)
            short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
            long = ((one == 114) & (two == 101)) | ((one == 118) & (two == 101)) | ((one == 108) & (two == 108))
            begins[mark[short | long] + 1] = False
            begins[mark[short] + 2] = True
            begins[mark[long] + 3] = True
        return np.flatnonzero(begins[:n])


class Encoder(Splitter):
    """Encodes texts with a vocabulary; keeps the pieces that it has merged."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        # One probe finds nearly every pair's rank; pairs that share a slot are searched.
        self.pair_bits = np.uint64(64 - 20)
        slots = self._pair_slot(vocabulary.merge_keys)
        self.pair_keys = np.full(1 << 20, -1, dtype=np.int64)
        self.pair_ranks = np.full(1 << 20, _NONE >> 32, dtype=np.int64)
        self.pair_keys[slots] = vocabulary.merge_keys
        self.pair_ranks[slots] = vocabulary.merge_ranks
        self.pair_shared = np.zeros(1 << 20, dtype=bool)
        self.pair_shared[np.flatnonzero(np.bincount(slots, minlength=1 << 20) > 1)] = True
        self.rank_of = dict(zip(vocabulary.merge_keys.tolist(), vocabulary.merge_ranks.tolist()))
        self._forget()

    def _forget(self) -> None:
        self.kept_keys = np.zeros(1 << _KEPT_BITS, dtype=np.uint64)
        self.kept_at = np.zeros(1 << _KEPT_BITS, dtype=np.int64)
        self.kept_n = np.zeros(1 << _KEPT_BITS, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.used = 0

    def _pair_slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.pair_bits).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        slots = self._pair_slot(keys)
        ranks = np.where(self.pair_keys[slots] == keys, self.pair_ranks[slots], _NONE >> 32)
        again = np.flatnonzero(self.pair_shared[slots])
        if len(again):
            at = np.minimum(np.searchsorted(self.v.merge_keys, keys[again]), len(self.v.merge_keys) - 1)
            ranks[again] = np.where(self.v.merge_keys[at] == keys[again], self.v.merge_ranks[at], _NONE >> 32)
        return ranks

    def _merge_columns(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most leaves + 1 bytes; their ids and how many each has."""
        m, wide = len(starts), leaves + 1
        place = np.arange(wide)[:, None]
        inside = place < sizes
        symbols = np.where(inside, self.v.byte_ids[data[np.minimum(starts + place, len(data) - 1)]], -1)
        after = np.minimum(np.where(inside, place + 1, wide), sizes)  # the next symbol's place, or the size
        before = np.broadcast_to(place - 1, (wide, m)).copy()
        tree = np.full((2 * leaves, m), _NONE, dtype=np.int64)
        pairs = self._ranks(symbols[:-1].ravel(), symbols[1:].ravel()).reshape(leaves, m)
        tree[leaves:] = np.where(inside[1:], (pairs << 32) + place[:-1], _NONE)
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
        column = np.flatnonzero(tree[1] < _NONE)

        def update(leaf: np.ndarray, of: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = leaf + leaves
            tree[node, of] = value
            while leaves > 1 and node[0] > 1:
                node = node >> 1
                tree[node, of] = np.minimum(tree[2 * node, of], tree[2 * node + 1, of])

        while len(column):
            root = tree[1, column]
            left = root & 0xFFFFFFFF
            new = self.v.merged[root >> 32]
            right = after[left, column]
            behind = after[right, column]
            symbols[left, column], symbols[right, column] = new, -1
            after[left, column] = behind
            gone = right < leaves
            if gone.any():
                update(right[gone], column[gone], _NONE)
            more = behind < sizes[column]
            at, of = behind[more], column[more]
            before[at, of] = left[more]
            fresh = np.full(len(column), _NONE)
            fresh[more] = (self._ranks(new[more], symbols[at, of]) << 32) + left[more]
            open_pair = left < leaves
            if open_pair.any():
                update(left[open_pair], column[open_pair], fresh[open_pair])
            ahead = before[left, column]
            has = np.flatnonzero(ahead >= 0)
            if len(has):
                of, at = column[has], ahead[has]
                update(at, of, (self._ranks(symbols[at, of], new[has]) << 32) + at)
            column = column[tree[1, column] < _NONE]
        left_over = symbols.T >= 0
        return symbols.T[left_over], left_over.sum(1)

    def _merge_one(self, piece: np.ndarray) -> list[int]:
        """The same tree for one long piece."""
        symbols = self.v.byte_ids[piece].tolist()
        n = len(symbols)
        leaves = 1 << max(0, (n - 2).bit_length())
        none, ranks, merged = int(_NONE), self.rank_of, self.v.merged
        tree = [none] * (2 * leaves)
        for i in range(n - 1):
            rank = ranks.get((symbols[i] << 32) + symbols[i + 1])
            if rank is not None:
                tree[leaves + i] = (rank << 32) + i
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def update(leaf: int) -> None:
            node = leaf + leaves
            rank = ranks.get((symbols[leaf] << 32) + symbols[after[leaf]]) if symbols[leaf] >= 0 and after[leaf] < n else None
            tree[node] = none if rank is None else (rank << 32) + leaf
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < none:
            left, new = tree[1] & 0xFFFFFFFF, int(merged[tree[1] >> 32])
            right = after[left]
            symbols[left], symbols[right] = new, -1
            after[left] = after[right]
            if after[right] < n:
                before[after[right]] = left
            if right < n - 1:
                update(right)
            update(left)
            if before[left] >= 0:
                update(before[left])
        return [s for s in symbols if s >= 0]

    def merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of ``data``, one piece after the other, and how many each has."""
        counts = np.ones(len(starts), dtype=np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for leaves in (1, 2, 4, 8, 16, 32, _SIDE_BY_SIDE):
            chosen = np.flatnonzero((sizes > low) & (sizes <= leaves + 1))
            for at in range(0, len(chosen), 20_000):
                take = chosen[at : at + 20_000]
                ids, counts[take] = self._merge_columns(data, starts[take], sizes[take], leaves)
                found.append((take, ids))
            low = leaves + 1
        for i in np.flatnonzero(sizes > low):
            ids = self._merge_one(data[starts[i] : starts[i] + sizes[i]])
            counts[i] = len(ids)
            found.append((np.array([i]), np.array(ids)))
        out = np.zeros(int(counts.sum()), dtype=np.int32)
        begins = np.cumsum(counts) - counts
        for take, ids in found:
            out[flat_index(begins[take], counts[take])] = ids
        return out, counts

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts between ``bounds`` (from 0 to the data's end), and their number by text."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
        starts = self.pieces(data, bounds)
        ends = np.append(starts[1:], len(data))
        up, down = powers(_HASH_STEP, len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(0x51ED27)) * up[: len(data)], out=sums[1:])
        keys = mix((sums[ends] - sums[starts]) * down[starts]) | np.uint64(1)
        slots = (keys >> np.uint64(64 - _KEPT_BITS)).astype(np.int64)
        new = np.flatnonzero(self.kept_keys[slots] != keys)
        at, n = self.kept_at[slots], self.kept_n[slots].astype(np.int64)
        if len(new):
            if self.used > _KEPT_IDS:
                self._forget()
                new = np.arange(len(starts))
            distinct, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            ids, counts = self.merge(data, starts[first], ends[first] - starts[first])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), np.int32)])
            self.ids[self.used : self.used + len(ids)] = ids
            begins = self.used + np.cumsum(counts) - counts
            self.used += len(ids)
            at[new], n[new] = begins[which], counts[which]
            slot = (distinct >> np.uint64(64 - _KEPT_BITS)).astype(np.int64)
            # Several new pieces may want one slot: write whole entries in one order.
            self.kept_at[slot], self.kept_n[slot], self.kept_keys[slot] = begins, counts, distinct
        ids = self.ids[flat_index(at, n)]
        totals = np.concatenate([[0], np.cumsum(n)])
        return ids, np.diff(totals[np.searchsorted(starts, bounds)])

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, ids by row) for slices of a string column; a null text has none.

        Special tokens written out in a text become their single id.
        """
        offsets, data = string_buffers(column)
        special = self.v.special
        cut = re.compile(b"(" + b"|".join(re.escape(t.encode()) for t in sorted(special, key=len, reverse=True)) + b")") if special else None
        for a, b in row_slices(offsets, _SLICE):
            part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            marks = [m.span() for m in cut.finditer(part.tobytes())] if cut else []
            marks = [(s, e) for s, e in marks if np.searchsorted(bounds, s, side="right") == np.searchsorted(bounds, e, side="left")]
            if not marks:
                yield a, *self.encode(part, bounds)
                continue
            own = np.array(marks)
            cuts = np.unique(np.concatenate([bounds, own.ravel()]))
            ids, counts = self.encode(part, cuts)
            whole = np.searchsorted(cuts, own[:, 0])  # these parts are one special token each
            begins = np.cumsum(counts) - counts
            keep = np.ones(len(ids), dtype=bool)
            keep[flat_index(begins[whole] + 1, counts[whole] - 1)] = False
            ids[begins[whole]] = [special[part[s:e].tobytes().decode()] for s, e in marks]
            counts[whole] = 1
            totals = np.concatenate([[0], np.cumsum(counts)])
            yield a, ids[keep], np.diff(totals[np.searchsorted(cuts, bounds)])


_encoders: dict[tuple[int, int], Encoder] = {}


def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """This process's encoder for a vocabulary, so that kept pieces serve later tasks."""
    key = len(vocabulary.merge_keys), hash(vocabulary.tokens.data)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]
