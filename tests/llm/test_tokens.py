"""Encoding against the tokenizers library, the way back, and packing of every id exactly once."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gradewell.llm.bpe import Encoder, default_tokenizer, load_vocabulary
from gradewell.llm.packing import pack_documents, packed_pieces
from gradewell.llm.tokens import decode_column, decode_ids, encode_texts, token_digests


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    out: list[list[int]] = []
    for _, ids, counts in encoder.encode_column(pa.array(texts, pa.string())):
        out += [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])]
    return out


def test_pieces_and_merges_match_the_library(library):
    """Random made-up strings of the characters on which splitting depends."""
    rng = random.Random(3)
    parts = [*" '\n\t\r\x0b\x1c\x85\xa0 　", *"stdmrevl" * 2, *"aB1٣²é漢!_-.\"", "<|endoftext|>", "  ", "'s", "'ll"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(5000)]
    points = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    texts += ["".join(map(chr, rng.choices(points, k=60))) for _ in range(500)]
    texts += [None, "", "x" * 20_000, "ab" * 5_000, "z" * 64, "z" * 65, "z" * 66]
    encoder = Encoder(load_vocabulary(default_tokenizer()))
    for _ in range(2):  # the second time from kept pieces
        assert ids_of(encoder, texts) == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_round_trip_keeps_other_columns(spark, invented_texts):
    docs = spark.createDataFrame(list(enumerate(invented_texts)), "n int, text string").selectExpr("n", "text", "text AS decoded", "'x' AS ids")
    got = {r.n: r.decoded for r in decode_ids(encode_texts(docs)).collect()}
    assert got == {i: t or "" for i, t in enumerate(invented_texts)}
    assert decode_ids(encode_texts(docs.limit(0))).count() == 0


def test_cut_characters_decode_to_replacements(spark, library):
    ids = library.encode("漢", add_special_tokens=False).ids
    encoded = spark.createDataFrame([(1, ids[:1]), (2, None)], "n int, ids array<int>")
    assert {r.n: r.decoded for r in decode_ids(encoded).collect()} == {1: library.decode(ids[:1], skip_special_tokens=False), 2: ""}


def test_token_digests(spark, small_folder, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()}
    for r in token_digests(spark, small_folder).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def check_pieces(rows, want: dict[int, list[int]], window: int) -> None:
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == want.keys()
    for doc, pieces in by_doc.items():
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(want[doc]))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(want[doc][r.start : at], "<u4").tobytes())
        assert at == len(want[doc])
    padding = 0
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window
        padding += 0 if at & (at - 1) == 0 else window - at
    assert padding == 0


def test_every_id_is_packed_once(spark, small_folder, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()}
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    check_pieces(packed_pieces(spark, small_folder).collect(), want, 2048)


def test_odd_texts_are_packed(spark, invented_texts, library):
    docs = spark.createDataFrame(list(enumerate(invented_texts)), "doc_id long, text string").repartition(3)
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(invented_texts)}
    rows = pack_documents(docs, window=256).collect()
    check_pieces(rows, want, 256)
    assert all(r.ids == want[r.doc_id][r.start : r.start + r.length] for r in rows)
    assert pack_documents(docs.limit(0)).count() == 0


def test_neighbours_share_words(spark):
    """Two made-up topics, interleaved: windows must not mix them but where one ends."""
    rng = random.Random(5)
    topics = [[f"{c}{i}topic" for i in range(80)] for c in "ab"]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(topics[i % 2], k=60))) for i in range(200)], "doc_id long, text string").coalesce(1)
    windows: dict[int, set[int]] = {}
    for r in pack_documents(docs).collect():
        windows.setdefault(r.sequence_id, set()).add(r.doc_id % 2)
    assert sum(len(w) > 1 for w in windows.values()) <= 2


def packed_order(docs) -> list[int]:
    """Ids in the order in which their documents were packed."""
    rows = sorted(pack_documents(docs).collect(), key=lambda r: (r.sequence_id, r.offset))
    return list(dict.fromkeys(r.doc_id for r in rows))


def test_all_words_of_a_seed_count(spark):
    """Made-up words: the first text shares 12 rare ones with the second, 60 less rare ones with the last."""
    rare, usual = [f"r{i}" for i in range(12)], [f"u{i}" for i in range(60)]
    texts = [" ".join(rare + usual), " ".join(rare), *(" ".join(usual[i::3]) for i in range(3)), " ".join(usual)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert packed_order(docs)[:2] == [0, 5]


def test_a_window_stays_with_its_seed(spark):
    """Made-up words: the second text is most like the last, but the third is more like the first."""
    a, b, c = ([f"{x}{i}" for i in range(40)] for x in "abc")
    texts = [" ".join(a + b[:5]), " ".join(a[:30] + c), " ".join(a[10:30]), " ".join(c + b[:5]), "filler " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert packed_order(docs) == [0, 1, 2, 3, 4]


def test_words_are_told_apart_by_their_ends(spark):
    """Two made-up topics whose words all begin with the same eight letters."""
    rng = random.Random(6)
    topics = [[f"неразличимо{c}{i}" for i in range(80)] for c in "ab"]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(topics[i % 2], k=60))) for i in range(60)], "doc_id long, text string").coalesce(1)
    kinds = [i % 2 for i in packed_order(docs)]
    assert sum(a != b for a, b in zip(kinds, kinds[1:])) == 1


def test_decoding_a_large_batch_stays_small():
    """20 MB of one made-up sentence in 4,000 rows, then the same as a single row."""
    tokens = load_vocabulary(default_tokenizer()).tokens
    sentence = next(iter(ids_of(Encoder(load_vocabulary(default_tokenizer())), ["one small sentence, again and again. " * 140])))
    many = pa.ListArray.from_arrays(np.arange(4001, dtype=np.int32) * len(sentence), pa.array(np.tile(np.array(sentence, np.int32), 4000)))
    one = pa.ListArray.from_arrays(np.array([0, len(many.values)], np.int32), many.values)
    for column, share in ((many, 0.75), (one, 4)):
        tracemalloc.start()
        size = sum(text.nbytes for _, text in decode_column(tokens, column))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert size > 20_000_000
        assert peak < share * size + 30_000_000
