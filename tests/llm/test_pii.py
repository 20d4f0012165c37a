"""Personal data against the plain patterns; all data in the texts are made up for the tests."""

from __future__ import annotations

import random
import re

from gradewell.llm.pii import find_personal_data, fixed_formats, personal_data_digest, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple[int, int, str]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card":
                total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
                if not 12 <= len(digits) <= 19 or total % 10:
                    continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((*m.span(), kind))
    return sorted(out, key=lambda f: (f[0], list(PATTERNS).index(f[2])))


def test_fixed_formats_match_the_patterns():
    rng = random.Random(11)
    parts = [*"ab.@-_+%() 0123456789٣é\n", "a.b@c.de", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-0000", "@x.y", "1.2.3.4.5.6.7.8"]
    hits = 0
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        want = plain(text)
        hits += len(want)
        assert fixed_formats(text) == want, text
    assert hits > 5000
    assert fixed_formats("9" * 200_000 + " " + "a" * 200_000) == []


def test_contexts_reveal_other_identifiers(spark):
    """Made-up addresses follow the word "contact"; so does a made-up code of no known format."""
    texts = [f"please contact user{i}@mail.example.com today" for i in range(8)]
    texts += ["please contact ZX-4471-99Q today", "section 12345678x here", None, "", "no data"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS spans")
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[8] == [(15, 26, "id")]
    assert [got[i] for i in range(9, 13)] == [[], [], [], []]
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[0] == "please contact [EMAIL] today" and clean[8] == "please contact [ID] today"
    assert [clean[i] for i in range(9, 13)] == texts[9:]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_long_words_before_a_value_are_told_apart(spark):
    """Made-up addresses follow one long word; made-up codes follow it and another long word that begins like it."""
    long = "w" * 100
    texts = [f"{long}a user{i}@mail.example.com" for i in range(8)] + [f"{long}a ZX-4471-99Q", f"{long}b ZX-5582-00R"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[8] == f"{long}a [ID]" and clean[9] == texts[9]


def test_names_before_known_addresses_reveal_other_identifiers(spark):
    """Made-up addresses and a made-up code stand behind the same name, without a space."""
    texts = [f"write to {name}user{i}@mail.example.com" for i in range(8) for name in ("contact=", "Reach:")]
    texts += ["ask contact=ZX-4471-99Q today", "ask reach:ZX-5582-00R today", "ask other=ZX-6693-11S today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert [clean[i] for i in range(16, 19)] == ["ask contact=[ID] today", "ask reach:[ID] today", texts[18]]


def test_every_document(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data_digest(spark, folder).collect():
        spans = [s for s in r.spans.split(",") if s and not s.startswith("id:")]
        assert spans == [f"{k}:{a}:{b}" for a, b, k in plain(texts[r.doc_id] or "")]
        assert r.n_email == sum(s.startswith("email") for s in spans)
