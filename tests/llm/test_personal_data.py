"""Personal data: places of exact formats against plain patterns, further candidates, and redaction."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from terramosaic.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _expected(text):
    spans = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((m.start(), order, m.end(), kind))
    return sorted(spans)


def _card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if _luhn(digits + d))


def _texts():
    """Made-up personal data between words, and strings that nearly look like it."""
    rng = random.Random(11)
    pieces = [lambda: f"a.b{rng.randrange(99)}@mail-{rng.randrange(9)}.example.com", lambda: ".".join(str(rng.randrange(300)) for _ in range(rng.randrange(3, 9))),
              lambda: _card(rng), lambda: "-".join(re.findall("....", _card(rng))), lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}",
              lambda: str(rng.randrange(10 ** rng.randrange(1, 20))), lambda: hashlib.md5(str(rng.random()).encode()).hexdigest(), lambda: "é🙂 wörd",
              lambda: rng.choice(["x@y", "a@b.c+d@e.f", "1.2.3.4.5.6.7.8", "+ 1 2", "a@b..c", "@", "001.2.3.0255", "12  34", "+12 (3", "--", "\n"])]
    texts = [rng.choice([" ", "", " word "]).join(rng.choice(pieces)() for _ in range(rng.randrange(1, 30))) for _ in range(400)]
    return [None, "", "7" * 50_000, "a" * 50_000 + "@", " ".join(_card(rng) for _ in range(700)).replace(" ", " x "), *texts]


def test_exact_formats_match_plain_patterns(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for r in personal_data.span_report(docs).collect():
        want = _expected(texts[r.doc_id] or "")
        named = [f"{kind}:{start}:{end}" for start, _, end, kind in want]
        assert r.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest(), texts[r.doc_id][:300]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[3] == k for s in want) for k in PLAIN]
        assert set(named) <= set(r.spans.split(","))
    assert personal_data.span_report(docs.limit(0)).count() == 0


def test_trees_accept_numbers_like_the_known_ones(spark):
    rng = random.Random(5)
    texts = [f"word call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} word {i}" for i in range(400)]
    texts += [f"word key={rng.randrange(10 ** 17, 10 ** 18)}ab{rng.randrange(10 ** 12)} word {i}" for i in range(400)]
    texts += ["please call (212) 555-0187 today", "digest=12345678901ab"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    got = {r.doc_id: r.spans for r in personal_data.span_report(docs).where("doc_id >= 800").collect()}
    assert got == {800: "phone:12:26", 801: ""}
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns
    assert clean.where("doc_id = 800").first().text == "please call [phone] today"


def test_national_numbers_and_spelled_addresses_are_found_however_many(spark):
    """Made-up contacts: half or all of the numbers lack the country code, half or all of the addresses the sign."""
    rng = random.Random(6)
    for plain in (300, 0):
        texts = []
        for i in range(300 + plain):
            number = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
            texts.append(f"word +1 {number} word jo{i}@example.com end" if i < plain else f"word {number} word jo{i} (at) example (dot) com end")
        other = ["order 2125550187 was sent", f"sum {hashlib.md5(b'x').hexdigest()} 77bbad7470461894fd3b", "4 apples @ 2.50 each", "y = x @ self.weight",
                 "rows 120 340 5100 212 555 0187 33 12", "card 4111 1111 1111 1112 fails"]
        docs = spark.createDataFrame(list(enumerate(texts + other)), "doc_id long, text string")
        clean = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
        assert set(clean[:len(texts)]) == {"word [phone] word [email] end"}
        assert clean[len(texts):] == other


def test_redaction_joins_overlapping_spans(spark):
    docs = spark.createDataFrame([(1, "é 4111111111111111 a@b.co, 10.0.0.1 end", 39), (2, None, None), (3, "+4111111111111 x", 1)],
                                 "doc_id long, text string, n_chars long")
    got = personal_data.redact(docs, length="n_chars").orderBy(F.col("doc_id")).collect()
    assert [tuple(r) for r in got] == [(1, "é [card] [email], [ip] end", 26), (2, None, None), (3, "[phone] x", 9)]
