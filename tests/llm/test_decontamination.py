"""Benchmark passages against a search of every window in every document, on made-up texts."""

from __future__ import annotations

import random
import re

from terramosaic.llm import decontamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, items, window):
    out = []
    for doc in docs:
        words, hit, found = _words(doc[1]), set(), set()
        for item in items:
            own = _words(item[1])
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == own[i:i + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item[0]) if item[0] is not None else None)
        out.append((doc[0], len(words), len(hit), sorted(found - {None})))
    return sorted(out, key=repr)


def test_report_equals_a_search_of_every_window(spark):
    rng = random.Random(3)
    words = ["the", "of", "Ünit", "été", "x9", "alpha", "beta", "İst"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 4, 5, 7, 10, 14, 30])))) for i in range(2, 24)]
    items += [(100, items[5][1]), (100, items[5][1]), (None, items[6][1]), (101, None), (102, " ,. ")]
    docs = [(i, " ".join(rng.choices(words, k=60))) for i in range(12)]
    for i, (_, text) in enumerate(items[:20]):
        docs.append((50 + i, f"Start. {' '.join(rng.choices(words, k=9))}, {text.upper()} -- {text[:25]}"))
    docs += [(90, None), (91, ""), (92, "..."), (93, items[3][1] + " gap " + items[3][1]), docs[14], docs[14], (None, docs[15][1]),
             (94, "plain " * 30_000 + items[9][1])]
    table = spark.createDataFrame([(*d, 1, "w") for d in docs], "doc_id long, text string, n_words int, window string")
    bench = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, length int")
    short = [d for d in docs if d[0] != 94]
    for window, shingle in ((10, 5), (4, 3), (6, 1)):
        got = [tuple(r) for r in decontamination.overlap_report(table, bench, window, shingle).collect()]
        assert sorted((r for r in got if r[0] != 94), key=repr) == _brute_force(short, items, window)
        assert [r[1] for r in got if r[0] == 94] == [30_000 + len(_words(items[9][1]))]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.overlap_report(docs, none).collect()] == [(1, 2, 0, [])]
    assert decontamination.overlap_report(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
