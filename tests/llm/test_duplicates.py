"""Exact and near-duplicate operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from terramosaic.llm import exact_dedup, jobs, simhash
from tests.compare import assert_same

SCHEMA = "doc_id long, text string, _hash string, lang string"


def _rows():
    """Made-up texts: copies, near copies, shared words, nulls, an empty and a very long text, repeated rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(25)]
    texts = [*base, *base[:8], None, "", " \t", "One two", "one  TWO", "word " * 40_000]
    for text in base[:12]:
        for _ in range(6):
            changed = text.split()
            changed[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(changed))
    rows = [(i, t, "x", "en") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, base[1], None, None), (None, "only null id", None, None)]


def _prints(texts, shingle):
    out = []
    for text in texts:
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        out.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    return out


def _groups(prints, max_bits):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits:
                group[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(prints))]


def test_exact_copies_keep_the_largest_key(spark):
    rows = _rows()
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.label_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        same = [r[0] for r in rows if (r[1] or "") == (text or "")]
        keep = max((k for k in same if k is not None), default=None)
        row = got[doc_id, hashlib.sha256((text or "").encode()).hexdigest()]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), doc_id == keep)


def test_texts_that_share_a_hash_are_told_apart_by_their_bytes(spark, monkeypatch):
    rows = [(i, f"text {i % 7}" + " " * (i % 2), "x", "en") for i in range(60)]
    table = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(exact_dedup, "text_hash", lambda _: F.length(F.lit("all alike")).cast("long"))
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.label_copies(table, bucket_rows=5).collect()}
    assert got == {i: (max(j for j, u, *_ in rows if u == t), sum(u == t for _, u, *_ in rows)) for i, t, *_ in rows}


def test_dropping_copies_leaves_each_text_once(spark):
    rows = _rows()
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, SCHEMA), bucket_rows=3)
    assert left.columns == ["doc_id", "text", "_hash", "lang"]
    got = [(r.doc_id, r.text or "") for r in left.collect()]
    want = {t or "": max((r[0] for r in rows if (r[1] or "") == (t or "") and r[0] is not None), default=None) for _, t, *_ in rows}
    assert sorted(got, key=str) == sorted(((k, t) for t, k in want.items()), key=str)


@pytest.mark.parametrize("large_bucket", [2048, 1])
@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_near_groups_match_all_pairs(spark, max_bits, large_bucket):
    rows = _rows()
    want = _prints([r[1] for r in rows], 3)
    groups = _groups(want, max_bits)
    got = simhash.near_groups(spark.createDataFrame(rows, SCHEMA), 3, max_bits, large_bucket=large_bucket).collect()
    assert sorted(g.fingerprint % 2 ** 64 for g in got) == sorted(want)
    named = {g.fingerprint % 2 ** 64: g.group for g in got}
    pairs = {(named[p], g) for p, g in zip(want, groups)}
    assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
    assert len(set(groups)) < len(set(want))


def test_large_bucket_lookup_matches_pairs():
    rng = np.random.default_rng(1)
    near = np.unique(rng.integers(0, 2 ** 12, 1500))
    links = simhash.link_buckets(np.array([0]), near, 1)
    same = simhash._link_by_flips(near, list(range(12)), 1)
    assert np.array_equal(links, same)
    pairs = np.arange(len(near))
    for i in range(len(near)):
        hit = np.flatnonzero(np.bitwise_count(near ^ near[i]) <= 1)
        simhash._join_up(pairs, np.full(len(hit), i), hit)
    assert np.array_equal(links, pairs)


def test_near_copies_leave_one_of_each_group(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    labels = simhash.label_near_copies(docs)
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    components = {r.component_id for r in labels.collect()}
    assert {r.doc_id for r in left.collect()} == components and left.count() == len(components)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.label_copies(docs).count() == exact_dedup.drop_copies(docs).count() == 0
    assert simhash.label_near_copies(docs).count() == simhash.drop_near_copies(docs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_same(jobs.run_exact_copies(spark, data), jobs.EXACT_COPIES_SQL, data)
