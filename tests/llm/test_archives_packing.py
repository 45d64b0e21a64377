"""Web archives and sequence packing: round trips and brute-force checks on made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from terramosaic.llm import jobs, packing, warc
from tests.compare import assert_same
from tests.llm.test_texts import TEXTS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_matches_sql(spark, data_root, folder):
    found = jobs.run_web_archive(spark, f"{data_root}/{folder}")
    assert_same(found.select(found.columns[:5]), jobs.WEB_ARCHIVE_SQL, f"{data_root}/{folder}")


def test_archive_of_odd_pages_in_global_order(spark):
    body = "same body \r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://www.b.example/x#top", body), (3, "http://b.example:80/x", body), (None, None, body), (4, "bad\r\nurl", None),
            (6, "http://[broken", "é" * 60), (7, "http://a.b.example/?q=1", "x" * 99), (8, "http://b.example/x", "x" * 99), (3, "http://b.example/x", body)]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "response", None), (3, "response", None), (3, "response", None), (4, "response", None), (5, "revisit", 3),
        (6, "response", None), (7, "response", None), (8, "response", None)]
    order = [(r.url_key, r.captured) for r in got]
    assert order == sorted(order)
    assert [r.page_id for r in got if r.url_key == "example,b)/x"] == [3, 3, 5, 8]
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_small_archives_and_ranges_give_the_same_index(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    whole = warc.archive_pages(pages).collect()
    small = warc.archive_pages(pages, archive_records=7, merge_rows=5)
    assert small.rdd.getNumPartitions() >= len(whole) / 5
    found = small.collect()
    assert max(Counter(r.archive for r in found).values()) <= 7
    assert [(r.url_key, r.captured, r.page_id) for r in found] == [(r.url_key, r.captured, r.page_id) for r in whole]
    assert sorted(map(repr, (r[:5] for r in found))) == sorted(map(repr, (r[:5] for r in whole)))


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(3)
    for runs in range(1, 12):
        parts = [sorted(rng.choices(range(50), k=rng.randrange(1, 9))) for _ in range(runs)]
        keys, starts = sum(parts, []), np.cumsum([0] + [len(p) for p in parts[:-1]]).tolist()
        assert [keys[i] for i in warc.merge_order(keys, starts)] == sorted(keys)


def _check_sequences(pieces, capacity):
    """Each sequence is filled from 0 without gaps or overlaps; returns the share of padding."""
    by = defaultdict(list)
    for p in pieces:
        by[p.sequence_id].append((p.offset, p.length))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    return 1 - sum(p.length for p in pieces) / (len(by) * capacity)


def test_packing_keeps_every_token_once(spark):
    path = jobs.word_tokenizer()
    texts = [*TEXTS, "It's. O'Clock's, A.B., İstanbul ΣΑΣ <|endoftext|> é. x..", *(f"text {i} " * (i % 90) for i in range(300))]
    rows = [(i if i % 50 else None, t) for i, t in enumerate(texts)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    by = defaultdict(list)
    for p in got:
        by[p.doc_id].append(p)
    for i, text in rows:
        if i is None:
            continue
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert _check_sequences(got, 256) < 0.03
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_ids_equal_the_tokenizer_for_every_letter_and_script():
    path = jobs.word_tokenizer()
    own, direct = packing.WordTokenizer(Path(path).read_text()), Tokenizer.from_file(path)
    direct.encode_special_tokens = True
    rng = random.Random(1)
    texts = [f"a{c}, b {c}. {c}! x{c}" for c in map(chr, range(0x110000)) if c.isalpha()]
    blocks = [*range(0x20, 0x600), *range(0x900, 0xD80), *range(0x1E00, 0x2000), *range(0x3040, 0x3100), *range(0xAC00, 0xAC80), *range(0xFB1D, 0xFB50)]
    texts += ["".join(chr(rng.choice(blocks)) if rng.random() < 0.7 else rng.choice(" ,.!' ") for _ in range(40)) for _ in range(20_000)]
    for found, wanted in zip(own.encode(pa.array(texts)), direct.encode_batch(texts, add_special_tokens=False)):
        assert found.tolist() == wanted.ids


def test_plan_places_every_length():
    rng = random.Random(4)
    for _ in range(40):
        lengths = {rng.randrange(1, 2048): rng.randrange(1, 3000) for _ in range(rng.randrange(1, 400))}
        placed, sequences = packing.plan(lengths)
        assert (placed[:, 2] * placed[:, 4]).sum() == sum(n * c for n, c in lengths.items())
        assert (placed[:, 6] + placed[:, 4]).max() <= 2048
        assert len(placed) < 64 * 2048  # bounded by the lengths, not by the documents
        assert sequences <= 1.03 * sum(n * c for n, c in lengths.items()) / 2048 + 2
