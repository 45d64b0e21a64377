"""Repetition rules, byte-level BPE and toxicity scores against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import numpy as np
import pytest

from terramosaic.llm import byte_bpe, repetition

# Made-up texts: repeated lines and windows, symbols, other scripts, white space of all kinds, one long text.
TEXTS = [None, "", " \n\t ", "one two", "a b c a b c", "Same line\nother\nSame line\n\nSame line ", "x|y <b> #1 é日本 🙂 z",
         "tail\r\nmixed\x0b\x0cspaces  here", " ".join(f"w{i % 7}" for i in range(90)), "it's 12 o'clock,  isn't it?\n\n ",
         " ".join(f"v{i}" for i in range(60_000)), "line of words\n" * 30, "\x1c odd \x1f\x85 marks   here"]


def test_repetition_measures_match_a_plain_count():
    for text in TEXTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = {w: 0 for w in windows}
        for w in windows:
            count[w] += 1
        inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]
        counts, shares = repetition.measure(text.encode())
        assert counts == want, text[:50]
        for n, share in zip(repetition.MAX_NGRAM_COVERAGE, shares[1:]):
            seen, covered = set(), set()
            for i in range(len(words) - n + 1):
                if (gram := tuple(words[i:i + n])) in seen:
                    covered.update(range(i, i + n))
                seen.add(gram)
            total = sum(map(len, words))
            assert share == pytest.approx(sum(len(words[i]) for i in covered) / max(1, total))


def test_repetition_verdicts(spark):
    rng = random.Random(2)
    clean = " ".join(f"w{rng.randrange(10**6)}" for _ in range(200))
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, clean), (2, "short text"), (3, "word " * 100), (4, " ".join([passage, clean[:300], passage])), (5, None)]
    got = {r.doc_id: r for r in repetition.repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert [got[i].base_failed for i in (1, 2, 3, 5)] == [False, True, True, True]
    assert repetition.repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_byte_bpe_round_trip(spark):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    bpe = byte_bpe.encoding(ranks.read_bytes())
    for text in [*TEXTS[1:], "ab  cd " * 20_000, "x" * 300_000]:
        cut = list(byte_bpe.parts(text, 50))
        assert "".join(cut) == text
        assert [i for part in cut for i in bpe.encode_ordinary(part)] == bpe.encode_ordinary(text)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in byte_bpe.token_ids(docs, str(ranks)).collect():
        assert bpe.decode_bytes(r.ids) == (TEXTS[r.doc_id] or "").encode()
    assert byte_bpe.token_digests(docs.limit(0), str(ranks)).count() == 0


def _labelled(n: int, seed: int):
    """Made-up texts that are toxic only where an insult meets a group; either word alone is harmless."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(3000)}" for _ in range(40)] + ["insultword"] * insult + ["groupname"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return rows
