"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from terramosaic.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_force(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if _near(word, other))
        good = bool(near) and -near[0][0] >= 2 * n
        forms[word] = near[0][1] if good else None
        rows[word] = [n, len(near), -near[0][0] if good else None]
    out = []
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, *row))
    return sorted(out)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choices("abcdeéÿÖ", k=rng.randrange(5, 10))) for _ in range(60)] + ["aaaaa", "aaaaaa", "ababab", "bababa"]
    counts = {b: rng.randrange(40, 4000) for b in bases}
    for word in [*bases, *bases]:
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abcdxé") + word[at:], word[:at] + "b" + word[at + 1:]])
            counts.setdefault(word, rng.choice([3, 5, 9, 20, 20, 70]))
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    wanted = _brute_force(counts)
    assert any(r[1] != r[2] for r in wanted if r[1])
    for cell_words in (20_000, 8):
        assert sorted(map(tuple, spelling.group_spellings(words, cell_words=cell_words).collect())) == wanted


def test_vocabulary_counts_whole_texts(spark):
    rng = random.Random(6)
    pool = ["Straße", "naïve", "ÀÉÎõü", "word", "Longer", "longer2longer", "x×y÷zz", "don't", "Ωmega", "łódźki"]
    texts = [" ".join(rng.choices(pool, k=30)) for _ in range(20)] + [None, "", "only" * 10_000, "once-seen"]
    docs = spark.createDataFrame([(t, 1) for t in [*texts, texts[0]]], "text string, n int")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in [*texts, texts[0]] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in spelling.vocabulary(docs).collect()} == {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
