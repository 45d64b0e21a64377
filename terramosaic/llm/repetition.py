"""Quality rules on repetition inside a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Largest share of a document's word characters that may lie in repeated n-grams of each length.  One passage
# that a short document states twice stays below them.
MAX_NGRAM_COVERAGE = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
# Largest share of word characters that may lie in repeated lines.
MAX_LINE_COVERAGE = 0.30

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("line_coverage", *(f"coverage_{n}" for n in MAX_NGRAM_COVERAGE))


def _code_points(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _word_lengths(words: list[bytes]) -> np.ndarray:
    """Code points of each word."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    starts = np.append(0, ends[:-1])
    return np.add.reduceat((np.frombuffer(b"".join(words), np.uint8) & 0xC0 != 0x80).astype(np.int64), starts)


def _scrambled(ids: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each small integer."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _covered(at: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which words lie in one of the windows of ``length`` words that begin at ``at``."""
    edges = np.zeros(words + 1, np.int64)
    edges[at] += 1
    edges[at + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def _repeats(values: np.ndarray) -> np.ndarray:
    """Positions of values that also occur earlier."""
    order = np.argsort(values, kind="stable")
    return order[1:][values[order[1:]] == values[order[:-1]]]


def measure(text: bytes) -> tuple[list[int], list[float]]:
    """The ``MEASURES`` and ``SHARES`` of one text.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts the words in any window of three
    that occurs at least twice, exactly.  The coverages take a rolling hash of each n-gram length over
    the words, and give the share of word characters inside n-grams (or lines) that occurred before.
    """
    words = text.split()
    n = len(words)
    seen: set[bytes] = set()
    repeated_lines = []
    for line in text.split(b"\n"):
        if line.strip(WHITE_SPACE):
            if line in seen:
                repeated_lines.append(line)
            seen.add(line)
    letters = text.translate(None, WHITE_SPACE)
    chars = _code_points(letters)
    counts = [n, chars, len(letters) - len(letters.translate(None, SYMBOLS)), len(repeated_lines), 0]
    shares = [_code_points(b"".join(repeated_lines).translate(None, WHITE_SPACE)) / max(1, chars)]
    if n < REPEAT_WINDOW:
        return counts, shares + [0.0] * len(MAX_NGRAM_COVERAGE)

    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    lengths = _word_lengths(list(number))[ids]
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    counts[4] = int(_covered(np.flatnonzero(times[which] > 1), REPEAT_WINDOW, n).sum())

    base, values = np.uint64(0x100000001B3), _scrambled(ids)
    rolling, length = values, 1
    for size in MAX_NGRAM_COVERAGE:
        while length < min(size, n):
            rolling = rolling[:-1] * base + values[length:]
            length += 1
        inside = _covered(_repeats(rolling), size, n) if size <= n else np.zeros(n, bool)
        shares.append(float(lengths[inside].sum() / lengths.sum()))
    return counts, shares


def repetition_rules(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``MEASURES``, ``SHARES``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and those with over half of their words in repeated 3-word
    windows.  Other texts are kept unless a coverage exceeds its limit.  Null texts count as empty and fail.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [measure(body.as_py()) for body in part.column(1)]
            columns = [part.column(0)]
            columns += [pa.array([counts[i] for counts, _ in found], pa.int64()) for i in range(len(MEASURES))]
            columns += [pa.array([shares[i] for _, shares in found], pa.float64()) for i in range(len(SHARES))]
            yield pa.RecordBatch.from_arrays(columns, ["_key", *MEASURES, *SHARES])

    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    measured = rows.mapInArrow(batches, ", ".join([f"_key {kind}", *(f"{m} long" for m in MEASURES), *(f"{s} double" for s in SHARES)]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = F.col("line_coverage") <= MAX_LINE_COVERAGE
    for n, limit in MAX_NGRAM_COVERAGE.items():
        within = within & (F.col(f"coverage_{n}") <= limit)
    return measured.select(F.col("_key").alias(key), *MEASURES, failed.alias("base_failed"), (~failed & within).alias("kept"), *SHARES)
