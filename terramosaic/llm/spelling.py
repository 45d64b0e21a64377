"""Groups of spelling variants: words one edit apart, found with k-d trees over letter counts."""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terramosaic.llm.staging import Stage

BETWEEN_WORDS = r"[^A-Za-zÀ-ÿ]+"
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
MIN_LENGTH, MIN_TIMES, MIN_RATIO = 5, 3, 2
CELL_WORDS = 20_000
SAMPLE_WORDS = 50_000
LEAF_VECTORS = 256
PAIRS_AT_ONCE = 1 << 19


def vocabulary(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_times: int = MIN_TIMES) -> DataFrame:
    """(``word``, ``n``) of the words with at least ``min_length`` letters and ``min_times`` occurrences.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.  Null texts have none.
    """
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(F.split(lower, BETWEEN_WORDS)).alias("word")).where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_times))


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each word, one row per word filled up with 0, and the words' lengths."""
    found = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    width = int(lengths.max(initial=1))
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in found), np.uint8).reshape(-1, width), lengths


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    column = np.zeros(256, np.int64)
    column[LETTERS] = np.arange(1, len(LETTERS) + 1)
    counts = np.zeros((len(codes), len(LETTERS) + 1), np.int8)
    for letters in codes.T:
        counts[np.arange(len(codes)), column[letters]] += 1
    return counts[:, 1:]


@dataclass
class Split:
    """Inner node of a k-d tree: points with at most ``at`` of a letter lie in ``low``, the others in ``high``."""

    letter: int
    at: int
    low: object
    high: object


def _grow(points: np.ndarray, members: np.ndarray, limit: int, leaf: Callable[[np.ndarray], object]) -> object:
    """k-d tree over some of ``points``: halved on the letter that varies most, down to leaves of ``limit`` members.

    Points with equal counts can't be told apart and stay in one leaf.
    """
    if len(members) > limit:
        own = points[members]
        letter = int(own.var(axis=0).argmax())
        values = np.sort(own[:, letter])
        if values[0] < values[-1]:
            at = int(min(values[(len(values) - 1) // 2], values[-1] - 1))
            low = own[:, letter] <= at
            return Split(letter, at, _grow(points, members[low], limit, leaf), _grow(points, members[~low], limit, leaf))
    return leaf(members)


def _reached(tree: object, points: np.ndarray, loss: int, gain: int) -> Iterator[tuple[object, np.ndarray]]:
    """(leaf, points) wherever losing ``loss`` letters and gaining ``gain`` at most can take points into a leaf's box.

    Boxes that need more are pruned with everything below them.  Without loss and gain each point finds its own leaf.
    """
    nothing = np.zeros(len(points), np.int64)
    todo = [(tree, np.arange(len(points)), nothing, nothing, {}, {})]
    while todo:
        node, members, lost, gained, most, least = todo.pop()
        if not len(members):
            continue
        if not isinstance(node, Split):
            yield node, members
            continue
        have = points[members, node.letter].astype(np.int64)
        # What this letter cost in the wider box is replaced by what it costs in the narrower one.
        down = lost + np.maximum(have - node.at, 0) - np.maximum(have - most.get(node.letter, 127), 0)
        up = gained + np.maximum(node.at + 1 - have, 0) - np.maximum(least.get(node.letter, 0) - have, 0)
        low, high = down <= loss, up <= gain
        todo.append((node.low, members[low], down[low], gained[low], most | {node.letter: node.at}, least))
        todo.append((node.high, members[high], lost[high], up[high], most, least | {node.letter: node.at + 1}))


def _cells(words: DataFrame, cell_words: int) -> dict[int, object]:
    """For each word length a k-d tree whose leaves are numbered cells of about ``cell_words`` words.

    The trees are fitted to about ``SAMPLE_WORDS`` words.  That only balances the cells: every word lies in one.
    """
    share = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").toArrow()
    codes, lengths = _codes(sample.column(0))
    counts, number = _letter_counts(codes), itertools.count()
    return {int(size): _grow(counts, np.flatnonzero(lengths == size), max(1, int(cell_words * share)), lambda _: next(number))
            for size in np.unique(lengths)}


def _deal(words: DataFrame, trees: dict[int, object]) -> DataFrame:
    """(``cell``, ``asks``, ``word``, ``n``): each word in its cell, and as a question in every cell that one edit may reach.

    Words ask among words of their length, where an edit changes a letter, and among those one letter shorter.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            codes, lengths = _codes(part.column(0))
            counts = _letter_counts(codes)
            for size in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == size)
                for asks, of, loss, gain in ((False, size, 0, 0), (True, size, 1, 1), (True, size - 1, 1, 0)):
                    # A length that the sample missed is one cell.
                    for cell, at in _reached(trees.get(of, -of), counts[own], loss, gain):
                        rows = part.take(pa.array(own[at]))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), cell)), pa.array(np.full(len(at), asks)), *rows.columns],
                                                         ["cell", "asks", "word", "n"])

    return words.select("word", "n").mapInArrow(batches, "cell long, asks boolean, word string, n long")


def _grouped(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different letter counts, and for each the words that have them: ``order[starts[i]:starts[i + 1]]``."""
    keys = np.ascontiguousarray(counts).view(f"V{counts.shape[1]}").ravel()
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return counts[first], np.argsort(which, kind="stable"), np.append(0, np.cumsum(np.bincount(which)))


def _one_edit(longer: np.ndarray, shorter: np.ndarray, same_length: bool) -> np.ndarray:
    """Whether each pair of words, whose letter counts allow it, is one edit apart with its letters in order."""
    if same_length:
        return (longer != shorter).sum(axis=1) == 1
    width = shorter.shape[1]
    changed = np.logical_or.accumulate(longer[:, :width] != shorter, axis=1)
    return (~changed | (longer[:, 1:width + 1] == shorter)).all(axis=1)


def near_pairs(asking: np.ndarray, living: np.ndarray, same_length: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all (asking, living) words one edit apart; all ``living`` have one length, ``asking`` that or one more.

    Letter counts that differ by one edit are found with a k-d tree over the different counts; only words with
    such counts are compared letter by letter, at most about ``PAIRS_AT_ONCE`` at a time.
    """
    ask_points, ask_order, ask_starts = _grouped(_letter_counts(asking))
    points, order, starts = _grouped(_letter_counts(living))
    tree = _grow(points, np.arange(len(points)), LEAF_VECTORS, lambda members: members)
    sizes = np.diff(starts)
    for leaf, askers in _reached(tree, ask_points, 1, int(same_length)):
        a, b = ask_points[askers].astype(np.float32), points[leaf].astype(np.float32)
        # One letter more and one less make a squared distance of 2, one letter more makes 1.
        distance = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
        at, to = np.nonzero(distance == 1 + same_length)
        at, to = askers[at], leaf[to]
        times = np.diff(ask_starts)[at]
        words = ask_order[_ranges(ask_starts[at], times)]
        to = np.repeat(to, times)
        total = np.cumsum(sizes[to])
        for part in np.split(np.arange(len(to)), np.flatnonzero(np.diff(total // PAIRS_AT_ONCE)) + 1):
            left = np.repeat(words[part], sizes[to[part]])
            right = order[_ranges(starts[to[part]], sizes[to[part]])]
            near = _one_edit(asking[left], living[right], same_length)
            yield left[near], right[near]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _near_in_cell(table: pa.Table) -> pa.Table:
    """For each word of a cell's pairs: how many near words it has there, and the most frequent of them."""
    table = table.sort_by("word").combine_chunks()
    codes, lengths = _codes(table.column("word"))
    asks, n = table.column("asks").to_numpy(), table.column("n").to_numpy()
    living = np.flatnonzero(~asks)
    words, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(living):
        size = lengths[living[0]]
        for same_length in (True, False):
            asking = np.flatnonzero(asks & (lengths == size + (not same_length)))
            for left, right in near_pairs(codes[asking, :size + (not same_length)], codes[living, :size], same_length) if len(asking) else ():
                words += [asking[left]] if same_length else [asking[left], living[right]]
                others += [living[right]] if same_length else [living[right], asking[left]]
    word, other = np.concatenate(words), np.concatenate(others)
    # The most frequent near word comes first, on ties the least.
    order = np.lexsort((other, -n[other], word))
    _, first, found = np.unique(word[order], return_index=True, return_counts=True)
    first = order[first]
    texts = table.column("word")
    return pa.table({"word": texts.take(pa.array(word[first])), "n_near": found, "near": texts.take(pa.array(other[first])), "near_n": n[other[first]]})


def _last_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where following ``form`` from word to word ends.  Each round doubles the steps taken."""
    reached = Stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.rows.toDF("root", "_next")
        moved = Stage(reached.rows.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        reached.drop()
        reached = moved
        if reached.rows.where("_moved").isEmpty():
            return reached.rows.drop("_moved")
        reached.rows = reached.rows.drop("_moved")


def group_spellings(words: DataFrame, min_ratio: float = MIN_RATIO, cell_words: int = CELL_WORDS) -> DataFrame:
    """One row per word of ``words`` (``word``, ``n``): its ``form``, its ``root`` and its near words.

    Two words are near if one inserted, deleted or replaced letter turns one into the other.  ``form`` is the near
    word that occurs most (on ties the least in code-point order) if it occurs at least ``min_ratio`` times as often
    as the word, else null; ``form_n`` is its count.  ``root`` follows forms to the last, and is the word itself where it has
    no form.  ``n_near`` counts the near words.  An empty table gives an empty result.

    Words are dealt into cells by k-d trees over their letter counts, one tree per length.  One edit changes at
    most two letter counts by one, so a word meets its near words in the few cells whose boxes that reaches.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be over 1, or forms could lead back to a word")
    dealt = _deal(words, _cells(words, cell_words))
    partial = dealt.groupBy("cell").applyInArrow(_near_in_cell, "word string, n_near long, near string, near_n long")
    near = partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = Stage(words.select("word", "n").join(near, "word", "left").withColumn("_form_n", -F.col("best.less"))
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           *[F.when(F.col("_form_n") >= min_ratio * F.col("n"), F.col(c)).alias(name)
                             for c, name in (("best.near", "form"), ("_form_n", "form_n"))]), "spelling-forms").rows
    roots = _last_forms(judged.where("form is not null"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
