"""Pack tokenised documents into fixed-length training sequences, planned on the histogram of lengths."""

from __future__ import annotations

import json
import sys
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from terramosaic.llm.offsets import with_offset
from terramosaic.llm.staging import Stage

SEQUENCE_TOKENS = 2048
END_ID = 1
MIN_PIECE = 32
TEXTS_AT_ONCE = 1000
CACHED_WORDS = 400_000
# ASCII signs before white space.  Apostrophes begin contractions and stay where they are.
SIGNS = r"([!-&(-/:-@\[-`{-~]+)(\s|$)"
PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class WordTokenizer:
    """Token ids of texts for a lower-casing tokenizer that splits at white space and keeps runs of letters whole.

    Words recur, so each different one is encoded once and looked up afterwards.  Lower-casing A-Z first and
    setting off the signs after a word change no id, but leave fewer different words.  Words of
    lower-case letters in composed form need no normalising or splitting, which is most of the work.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._letters = Tokenizer.from_str(json.dumps(json.loads(definition) | {"normalizer": None, "added_tokens": []}))
        self._letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, bytes] = {}
        # Normalising turns some letters into a letter and a mark, which splits from signs in another way.
        letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
        normal = self._tokenizer.normalizer.normalize_str(" ".join(letters)).split(" ")
        marked = "".join(c for c, n in zip(letters, normal) if not n[-1:].isalpha())
        self._after_word = rf"([^\PL{marked}]){SIGNS}"

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        found = self._letters.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = array("I", found.ids).tobytes()
        ends = np.cumsum(np.bincount(found.word_ids, minlength=len(words))) * 4
        return (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = words
        plain = [w for w in new if w.isalpha() and w.islower() and is_normalized("NFC", w)]
        if plain:
            self._known.update(zip(plain, self._encode_letters(plain)))
        other = [w for w in new if w not in self._known]
        for word, found in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self._known[word] = array("I", found.ids).tobytes()
        return [self._known[w] for w in words]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """One array of 32-bit ids for each text."""
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), self._after_word, r"\1 \2\3")
        words = pc.ascii_split_whitespace(plain)
        coded = words.flatten().dictionary_encode()
        found = self._ids_of(coded.dictionary.to_pylist())
        values = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        size, begin = sizes[word], (np.cumsum(sizes) - sizes)[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = values[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_table(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``_key``, ``doc_tokens``, ``_ids``): each text's ids and the end id, as little-endian 32-bit integers."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(definition.value), np.array([END_ID], "<u4")
        for whole in parts:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                part = whole.slice(at, TEXTS_AT_ONCE)
                ids = [np.append(found, end).astype("<u4") for found in tokenizer.encode(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(i) for i in ids], pa.int64()),
                                                  pa.array([i.tobytes() for i in ids], pa.binary())], ["_key", "doc_tokens", "_ids"])

    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return rows.mapInArrow(batches, f"_key {rows.schema['_key'].dataType.simpleString()}, doc_tokens long, _ids binary")


def plan(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, int]:
    """Place ``lengths`` (length below ``capacity``: count) into sequences, longest first.

    Returns the placements and the number of sequences.  A placement (length, first rank, count, start, size,
    first sequence, offset) says: of the documents with this length, those with the ``count`` ranks from the
    first on put ``size`` tokens from ``start`` into consecutive sequences at ``offset``.  Each group goes to
    the shortest open sequences.  Where it doesn't fit, new sequences are opened, unless the open ones have
    room for all that is left; then the group is cut, and its rest waits among the shorter lengths.  The work
    depends on the number of different lengths, not of documents.
    """
    waiting = defaultdict(list)
    for length, count in lengths.items():
        waiting[length].append((length, 0, count, 0))
    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, count)
    left, room, sequences = sum(n * c for n, c in lengths.items()), 0, 0
    placed = []
    for size in range(capacity - 1, 0, -1):
        while waiting[size]:
            length, rank, count, start = waiting[size].pop()
            most = max((r for r, packs in open_at.items() if packs), default=0)
            fits = most >= size
            part = size if fits else min(most, size - MIN_PIECE)
            if not fits and (left > room or part < MIN_PIECE):
                n = min(count, max(1, -(-(left - room) // capacity)))
                first, sequences, most = sequences, sequences + n, capacity
                room += n * capacity
                piece = size
            else:
                first, packs = open_at[most].pop()
                n = min(count, packs)
                if packs > n:
                    open_at[most].append((first + n, packs - n))
                piece = part
            placed.append((length, rank, n, start, piece, first, capacity - most))
            left, room = left - n * piece, room - n * piece
            if most > piece:
                open_at[most - piece].append((first, n))
            if piece < size:
                waiting[size - piece].append((length, rank, n, start + piece))
            if count > n:
                waiting[size].append((length, rank + n, count - n, start))
    return np.array(sorted(placed), np.int64).reshape(-1, 7), sequences


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row for each piece of a document: the key and ``PIECES``.

    A document of at least ``capacity`` tokens fills whole sequences first; only its rest is planned.  Null and
    empty texts have just the end id.  The driver sees the histogram of rests, at most ``capacity`` rows.
    """
    tokens = Stage(token_table(docs, tokenizer_file, key, text).withColumn("_row", F.monotonically_increasing_id()), "tokens").rows
    lengths = tokens.select("_row", (F.col("doc_tokens") % capacity).alias("_rest"),
                            F.floor(F.col("doc_tokens") / capacity).alias("_full"), F.lit(0).alias("_all"))
    histogram = {r._rest: r["count"] for r in lengths.where("_rest > 0").groupBy("_rest").count().collect()}
    placed, sequences = plan(histogram, capacity)
    bounds = np.searchsorted(placed[:, 0], np.arange(capacity + 1))
    ranked = with_offset(with_offset(lengths, ["_rest"], F.lit(1), ["_row"], "_rank"), ["_all"], F.col("_full"), ["_row"], "_before")

    def pieces(ids: bytes, total: int, rank: int, block: int) -> list[tuple]:
        full, rest = divmod(total, capacity)
        own = [(i * capacity, capacity, sequences + block + i, 0) for i in range(full)]
        of_rest = placed[bounds[rest]:bounds[rest + 1]] if rest else placed[:0]
        for _, first, _, start, size, sequence, offset in of_rest[(of_rest[:, 1] <= rank) & (rank < of_rest[:, 1] + of_rest[:, 2])].tolist():
            own.append((full * capacity + start, size, sequence + rank - first, offset))
        return [(start, size, zlib.crc32(ids[4 * start:4 * (start + size)]), total, sequence, offset) for start, size, sequence, offset in own]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [pieces(i.as_buffer(), *rest) for i, *rest in zip(part.column(1), *(c.to_pylist() for c in part.columns[2:]))]
            if found:
                source = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                columns = zip(*(piece for f in found for piece in f))
                yield pa.RecordBatch.from_arrays([part.column(0).take(source), *(pa.array(c, pa.int64()) for c in columns)],
                                                 ["_key", *(c.split()[0] for c in PIECES.split(", "))])

    joined = tokens.join(ranked.select("_row", "_rank", "_before"), "_row").select("_key", "_ids", "doc_tokens", "_rank", "_before")
    return joined.mapInArrow(batches, f"_key {tokens.schema['_key'].dataType.simpleString()}, {PIECES}").withColumnRenamed("_key", key)
