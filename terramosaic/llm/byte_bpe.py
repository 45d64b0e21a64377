"""Byte-level BPE encoding and decoding of whole documents with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, then letters, digits or other signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 50_000
_SAFE = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content; each Python worker builds it once."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) }
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where the split pattern always cuts: before a single space between two other characters."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, with_encoding: tiktoken.Encoding) -> list[int]:
    """Token ids of a text; names of special tokens in it are ordinary text."""
    return [i for part in parts(text) for i in with_encoding.encode_ordinary(part)]


def token_ids(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``ids``): the token ids of every whole text.  Null counts as empty, which has no ids."""
    return _per_text(docs, ranks_file, key, text, "ids array<long>",
                     lambda body, bpe: [encode(body, bpe)])


def token_digests(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``): every text encoded, and its ids decoded to bytes.

    ``ids_sha256`` is taken over the decimal ids joined by spaces.  The decoded digest equals that of the
    text's own UTF-8 bytes.  Null counts as empty.
    """
    def digests(body: str, bpe: tiktoken.Encoding) -> list:
        ids = encode(body, bpe)
        return [len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(bpe.decode_bytes(ids)).hexdigest()]

    return _per_text(docs, ranks_file, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _per_text(docs: DataFrame, ranks_file: str, key: str, text: str, columns: str, found) -> DataFrame:
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    names = [c.split()[0] for c in columns.split(", ")]

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for part in given:
            values = [found(body.as_py(), bpe) for body in part.column(1)]
            arrays = [pa.array(list(v)) for v in zip(*values)]
            if arrays:
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["_key", *names])

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(batches, f"_key {kind}, {columns}").withColumnRenamed("_key", key)
