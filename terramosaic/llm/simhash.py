"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terramosaic.llm.components import smallest_reachable
from terramosaic.llm.staging import Stage, keep_rows, text_hash

HASH_SEED = 42
BITS = 64
LARGE_BUCKET = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of a text: each bit is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased and ASCII white space separates words.  Shingles of ``shingle`` words count as often
    as they occur; a shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[:max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
                          for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``_key``, ``_hash``, ``fingerprint``) of every document; ``_hash`` is the 64-bit hash of its text."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [fingerprint(body.as_py(), shingle) for body in part.column(2)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.int64())],
                                             ["_key", "_hash", "fingerprint"])

    rows = docs.select(F.col(key).alias("_key"), text_hash(text).alias("_hash"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(batches, schema)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _cut(bits: list[int], parts: int) -> list[list[int]]:
    """``bits`` in ``parts`` nearly equal segments."""
    return [list(map(int, x)) for x in np.array_split(bits, parts)]


def _wildcards(segment: list[int]) -> list[int]:
    """Masks that keep a segment without one of its bits, for each of its bits."""
    whole = sum(1 << b for b in segment)
    return [_signed(whole & ~(1 << b)) for b in segment]


def _longs(values: list[int]):
    return F.array(*[F.lit(v).cast("long") for v in values])


def _signatures(prints: DataFrame, max_bits: int, large_bucket: int) -> DataFrame:
    """(``variant``, ``signature``, ``fingerprint``): two fingerprints within ``max_bits`` share a signature.

    ``max_bits`` differing bits leave at least one of ceil(max_bits / 2) segments with at most one of them, so
    the segment with that bit left out is equal in both.  A bucket is all fingerprints that share a signature.
    Where a segment's exact value occurs over ``large_bucket`` times, its buckets are divided once more: the
    other bits are cut and masked in the same way, which splits them without losing a pair.
    """
    parts = max(1, (max_bits + 1) // 2)
    segments = _cut(list(range(BITS)), parts)
    masks = [m for s in segments for m in _wildcards(s)]
    finer = [[m for part in _cut([b for b in range(BITS) if b not in s], parts) for m in _wildcards(part)]
             for s in segments for _ in s]
    value = F.col("fingerprint")
    exact = prints.select(F.posexplode(F.array(*[value.bitwiseAND(F.lit(_signed(sum(1 << b for b in s))))
                                                 for s in segments])).alias("segment", "value"))
    heavy = exact.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large_bucket)
    of_variant = F.array(*[F.lit(i) for i, s in enumerate(segments) for _ in s])
    heavy_buckets = Stage(
        heavy.select("segment", F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in masks]))
                     .alias("variant", "signature"))
        .where(of_variant[F.col("variant")] == F.col("segment")).select("variant", "signature").distinct(), "large-buckets")
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("variant", "signature"))
    if heavy_buckets.rows.isEmpty():
        return keyed.withColumn("finer", F.lit(0))
    marked = keyed.join(heavy_buckets.rows.withColumn("_heavy", F.lit(True)), ["variant", "signature"], "left")
    divided = F.transform(F.array(*[_longs(f) for f in finer])[F.col("variant")],
                          lambda m: F.col("signature").bitwiseOR(value.bitwiseAND(m)))
    return marked.select("fingerprint", "variant",
                         F.posexplode(F.when(F.col("_heavy"), divided).otherwise(F.array("signature")))
                         .alias("finer", "signature"))


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of a[i] and b[i]; ``root`` names each element's smallest fellow, and stays flat."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            flat = root[root]
            if np.array_equal(flat, root):
                break
            root[:] = flat


def _link_by_flips(prints: np.ndarray, free: list[int], max_bits: int) -> np.ndarray:
    """Groups of one large bucket: look up every value within ``max_bits`` of the bits that vary in it."""
    root = np.arange(len(prints))
    for n in range(1, max_bits + 1):
        for bits in combinations(free, n):
            wanted = prints ^ np.int64(_signed(sum(1 << b for b in bits)))
            at = np.minimum(np.searchsorted(prints, wanted), len(prints) - 1)
            hit = np.flatnonzero(prints[at] == wanted)
            _join_up(root, hit, at[hit])
    return root


def link_buckets(starts: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the position of the smallest one that it is linked to within its bucket.

    ``prints`` holds whole buckets, each sorted, which begin at ``starts``.  Small buckets are compared pair by
    pair, all buckets at once; a bucket with more members than there are values near one of them by lookups.
    """
    ends = np.append(starts[1:], len(prints))
    root = np.arange(len(prints))
    end_of = np.repeat(ends, ends - starts)
    for s, e in zip(starts[ends - starts > 512], ends[ends - starts > 512]):
        varying = int(np.bitwise_or.reduce(prints[s:e] ^ prints[s])) & (2 ** BITS - 1)
        free = [b for b in range(BITS) if varying >> b & 1]
        if sum(1 for n in range(1, max_bits + 1) for _ in combinations(free, n)) < e - s:
            root[s:e] = s + _link_by_flips(prints[s:e], free, max_bits)
            end_of[s:e] = 0
    at, step = np.arange(len(prints)), 1
    while len(at := at[at + step < end_of[at]]):
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
        if len(near):
            _join_up(root, near, near + step)
        step += 1
    return root


def near_links(prints: DataFrame, max_bits: int = 3, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the different ``fingerprint`` values within ``max_bits`` bits.

    Buckets arrive sorted, and each member is linked to the smallest one of its group in the bucket, so a
    bucket gives fewer links than it has members, not all their pairs.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(columns: list[np.ndarray], starts: np.ndarray) -> pa.RecordBatch:
            values = columns[3]
            root = link_buckets(starts, values, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(values[root[linked]]), pa.array(values[linked])], ["a", "b"])

        rest = None
        for part in parts:
            columns = [c.to_numpy(zero_copy_only=False) for c in part.columns]
            if rest is not None:
                columns = [np.concatenate(pair) for pair in zip(rest, columns)]
            if not len(columns[0]):
                continue
            new = np.ones(len(columns[0]), bool)
            new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns[:3]])
            starts = np.flatnonzero(new)
            rest = [c[starts[-1]:] for c in columns]
            if len(starts) > 1:
                yield links([c[:starts[-1]] for c in columns], starts[:-1])
        if rest is not None:
            yield links(rest, np.array([0]))

    bucket = ["variant", "finer", "signature"]
    dealt = (_signatures(prints, max_bits, large_bucket).select(*bucket, "fingerprint")
             .repartition(*bucket).sortWithinPartitions(*bucket, "fingerprint"))
    return dealt.mapInArrow(batches, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text",
                large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """(``_key``, ``_hash``, ``fingerprint``, ``group``) of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``group`` is the smallest
    fingerprint that can be reached over links.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Equal fingerprints are reduced to one before anything is compared.
    """
    if not 1 <= max_bits <= 8:
        raise ValueError("max_bits must be between 1 and 8")
    prints = Stage(fingerprints(docs, shingle, key, text), "fingerprints").rows
    different = Stage(prints.select("fingerprint").distinct(), "different-fingerprints").rows
    roots = smallest_reachable(near_links(different, max_bits, large_bucket)).toDF("fingerprint", "_root")
    return (prints.join(roots, "fingerprint", "left")
            .select("_key", "_hash", "fingerprint", F.coalesce("_root", "fingerprint").alias("group")))


def label_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per document: key, ``fingerprint`` (16 hex digits) and ``component_id``, its group's smallest key."""
    groups = near_groups(docs, shingle, max_bits, key, text)
    # Written first: a large group can then be split between tasks in the join.
    smallest = Stage(groups.groupBy("group").agg(F.min("_key").alias("component_id")), "group-keys").rows
    return groups.join(smallest, "group").select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest key (null keys last)."""
    groups = near_groups(docs, shingle, max_bits, key, text)
    first = groups.groupBy("group").agg(F.min(F.struct(F.isnull("_key").alias("_none"), "_key", "_hash")).alias("_first"))
    return keep_rows(docs, first.select("_first._key", "_first._hash"), key, text)
