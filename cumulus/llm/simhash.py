"""Group near-duplicate documents by fingerprints that differ in a few bits.

A document's 64-bit fingerprint takes the majority of its shingles' hashes in
each bit, so texts that share most shingles differ in few bits.  Fingerprints
within a given number of bits are found exactly: if 64 bits are cut into two
parts more than that number, at least two parts are equal, so only fingerprints
that share two parts are compared.

Comparison is *bit-sliced*.  Bit planes are stored vertically: one long integer
holds bit 0 of all fingerprints of a block, another bit 1, and so on.  A few
bitwise operations on whole planes then add one bit to thousands of distances at
once, kept in carry-save counters, and a block is abandoned as soon as all its
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components
from cumulus.session import run_dir

BITS = 64
SEED = 42
#: Fingerprints that share two parts are compared together up to this number; larger sets must share a third part.
MOST_TOGETHER = 2048
_BLOCK_ROWS = 20_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority of the shingles' hashes in each bit; zero for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    parts = zip(*(words[k : k + n] for k in range(min(shingle, len(words)))), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(p), SEED) for p in parts), np.dtype("<u8"), n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, *keep: str) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``fp`` (the fingerprint as a signed long) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in b.column("text_")), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(fps.view(np.int64))], [*b.schema.names[:-1], "fp"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, F.col("text").cast("string").alias("text_"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(run, f"{kinds}, fp long")


def _as_int(bits: np.ndarray) -> int:
    """Bits of a plane as one long integer, the first row lowest."""
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def close_pairs(fps: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Index pairs that link all fingerprints of a group within ``radius`` bits of each other.

    ``groups`` is sorted.  Pairs whose ends are linked already are left out, so at
    most one pair less than there are rows comes back.
    """
    n = len(fps)
    if n < 2:
        return
    bits = np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [_as_int(bits[:, b]) for b in range(BITS)]
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius  # a counter overflows at radius + 1
    root = np.arange(n)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    largest = int(np.diff(np.r_[starts, n]).max())
    for shift in range(1, largest):
        open_ = (groups[shift:] == groups[:-shift]) & (root[shift:] != root[:-shift])
        if not open_.any():
            continue
        live = _as_int(open_)
        every = (1 << (n - shift)) - 1
        counter = [every if start >> k & 1 else 0 for k in range(width)]
        for plane in planes:
            carry = (plane ^ (plane >> shift)) & live
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            live &= ~carry
            if not live:
                break
        if live:
            close = np.frombuffer(live.to_bytes((n - shift + 7) // 8, "little"), np.uint8)
            for i in np.flatnonzero(np.unpackbits(close, bitorder="little")).tolist():
                a, b = root[i], root[i + shift]
                if a != b:
                    root[root == max(a, b)] = min(a, b)
                    yield i, i + shift


def _parts(radius: int) -> list[tuple[int, int]]:
    """(lowest bit, bits) of each part of a fingerprint."""
    cuts = [BITS * k // (radius + 2) for k in range(radius + 3)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _mask(parts: list[tuple[int, int]]) -> int:
    mask = sum(((1 << n) - 1) << at for at, n in parts)
    return mask - (1 << 64) if mask >> 63 else mask


def _finer(radius: int, shared: tuple[int, int]) -> list[int]:
    """Masks of two shared parts and one piece more: of the other bits, cut into radius + 1 pieces, one is equal."""
    parts = _parts(radius)
    rest = [b for k, (at, n) in enumerate(parts) if k not in shared for b in range(at, at + n)]
    pieces = [rest[len(rest) * k // (radius + 1) : len(rest) * (k + 1) // (radius + 1)] for k in range(radius + 1)]
    return [_mask([parts[k] for k in shared] + [(b, 1) for b in piece]) for piece in pieces]


def links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that tie all within ``radius`` bits together."""
    pairs = list(combinations(range(radius + 2), 2))

    def keys(masks: list[int], first: int) -> Column:
        return F.explode(
            F.array(*[F.struct(F.lit(first + k).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(masks)])
        )

    coarse = distinct.select("fp", keys([_mask([_parts(radius)[k] for k in p]) for p in pairs], 0).alias("k")).select("fp", "k.*")
    sizes = coarse.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = coarse.join(sizes, ["part", "key"])
    rows = shared.where(F.col("n") <= MOST_TOGETHER).select("part", "key", "fp")
    for k, p in enumerate(pairs):
        hot = shared.where((F.col("n") > MOST_TOGETHER) & (F.col("part") == k))
        rows = rows.union(hot.select("fp", keys(_finer(radius, p), len(pairs) + k * (radius + 1)).alias("k")).select("k.*", "fp"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            part, key, fp = rows
            new = np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])] if len(fp) else np.zeros(0, bool)
            group = np.cumsum(new)
            many = np.bincount(group)[group] > 1 if len(fp) else new
            fp, group = np.ascontiguousarray(fp[many]), group[many]
            found = np.array(list(close_pairs(fp, group, radius)), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(fp[found[:, 0]]), pa.array(fp[found[:, 1]])], ["a", "b"])

        for b in batches:
            held.append(np.stack([b.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)]))
            if sum(x.shape[1] for x in held) >= _BLOCK_ROWS:
                rows = np.concatenate(held, axis=1)
                last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])  # the last group may go on
                held = [rows[:, last]]
                yield compare(rows[:, ~last])
        if held:
            yield compare(np.concatenate(held, axis=1))

    return rows.repartition("part", "key").sortWithinPartitions("part", "key", "fp").mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, *keep: str) -> DataFrame:
    """``doc_id``, columns in ``keep``, ``fp``, ``root`` and ``component_id`` of each row.

    ``root`` is one fingerprint of the row's group and tells the groups apart.

    ``component_id`` is the smallest ``doc_id`` that a row reaches over
    fingerprints at most ``radius`` bits apart, its own included.  Null and empty
    texts have the fingerprint zero and are linked like others; a null ``doc_id``
    never names a group unless all its members have none, so groups can share a
    ``component_id`` if ids are null or repeated.  Repeated rows are kept.  Equal fingerprints are compared once, however many rows have them.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "simhash")
    fingerprints(docs, shingle, *keep).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(distinct.select("fp"), radius))
    tied = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    least = tied.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(tied.join(least, "root").select("fp", "root", "component_id"), "fp").select(
        "doc_id", *keep, "fp", "root", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest ``doc_id``.

    Rows without any word are a group like others, so one of them stays.
    """
    path = run_dir(docs.sparkSession, "near_duplicates")
    docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row_"), F.monotonically_increasing_id().alias("at_")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    grouped = group_near_duplicates(rows.select("row_.doc_id", "row_.text", "at_"), shingle, radius, "at_")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "at_")
    first = grouped.groupBy("root").agg(F.min(order).alias("first")).select(F.col("first.at_").alias("at_"))
    return rows.join(first, "at_", "left_semi").select("row_.*")
