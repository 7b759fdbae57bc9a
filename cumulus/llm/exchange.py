"""Find keys that occur more than once in a corpus, without moving a row for each key.

Documents are dealt to *shards* of bounded size.  A shard sends its distinct
keys, sorted, as one compact row for each range of keys; the task of a range
merges these runs and answers each shard with a bit for each key it sent: whether
it counts as repeated.  However often a key occurs in a shard, it is sent once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8_000_000
RANGE_BYTES = 24_000_000

RUNS = "shard int, bucket int, keys binary, many binary, marked binary"
ANSWERS = "shard int, bucket int, sent int, hits binary"
_RUN_TYPES = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def deal(docs: DataFrame, numbered: bool = False) -> tuple[DataFrame, int]:
    """Rows as (shard, row_, text), ``row_`` holding all columns but the text, and the number of key ranges.

    With ``numbered``, rows also have a ``number`` of their own, as their order in a shard can change.
    """
    sc = docs.sparkSession.sparkContext
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    shards = max(sc.defaultParallelism, math.ceil(size / SHARD_BYTES))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    dealt = docs.select(
        F.pmod(F.monotonically_increasing_id() * 7919, F.lit(shards)).cast("int").alias("shard"),
        others.alias("row_"),
        F.col("text").cast("string").alias("text"),
        *([F.monotonically_increasing_id().alias("number")] if numbered else []),
    )
    return dealt.repartition(shards, "shard"), max(sc.defaultParallelism, math.ceil(size / RANGE_BYTES))


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, lowest bytes first, so that the high zero bytes compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Different keys in ascending order; sorting them takes a fraction of the time of ``np.unique``, which hashes integers."""
    ordered = np.sort(keys)
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]]] if len(ordered) else ordered


def runs(shard: int, keys: np.ndarray, ranges: int, marked: np.ndarray | None = None) -> pa.Table:
    """A shard's rows for the exchange; ``marked`` holds keys of a special role, sorted or not."""
    ordered = np.sort(keys)
    new = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    distinct = ordered[first]
    many = np.diff(np.r_[first, len(ordered)]) > 1
    role = np.zeros(len(distinct), bool)
    if marked is not None:
        role[np.searchsorted(distinct, marked)] = True
    width = (1 << 64) // ranges + 1
    cuts = [0, *np.searchsorted(distinct, np.array([width * k for k in range(1, ranges)], np.uint64)).tolist(), len(distinct)]
    rows = [
        (shard, k, pack_keys(distinct[a:b]), np.packbits(many[a:b]).tobytes(), np.packbits(role[a:b]).tobytes())
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
        if b > a
    ]
    cols = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(cols, _RUN_TYPES, strict=True)], [f.split()[0] for f in RUNS.split(", ")])


def repeated(sent: DataFrame, need_marked: bool = False) -> DataFrame:
    """For each row sent, a bit for each key: whether it occurs twice or more in all shards together.

    With ``need_marked``, a key must also have its special role in some shard.
    """

    def merge(table: pa.Table) -> pa.Table:
        own, many, marked = [], [], []
        for keys, twice, role in zip(*(table.column(c) for c in ("keys", "many", "marked")), strict=True):
            k = unpack_keys(keys.as_py())
            own.append(k)
            many.append(k[np.unpackbits(np.frombuffer(twice.as_py(), np.uint8), count=len(k)).view(bool)])
            if need_marked:
                marked.append(k[np.unpackbits(np.frombuffer(role.as_py(), np.uint8), count=len(k)).view(bool)])
        every = np.sort(np.concatenate(own))
        hits = distinct(np.concatenate([every[1:][every[1:] == every[:-1]], *many]))
        if need_marked:
            hits = hits[among(hits, distinct(np.concatenate(marked)))]
        bits = [np.packbits(among(k, hits)).tobytes() for k in own]
        sizes = pa.array([len(k) for k in own], pa.int32())
        return pa.table([table.column("shard"), table.column("bucket"), sizes, pa.array(bits, pa.binary())], ["shard", "bucket", "sent", "hits"])

    return sent.groupBy("bucket").applyInArrow(merge, ANSWERS)


def among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys are in a sorted array, by binary search."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return ordered[at] == keys


def answered(answers: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Those of the keys a shard sent that are repeated, sorted; ``keys`` are all it sent, in any order."""
    rows = sorted(zip(*(answers.column(c).to_pylist() for c in ("bucket", "sent", "hits")), strict=True))
    bits = [np.unpackbits(np.frombuffer(hits, np.uint8), count=n).view(bool) for _, n, hits in rows]
    return distinct(keys)[np.concatenate(bits)] if bits else keys[:0]


class Roller:
    """Hashes of all windows of a sequence of 64-bit symbols, from running sums."""

    FACTOR = 0x9E3779B97F4A7C15 | 1

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            inverse = pow(self.FACTOR, -1, 1 << 64)
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, f, np.uint64)]) for f in (self.FACTOR, inverse)
            )

    def plain(self, symbols: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
        """Sum of the ``length`` symbols from each start in ``at``, each times the power of its place in the window."""
        self._powers(len(symbols) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(symbols * self.up[: len(symbols)], dtype=np.uint64)]
        return (sums[at + length] - sums[at]) * self.down[at]

    def slide(self, heads: np.ndarray, sizes: np.ndarray, length: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What :meth:`plain` gives for runs of ``sizes`` neighbouring windows, from that of the first of each.

        ``left`` and ``right`` hold, for each window, its first symbol and the one after its last.
        """
        self._powers(max(length, int(sizes.max(initial=0))) + 1)
        first = np.cumsum(sizes) - sizes
        k = np.arange(len(left)) - np.repeat(first, sizes)
        change = (right * self.up[length] - left) * self.up[k]
        before = np.cumsum(change, dtype=np.uint64) - change
        return (np.repeat(heads - before[first], sizes) + before) * self.down[k]

    def windows(self, symbols: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
        """Hash of the ``length`` symbols from each start in ``at``, or from every start that has so many."""
        x = self.plain(symbols, length, np.arange(max(len(symbols) + 1 - length, 0)) if at is None else at)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``length`` from one of the starts."""
    step = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(step)[:n] > 0
