"""Draw documents that resemble a target collection: importance resampling on hashed words and word pairs.

Each run of one or two words is a feature and falls into one of a fixed number
of buckets, by the CRC-32 of its text.  A bucket's gain compares how often it
occurs in the target and in all documents; a document's weight is the mean gain
of its features.  Random noise added to the weights makes the highest scores a
sample drawn in proportion to them.

The vocabulary has a head and a tail.  For the most frequent words of the corpus,
tasks get the CRC state after the word, from which a pair's checksum continues,
and the buckets of all pairs of the very most frequent ones.  Features with a rare
word are hashed directly.  Both ways give the same buckets, so all totals are
exact; the head only saves time, and its size is fixed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.session import run_dir

BUCKETS = 10_000
#: Frequent words whose CRC states are sent to tasks, and how many of them have their pairs' buckets in a table.
HEAD_WORDS = 50_000
PAIR_WORDS = 1_500

#: Bytes of words: digits, small letters and all of other scripts; capitals become small, the rest parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def frequent_words(docs: DataFrame, count: int) -> list[bytes]:
    """Words that make up one part in ``count`` of all texts or more, so ``count`` of them at most; the most frequent first."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py() or b""))
            if len(seen) > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(tally, "word binary, n long")
    path = f"{run_dir(docs.sparkSession, 'resampling')}/words"
    counts.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    total = stored.agg(F.sum("n")).first()[0] or 0
    rows = stored.where((F.col("n") * count >= total) & (F.length("word") <= 64)).collect()
    return [bytes(r["word"]) for r in sorted(rows, key=lambda r: (-r["n"], r["word"]))]


@dataclass
class FeatureHasher:
    """Buckets of a text's words and word pairs."""

    ranks: dict[bytes, int]
    states: list[int]  # CRC-32 after each frequent word and a blank
    single: np.ndarray  # bucket of each frequent word; one more row for other words
    pairs: np.ndarray  # bucket of each pair of the first words

    @classmethod
    def of(cls, head: list[bytes], pair_words: int = PAIR_WORDS) -> FeatureHasher:
        states = [crc32(w + b" ") for w in head]
        single = np.array([crc32(w) % BUCKETS for w in head] + [0], np.uint16)
        pairs = np.array([[crc32(w, s) % BUCKETS for w in head[:pair_words]] for s in states[:pair_words]], np.uint16)
        size = len(states[:pair_words])
        return cls({w: k for k, w in enumerate(head)}, states, single, pairs.reshape(size, size))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        n, tail, inner = len(words), len(self.states), len(self.pairs)
        if not n:
            return np.zeros(0, np.uint16)
        ids = np.fromiter(map(self.ranks.get, words, repeat(tail)), np.int32, n)
        out = np.empty(2 * n - 1, np.uint16)
        out[:n] = self.single[ids]
        for i in np.flatnonzero(ids == tail).tolist():
            out[i] = crc32(words[i]) % BUCKETS
        left, right = ids[:-1], ids[1:]
        known = (left < inner) & (right < inner)
        out[n:][known] = self.pairs[left[known], right[known]]
        states = self.states
        for i in np.flatnonzero(~known).tolist():
            k = left[i]
            out[n + i] = crc32(words[i + 1], states[k] if k < tail else crc32(words[i] + b" ")) % BUCKETS
        return out


def hashed(docs: DataFrame, hasher: FeatureHasher) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets`` (16-bit numbers, one for each feature) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(hasher)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, buckets = [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or b"")
                sizes.append(len(words))
                buckets.append(shared.value(words).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(buckets, pa.binary())], ["doc_id", "n_words", "buckets"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, n_words long, buckets binary")


def bucket_totals(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows of ``hashed``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), np.uint16), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in features.select("buckets").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the source, rounded down."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def _weights(features: DataFrame, gain: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(b.as_py(), np.uint16) for b in batch.column(2)]
            weights = [int(gain[x].sum()) // len(x) if len(x) else 0 for x in rows]
            n = pa.array([len(x) for x in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), n, pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"]
            )

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def _ranked(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Ranks by score without sorting all rows in one task.

    Scores are whole numbers from a range of about 100,000 at most, so their
    counts fit the driver; a row's rank is the number of higher scores and its
    place among equal ones.
    """
    counts = scored.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count("*").alias("n")).collect()
    draw = sum(r["n"] for r in counts) * percent // 100
    above, before = [], 0
    for r in sorted(counts, key=lambda r: -r["score"]):
        if before >= draw:
            break
        above.append((r["score"], before))
        before += r["n"]
    higher = scored.sparkSession.createDataFrame(above, "score long, before long")
    able = F.col("n_words") >= least_words
    place = F.row_number().over(Window.partitionBy("score", "able").orderBy(F.col("doc_id").asc_nulls_last()))
    rank = F.when(F.col("able"), F.col("before") + place)
    ranked = scored.withColumn("able", able).join(F.broadcast(higher), "score", "left").withColumn("rank", rank)
    return ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank"))).drop("able", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row of ``docs``.

    ``rank`` counts from 1 over the ``percent`` of the rows with ``least_words``
    words or more that are drawn, and is null for others.  ``target`` needs a
    ``text`` only.  A null or empty text has no features and the weight 0; rows
    without a ``doc_id`` share one random number and come last among equal scores;
    repeated rows are kept and ranked one after another.  An empty table gives an
    empty one.
    """
    path = run_dir(docs.sparkSession, "resampling")
    hasher = FeatureHasher.of(frequent_words(docs, HEAD_WORDS))
    hashed(docs, hasher).write.parquet(f"{path}/features")
    features = docs.sparkSession.read.parquet(f"{path}/features")
    wanted = hashed(target.select(F.lit(0).alias("doc_id"), "text"), hasher)
    _weights(features, gains(bucket_totals(features), bucket_totals(wanted))).write.parquet(f"{path}/weights")
    weighed = docs.sparkSession.read.parquet(f"{path}/weights")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    return _ranked(weighed.withColumn("score", F.col("weight") + noise), least_words, percent)
