"""Align the tokens of a byte-level vocabulary with those of a piece vocabulary, and count which ids go together.

Both cut the same bytes, so places where tokens of both end part a text into
groups, and the two tokens that end there are linked.  Equal texts are encoded
and aligned once: rows meet by their full text, one row of each text is
encoded, its links count once for each copy, and its measures are joined to the
rows again.

Counts of id pairs cover the whole corpus.  Texts are dealt to shards; a shard
sends one row for each of its distinct pairs, Spark sums these, and each shard
gets back the counts of its own pairs only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.exchange import pack_keys, unpack_keys
from cumulus.llm.tokens import ByteLevelIds
from cumulus.session import run_dir

SHARD_BYTES = 16_000_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_ALIGNED = "shard int, digest binary, copies long, n_a long, n_b long, groups_sha256 string, pairs binary, times binary"


class Aligner:
    """Encodes a text with both vocabularies and lines their tokens up."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        self.a = ByteLevelIds(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size_a, size_b = max(self.a.surface) + 1, self.b.get_piece_size()
        self.surfaces = [self.a.surface.get(i, b"") for i in range(size_a)], [self._piece(i) for i in range(size_b)]
        self.lengths = [np.array([len(s) for s in side], np.int64) for side in self.surfaces]
        # text of each id, then of each id at the end of its side of a group
        self.names = [f"{i}{mark}" for size, last in ((size_a, "|"), (size_b, ";")) for mark in (",", last) for i in range(size)]
        self.sizes = size_a, size_b

    def _piece(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:5], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else self.b.id_to_piece(i).replace("▁", " ").encode()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids by both vocabularies and, for each, which tokens end a group; None if the ids don't spell the text."""
        ids = self.a.plain(" " + text), np.array(self.b.encode(text), np.int64)
        spelled = (" " + text).encode()
        if any(b"".join(map(side.__getitem__, i.tolist())) != spelled for side, i in zip(self.surfaces, ids, strict=True)):
            return None
        ends = [np.cumsum(n[i]) for n, i in zip(self.lengths, ids, strict=True)]
        cut = np.zeros((2, len(spelled) + 1), bool)
        cut[0, ends[0]] = cut[1, ends[1]] = True
        both = cut[0] & cut[1]
        return *ids, both[ends[0]], both[ends[1]]

    def spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        before_a = np.r_[0, np.flatnonzero(last_b) + 1][group_a]  # tokens of the other side that stand before a group's own
        before_b = (np.flatnonzero(last_a) + 1)[group_b]
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before_a] = a + last_a * self.sizes[0]
        names[np.arange(len(b)) + before_b] = 2 * self.sizes[0] + b + last_b * self.sizes[1]
        return "".join(map(self.names.__getitem__, names.tolist())).removesuffix(";")


def _align(texts: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Each distinct text encoded and aligned; ``pairs`` are its distinct pairs of ids that end together, ``times`` how often each does."""
    shared = texts.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(*shared.value)
        for batch in batches:
            out = []
            for text in batch.column(3):
                found = align(text.as_py())
                if found is None:
                    out.append((0, 0, "", b"", b""))
                else:
                    a, b, last_a, last_b = found
                    groups = hashlib.sha256(align.spell(*found).encode()).hexdigest()
                    pairs, times = np.unique((b[last_b].astype(np.uint64) << np.uint64(32)) + a[last_a], return_counts=True)
                    out.append((len(a), len(b), groups, pack_keys(pairs), times.astype(np.uint32).tobytes()))
            cols = list(zip(*out, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
            made = [pa.array(c, t) for c, t in zip(cols, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], [c.split()[0] for c in _ALIGNED.split(", ")])

    return texts.select("shard", "digest", "copies", "text").mapInArrow(run, _ALIGNED)


def _tally(table: pa.Table) -> pa.Table:
    """(shard, pair, n) for all texts of a shard: one row for each distinct pair."""
    columns = (table.column(c) for c in ("copies", "pairs", "times"))
    parts = [(unpack_keys(p.as_py()), np.frombuffer(t.as_py(), np.uint32) * np.int64(c.as_py())) for c, p, t in zip(*columns, strict=True)]
    pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    n = np.zeros(len(pairs), np.int64)
    np.add.at(n, at, np.concatenate([c for _, c in parts]))
    shard = np.full(len(pairs), table.column("shard")[0].as_py(), np.int32)
    return pa.table({"shard": shard, "pair": pairs.view(np.int64), "n": n})


def _pairs_of(aligned: DataFrame) -> DataFrame:
    """(shard, pair, n): how often each pair occurs in a shard, copies of texts included."""
    return aligned.select("shard", "copies", "pairs", "times").groupBy("shard").applyInArrow(_tally, "shard int, pair long, n long")


def _counts(own: DataFrame) -> DataFrame:
    """(shard, pair, n, best): how often each pair of a shard occurs in the corpus, and whether no other is more usual for its piece."""
    total = own.groupBy("pair").agg(F.sum("n").alias("n"))
    piece = F.shiftright("pair", 32)
    most = total.groupBy(piece.alias("piece")).agg(F.max("n").alias("most"))
    known = total.join(most, piece == F.col("piece")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    return own.select("shard", "pair").join(known, "pair")


def _measure(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Measures of each distinct text, from the counts its shard asked for."""

    def run(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(keys := pairs.column("pair").to_numpy())
        keys, n = keys[order], pairs.column("n").to_numpy()[order]
        best = pairs.column("best").to_numpy()[order]
        rows = []
        for own, times in zip(texts.column("pairs"), texts.column("times"), strict=True):
            at, many = np.searchsorted(keys, unpack_keys(own.as_py()).view(np.int64)), np.frombuffer(times.as_py(), np.uint32)
            rows.append((links := int(many.sum()), links, int(many[best[at]].sum()), int((n[at] * many).sum())))
        made = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4
        kept = [texts.column(c) for c in ("digest", "n_a", "n_b")]
        return pa.table([*kept, *made, texts.column("groups_sha256")], ["digest", *MEASURES, "groups_sha256"])

    kinds = f"digest binary, {', '.join(f'{m} long' for m in MEASURES)}, groups_sha256 string"
    return aligned.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(run, kinds)


def align_documents(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """``doc_id``, tokens by each vocabulary, groups, links, and how usual the links are, for each row.

    ``byte_level`` and ``pieces`` are the contents of the two vocabulary files.
    ``n_best`` counts links whose id pair is the most frequent one of its piece in
    the corpus, ties included; ``count_sum`` adds up the pairs' counts.  Null and
    empty texts, and those that a vocabulary does not spell exactly, have zeros and
    an empty ``groups_sha256``.  Repeated rows and null ids are kept; an empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(size / SHARD_BYTES))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    distinct = rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    dealt = distinct.select(F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard"), digest, "copies", "text")
    path = run_dir(spark, "alignment")
    _align(dealt, byte_level, pieces).write.parquet(f"{path}/aligned")
    aligned = spark.read.parquet(f"{path}/aligned")
    _pairs_of(aligned).write.parquet(f"{path}/pairs")
    measures = _measure(aligned, _counts(spark.read.parquet(f"{path}/pairs")))
    joined = rows.select("doc_id", digest).join(measures, "digest", "left")
    filled = [F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES]
    return joined.select("doc_id", *filled, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
