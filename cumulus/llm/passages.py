"""Remove word passages that occur more than once in a corpus.

Each document's words are cut into *reference blocks* that do not overlap, half
as long as the shortest passage that counts, so every repeated passage holds a
whole block of each document that has it.  All rolling windows of a block's
length probe the index of blocks.  Around the hits, the search extends to
windows of the full length; those that occur twice join to maximal repeats,
which are removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.exchange import RUNS, Roller, among, answered, covered, deal, repeated, runs

LEAST_WORDS = 35
_PROBE_BITS = 48
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_KEEP = 500_000


class _Hashes(dict[bytes, int]):
    """Hash of each word, computed once while the word stays known."""

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        if len(self) < _KEEP and len(word) < 100:
            self[word] = h
        return h


def _symbols(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts one after another, and where each text's words begin and the last ends."""
    known, parts = _Hashes(), []
    for text in texts:
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum([0, *map(len, parts)])


def _whole(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of windows that end within their text."""
    sizes = np.diff(bounds)
    ends = np.repeat(bounds[1:], sizes)
    return np.flatnonzero(np.arange(len(ends)) + length <= ends)


def _cut(text: bytes, gone: np.ndarray) -> str:
    """A text without the words marked; other words keep the white space before them."""
    parts, at = [], 0
    for word, drop in zip(_WORD.finditer(text), gone.tolist(), strict=True):
        if not drop:
            parts.append(text[at : word.end()])
        at = word.end()
    return b"".join(parts).decode()


def drop_repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """All rows and columns, ``text`` without repeated passages, and ``n_words`` and ``n_removed`` in ``words_``.

    A word goes if a window of ``least`` words around it starts anywhere else in
    the corpus too, in the same document or another; every occurrence goes.
    Words are runs of characters other than ASCII white space.  Texts without
    repeats stay as they are, a null text stays null, and repeated rows count as
    repeats of each other.
    """
    dealt, ranges = deal(docs)
    block = (least + 1) // 2
    shift = np.uint64(64 - _PROBE_BITS)

    def probe(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        symbols, bounds = _symbols(texts)
        starts = _whole(bounds, block)
        keys = Roller().windows(symbols, block, starts) >> shift << shift
        return symbols, bounds, starts, keys

    def blocks(table: pa.Table) -> pa.Table:
        _, bounds, starts, keys = probe(table.column("text"))
        begins = np.repeat(bounds[:-1], np.diff(bounds))[starts]
        return runs(table.column("shard")[0].as_py(), keys, ranges, keys[(starts - begins) % block == 0])

    def windows_near(texts: pa.ChunkedArray, found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bounds of the texts, and the start and key of each full window that holds a hit."""
        symbols, bounds, starts, keys = probe(texts)
        hits = np.zeros(len(symbols) + 1, np.int64)
        hits[starts[among(keys, answered(found, keys))] + 1] = 1
        before = np.cumsum(hits)
        full = _whole(bounds, least)
        full = full[before[full + least - block + 1] > before[full]]
        return bounds, full, Roller().windows(symbols, least, full)

    def extend(table: pa.Table, found: pa.Table) -> pa.Table:
        return runs(table.column("shard")[0].as_py(), windows_near(table.column("text"), found)[2], ranges)

    schema = T.StructType([dealt.schema["row_"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        texts = table.column("text")
        hits, repeats = (found.filter(pc.equal(found.column("step"), k)) for k in (1, 2))
        bounds, full, keys = windows_near(texts, hits)
        gone = covered(full[among(keys, answered(repeats, keys))], least, bounds[-1])
        upto = np.r_[0, np.cumsum(gone)]
        removed = upto[bounds[1:]] - upto[bounds[:-1]]
        out = [
            _cut(t.as_buffer().to_pybytes(), gone[a:b]) if r else t.as_py()
            for t, a, b, r in zip(texts, bounds[:-1], bounds[1:], removed, strict=True)
        ]
        return pa.table(
            [table.column("row_"), pa.array(out, pa.string()), pa.array(np.diff(bounds)), pa.array(removed)],
            ["row_", "text", "n_words", "n_removed"],
        )

    by_shard = dealt.groupBy("shard")
    anchors = repeated(by_shard.applyInArrow(blocks, RUNS), need_marked=True)
    windows = repeated(by_shard.cogroup(anchors.groupBy("shard")).applyInArrow(extend, RUNS))
    both = anchors.withColumn("step", F.lit(1)).union(windows.withColumn("step", F.lit(2)))
    return by_shard.cogroup(both.groupBy("shard")).applyInArrow(remove, schema)
