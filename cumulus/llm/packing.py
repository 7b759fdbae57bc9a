"""Pack tokenized documents into fixed context windows of several sizes.

Documents are routed to the smallest context size (*tier*) that holds them.
Long windows are filled first: each takes one document of its own tier and then
the longest shorter documents that still fit; a last gap is closed by cutting
the head off another document.  Documents that no longer window needs fill windows
of their own size in the same way, so almost nothing is padding.  Windows of
one size are then dealt to *steps* so that each step has about the same
attention cost (the sum of squared piece lengths).

Everything happens inside the task that tokenizes the documents, a bounded
block at a time: no shuffle, no task larger than its input split.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tokens import ByteLevelIds

TIERS = (128, 256, 512, 1024, 2048)
STEP_WINDOWS = 8
BLOCK_TOKENS = 4_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_id long"


def pack_lengths(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows as (size, pieces), a piece being (document, start, length).

    Every token of every document lies in exactly one piece; no window holds
    more tokens than its size.
    """
    top = tiers[-1]
    windows: list[tuple[int, list[tuple[int, int, int]]]] = []
    rest = []
    for d, n in enumerate(lengths):
        full = n - n % top
        windows += [(top, [(d, s, top)]) for s in range(0, full, top)]
        if n > full:
            rest.append((n - full, d, full))
    # waiting[t]: ascending pieces (length, document, start) whose smallest holding tier is t
    waiting: list[list[tuple[int, int, int]]] = [[] for _ in tiers]
    for piece in sorted(rest):
        waiting[bisect_left(tiers, piece[0])].append(piece)

    def longest_within(room: int, most: int) -> tuple[int, int, int] | None:
        for t in range(min(most, bisect_left(tiers, room)), -1, -1):
            k = bisect_right(waiting[t], (room, len(lengths), 0))
            if k:
                return waiting[t].pop(k - 1)
        return None

    def shortest_over(room: int) -> tuple[int, int, int] | None:
        for t in range(min(bisect_left(tiers, room), len(tiers) - 1), len(tiers)):
            k = bisect_right(waiting[t], (room, len(lengths), 0))
            if k < len(waiting[t]):
                return waiting[t].pop(k)
        return None

    left = sum(n for n, _, _ in rest)
    while left:
        own = tiers[max(t for t, pieces in enumerate(waiting) if pieces)]
        size = own if left >= own else max((t for t in tiers if t <= left), default=tiers[0])
        room, pieces = size, []
        while room and left:
            piece = longest_within(room, len(tiers) - 1)
            if piece is None:
                n, d, s = shortest_over(room)
                tail = (n - room, d, s + room)
                t = bisect_left(tiers, tail[0])
                waiting[t].insert(bisect_left(waiting[t], tail), tail)
                piece = (room, d, s)
            n, d, s = piece
            pieces.append((d, s, n))
            room -= n
            left -= n
        windows.append((size, pieces))
    return windows


def balance_steps(windows: list[tuple[int, list[tuple[int, int, int]]]], per_step: int = STEP_WINDOWS) -> list[int]:
    """A step number for each window: equal sizes together, costs dealt out evenly.

    Windows of one size are ordered by attention cost and dealt to the steps to
    and fro, so that costly and cheap windows meet in a step.
    """
    steps, first = [0] * len(windows), 0
    for size in sorted({w[0] for w in windows}, reverse=True):
        own = sorted(
            (i for i, w in enumerate(windows) if w[0] == size), key=lambda i: -sum(n * n for _, _, n in windows[i][1])
        )
        n_steps = -(-len(own) // per_step)
        for k, i in enumerate(own):
            lap, at = divmod(k, n_steps)
            steps[i] = first + (at if lap % 2 == 0 else n_steps - 1 - at)
        first += n_steps
    return steps


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    end_id: int = 1,
    tiers: Sequence[int] = TIERS,
    per_step: int = STEP_WINDOWS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pieces of documents with their token ids and their place in a window.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  Each
    document's ids end with ``end_id``; ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit numbers.  ``window`` is the size to pad the
    sequence to.  A null or empty text is the end id alone; equal rows are
    packed separately; a null ``doc_id`` stays null; other columns are ignored;
    an empty table gives no pieces.

    Blocks close at ``block_tokens`` tokens or at the end of an input
    partition, so small partitions pad a little more: read small files together.
    """
    tiers = tuple(sorted(tiers))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteLevelIds(shared.value)
        base = TaskContext.get().partitionId() << 36
        windows_before = steps_before = 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal windows_before, steps_before
            lengths = [len(x) // 4 for x in ids]
            windows = pack_lengths(lengths, tiers)
            steps = balance_steps(windows, per_step)
            rows = []
            for k, (size, pieces) in enumerate(windows):
                at = 0
                for d, s, n in pieces:
                    rows.append(
                        (doc_ids[d], s, n, ids[d][4 * s : 4 * (s + n)], lengths[d], base + windows_before + k, at, size, base + steps_before + steps[k])
                    )
                    at += n
            windows_before += len(windows)
            steps_before += max(steps, default=-1) + 1
            for i in range(0, len(rows), 5000):
                cols = list(zip(*rows[i : i + 5000], strict=True))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = [f.split()[0] for f in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, kinds, strict=True)], names)

        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                x = encode(text.as_py() or "") + end
                doc_ids.append(doc_id)
                ids.append(x)
                held += len(x) // 4
                if held >= block_tokens:
                    yield from close()
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield from close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
