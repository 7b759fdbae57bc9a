"""Group documents whose sets of word shingles overlap by a given share (Jaccard similarity).

The core is a T-occurrence search: similar sets share at least T shingles, so
a set's partners are those that occur T times or more in the inverted lists of
its shingles.  Following DivideSkip, the longest lists are set aside; a count over
the short ones leaves the few sets that occur often enough there, and only of these
are the shingles of the long lists looked up.  Before whole sets are sent, short sketches rule out those that differ too much from all others they meet.

To spread the search, sets meet in groups of bounded size.  In any fixed order of
shingles, similar sets share one among their first few, so sets that share such a
shingle and have about the same size are searched together.  Common shingles come
last in the order.  Equal sets count as one.  A first pass searches each set once, among those of its
longest list, which ties most copies together; the second covers every list that
still holds sets of different classes, so no link between classes is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components
from cumulus.llm.exchange import pack_keys, unpack_keys
from cumulus.session import run_dir

#: Cells of the table that tells common shingles from rare ones; its size is fixed.
CELLS = 1 << 20
#: Shingles of the sets searched together, about; longer lists are cut into blocks.
BLOCK = 200_000
_CHUNKS = 16


def shingles(text: bytes, size: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    n = len(words) - width + 1
    mixed = hashes[:n] + np.uint64(width)
    for k in range(1, width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _name(tokens: np.ndarray) -> int:
    """One number for a set; equal sets have the same."""
    return int(np.uint64(xxhash.xxh64_intdigest(tokens.tobytes())).astype(np.int64))


def _counted(rows: DataFrame, hashes: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """How many hashes fall into each cell; ``hashes`` gives those of a batch of the only column."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint32)
        for batch in batches:
            cells = (hashes(batch.column(0)) % np.uint64(CELLS)).astype(np.int64)
            total += np.bincount(cells, minlength=CELLS).astype(np.uint32)
        parts = [c.tobytes() for c in np.split(total, _CHUNKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_CHUNKS), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(CELLS // _CHUNKS, np.uint64)
        for c in table.column("counts"):
            total += np.frombuffer(c.as_py(), np.uint32)
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pa.table({"chunk": table.column("chunk")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "chunk int, counts binary"
    parts = {r["chunk"]: np.frombuffer(r["counts"], np.uint32) for r in rows.mapInArrow(tally, kind).groupBy("chunk").applyInArrow(add, kind).collect()}
    return np.concatenate([parts[k] for k in range(_CHUNKS)]) if parts else np.zeros(CELLS, np.uint32)


def _sketch(tokens: np.ndarray) -> bytes:
    """One bit for each of about as many cells as there are shingles: whether the cell holds an odd number of them.

    Each shingle that only one of two sets has changes one bit, so the sets differ in
    at least as many shingles as their sketches do in bits.
    """
    cells = 64 << max(0, (len(tokens) - 1).bit_length() - 6)
    odd = np.bincount((tokens >> np.uint64(24)).astype(np.int64) & (cells - 1), minlength=cells) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def near(sketches: list[bytes], sizes: np.ndarray, classes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to one of another class, as far as sketches tell; none that is similar is missed.

    Sets come by size.  A longer sketch is folded to the length of the shortest,
    which is that of the same set with fewer cells.
    """
    words = min(map(len, sketches)) // 8
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(k, np.uint64).reshape(-1, words), axis=0) for k in sketches])
    found = np.zeros(len(sizes), bool)
    for i in range(1, len(sizes)):
        low = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        most = (100 - percent) * (sizes[low:i] + sizes[i]) // (100 + percent)
        differ = np.bitwise_count(bits[low:i] ^ bits[i]).sum(axis=1, dtype=np.int64)
        close = (differ <= most) & (classes[low:i] != classes[i])
        if close.any():
            found[low:i] |= close
            found[i] = True
    return found


def _all_shingles(texts: pa.Array, size: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(shingles(t.as_py() or b"", size) for t in texts)])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``starts`` and are ``sizes`` long, one run after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def linked(sets: list[np.ndarray], classes: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs of similar sets that join all classes which have similar sets.

    ``sets`` come by size, the smallest first, so each looks for partners among
    smaller ones.  Pairs whose classes are joined already are left out.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    # All inverted lists, one after another; of each, the part from head to tail has the sets now in reach.
    lists = np.repeat(np.arange(len(sets)), sizes)[np.argsort(tokens, kind="stable")]
    head = np.searchsorted(np.sort(tokens), np.arange(len(distinct)))
    tail, is_long = head.copy(), np.zeros(len(distinct), bool)
    kind, low = np.unique(classes, return_inverse=True)[1], 0
    for i, n in enumerate(sizes.tolist()):
        own = tokens[starts[i] : starts[i] + n]
        least = -(-percent * n // 100)  # of a smaller partner's shingles, at least so many are here
        while sizes[low] < least:
            head[tokens[starts[low] : starts[low] + sizes[low]]] += 1
            low += 1
        if (kind[low:i] != kind[i]).any():
            found = own[tail[own] > head[own]]
            if len(found) >= least:
                found = found[np.argsort(tail[found] - head[found], kind="stable")]
                longest = min(least - 1, int(least / (0.01 * int(tail[found[-1]] - head[found[-1]]).bit_length() + 1)))
                short, long = found[: len(found) - longest], found[len(found) - longest :]
                seen = np.bincount(lists[_ranges(head[short], tail[short] - head[short])] - low, minlength=i - low)
                need = -(-percent * (n + sizes[low:i]) // (100 + percent))
                likely = np.flatnonzero((seen + longest >= need) & (kind[low:i] != kind[i]))
                if longest and len(likely):
                    is_long[long] = True
                    at, size = starts[low + likely], sizes[low + likely]
                    seen[likely] += np.add.reduceat(is_long[tokens[_ranges(at, size)]], np.cumsum(size) - size, dtype=np.int64)
                    is_long[long] = False
                for j in (low + likely[seen[likely] >= need[likely]]).tolist():
                    if kind[j] != kind[i]:
                        yield j, i
                        kind[kind == kind[j]] = kind[i]
        tail[own] += 1


def _search(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within groups of rows (token, block, class, name, n, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, names, classes, sets = None, [], [], []

        def found() -> list[tuple[int, int]]:
            return [(names[a], names[b]) for a, b in linked(sets, classes, percent)] if len(sets) > 1 else []

        for batch in batches:
            out: list[tuple[int, int]] = []
            for token, block, kind, name, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (token, block) != key:
                    out += found()
                    key, names, classes, sets = (token, block), [], [], []
                names.append(name)
                classes.append(kind)
                sets.append(unpack_keys(tokens))
            yield _pairs(out)
        yield _pairs(found())

    ordered = groups.repartition("token", "block").sortWithinPartitions("token", "block", "n", "name")
    return ordered.select("token", "block", "class", "name", "shingles").mapInArrow(run, "a long, b long")


def _promising(groups: DataFrame, percent: int) -> DataFrame:
    """Rows (token, block, class, name, n) of groups (token, block, class, name, n, sketch) that :func:`near` leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def left() -> list[tuple[int, ...]]:
            if len(held) < 2:
                return []
            names, classes, sizes, sketches = zip(*held, strict=True)
            found = near(sketches, np.array(sizes), np.array(classes), percent)
            return [(*key, classes[k], names[k], sizes[k]) for k in np.flatnonzero(found).tolist()]

        def made(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], ["token", "block", "class", "name", "n"])

        for batch in batches:
            out: list[tuple[int, ...]] = []
            for token, block, *member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (token, block) != key:
                    out += left()
                    key, held = (token, block), []
                held.append(member)
            yield made(out)
        yield made(left())

    ordered = groups.repartition("token", "block").sortWithinPartitions("token", "block", "n", "name")
    columns = ordered.select("token", F.col("block").cast("long").alias("block"), "name", "class", "n", "sketch")
    return columns.mapInArrow(run, "token long, block long, class long, name long, n long")


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], ["a", "b"])


def _by_size(postings: DataFrame, percent: int) -> DataFrame:
    """Split lists by set size, since similar sets differ little in it.

    Sizes fall into bands as wide as similar sets can differ, and a set goes to its
    own band and the next one, so two similar sets meet in one of them.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / (1.001 * math.log(100 / percent)))
    split = postings.select("name", "n", "token", F.explode(F.array(band, band + 1)).alias("band"))
    return split.select("name", "n", F.xxhash64("token", "band").alias("token"))


def _blocks(members: DataFrame) -> DataFrame:
    """Deal each list's sets (token, class, name, n) to blocks so that any two of different classes meet.

    The largest class of a list is cut into parts, and so are all others together;
    each part of the one meets each part of the other, and the others' parts meet
    among themselves.
    """
    weights = members.groupBy("token", "class").agg(F.sum("n").alias("w"))
    shape = weights.groupBy("token").agg(F.max(F.struct("w", "class")).alias("top"), F.sum("w").alias("w")).select(
        "token",
        F.col("top.class").alias("main"),
        F.ceil(F.col("top.w") / BLOCK).cast("int").alias("p"),
        F.ceil((F.col("w") - F.col("top.w")) / BLOCK).cast("int").alias("q"),
    )
    return members.join(shape, "token").withColumn(
        "block",
        F.expr("""explode(if(class = main,
            transform(sequence(0, q - 1), j -> pmod(xxhash64(name), p) * q + j),
            concat(transform(sequence(0, p - 1), i -> i * q + pmod(xxhash64(name), q)),
                   if(q = 1, array(), transform(sequence(0, q - 1), j -> p * q
                       + least(j, pmod(xxhash64(name), q)) * q + greatest(j, pmod(xxhash64(name), q)))))))"""),
    ).drop("main", "p", "q")


def _named(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``name`` of the set (null if it is empty) and its ``first`` shingles, the rarest of all, and its ``sketch``."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, first, sketches = [], [], [], []
            for text in batch.column(1):
                tokens = shingles(text.as_py() or b"", size)
                n = len(tokens)
                order = np.lexsort((tokens, shared.value[(tokens % np.uint64(CELLS)).astype(np.int64)]))
                sizes.append(n)
                names.append(_name(tokens) if n else None)
                first.append(tokens[order[: n + 1 - -(-percent * n // 100)]].view(np.int64) if n else [])
                sketches.append(_sketch(tokens))
            cols = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(first, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(cols, ["doc_id", "n_shingles", "name", "first", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, name long, first array<long>, sketch binary")


def _sets(docs: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """``name`` and ``shingles`` of distinct sets whose names fall into wanted cells.

    Shingles keep 40 of their 64 bits here.  Two that differ are taken for equal in
    about one pair of sets in a million, which only counts if the sets lack just
    that one to be similar.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sets = [], []
            for text in batch.column(1):
                tokens = shingles(text.as_py() or b"", size)
                name = _name(tokens)
                if len(tokens) and shared.value[name % CELLS]:
                    names.append(name)
                    sets.append(pack_keys(tokens >> np.uint64(24)))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["name", "shingles"])

    return docs.mapInArrow(run, "name long, shingles binary").dropDuplicates(["name"])


def group_overlapping(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    ``component_id`` is the smallest ``doc_id`` that a row reaches over pairs of
    sets whose intersection is at least ``percent`` of their union, its own
    included.  Null texts and those without words have empty sets, which are linked
    with nothing, not even each other.  Repeated rows are kept; a row without a
    ``doc_id`` names a class only if all its rows have none.  An empty table gives an
    empty one.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "overlaps")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    counts = _counted(texts.select("text"), lambda t: _all_shingles(t, size))
    rows = stored(_named(texts, size, percent, counts), "rows")

    distinct = rows.where("name is not null").select("name", F.col("n_shingles").alias("n"), "first").dropDuplicates(["name"])
    postings = distinct.select("name", "n", F.explode("first").alias("token"))
    lists = postings.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    banded = stored(_by_size(postings.join(lists.select("token"), "token"), percent), "postings")
    lists = banded.groupBy("token").agg(F.count("*").alias("sets"), F.sum("n").alias("weight")).where("sets > 1")
    met = stored(banded.join(lists, "token"), "lists")

    def search(groups: DataFrame, name: str) -> DataFrame:
        together = groups.groupBy("token", "block").agg(F.count("*").alias("sets")).where("sets > 1")
        groups = stored(groups.join(together.select("token", "block"), ["token", "block"]), name)
        sketched = groups.join(rows.where("name is not null").select("name", "sketch").dropDuplicates(["name"]), "name")
        groups = stored(_promising(sketched, percent), f"{name}_near")
        wanted = _counted(groups.select("name"), lambda names: names.to_numpy().view(np.uint64))
        return stored(_search(groups.join(_sets(texts, size, wanted), "name"), percent), f"{name}_links")

    best = met.groupBy("name", "n").agg(F.max(F.struct("sets", "token", "weight")).alias("top"))
    block = F.pmod(F.xxhash64("name"), F.ceil(F.col("top.weight") / BLOCK))
    first = best.select("name", "n", F.col("top.token").alias("token"), block.alias("block"), F.col("name").alias("class"))
    links = search(first, "first")

    def content(same: Column) -> list[Column]:
        return [F.count("*").alias("size"), F.bit_xor(F.xxhash64(same)).alias("content"), F.bit_xor(F.hash(same)).alias("more")]

    known = met.join(connected_components(links), F.col("name") == F.col("node"), "left")
    known = known.select("token", "name", "n", F.coalesce("root", "name").alias("class"))
    apart = known.groupBy("token").agg(*content(F.col("name")), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    done = spark.read.parquet(f"{path}/first").groupBy("token", "block").agg(*content(F.col("name"))).select("size", "content", "more")
    left = apart.groupBy("size", "content", "more").agg(F.min("token").alias("token")).join(done, ["size", "content", "more"], "left_anti")
    links = links.union(search(_blocks(known.join(left.select("token"), "token")), "second"))

    classes = connected_components(links).select(F.col("node").alias("name"), "root")
    tied = rows.select("doc_id", "n_shingles", "name").join(classes, "name", "left")
    tied = tied.withColumn("root", F.coalesce("root", "name"))
    least = tied.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return tied.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    )
