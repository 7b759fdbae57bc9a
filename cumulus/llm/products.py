"""Exact search for the vectors with the largest inner products with given query vectors.

A product is at most the product of the lengths, so long vectors come first.
Vectors are grouped into *buckets* of similar length.  From a query's k-th best
product so far and a bucket's longest vector follows a *local cosine threshold*:
the least cosine at which a vector of the bucket can still get in.  Above 1 the
bucket is skipped.  A high threshold calls for *coordinate pruning*: products
over a few heavy coordinates, plus a bound on the rest, leave few vectors to
verify.  A low one calls for *length pruning*: the bucket is cut where its
vectors get too short, and the others are multiplied out.

Every query first meets the longest vectors of all.  Its k-th best product among
them gives the least length that any other vector needs.  Queries are then ordered
by that length and vectors by theirs, so each group of queries meets only the
buckets at the front that are long enough, and no others are sent to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.session import run_dir

BUCKET = 4096
QUERY_BLOCK = 1024
#: Vectors that one task searches, and queries that it searches them for.
SLICE = 4 * BUCKET
GROUP = 8 * QUERY_BLOCK
#: Threshold from which coordinates prune better than lengths.
COORDINATES_FROM = 0.6
_NO_ID = np.iinfo(np.int64).max

BLOCKS = "size int, bound double, ids binary, rows binary, least binary, vectors binary"
#: Rows and bound of each partition.
Part = tuple[list[int], list[float]]


class Best:
    """The k best products of each query so far: products, ids and rows."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int, least: np.ndarray | None = None) -> None:
        self.queries, self.own, self.k = queries, own, k
        self.lengths = np.sqrt((queries**2).sum(axis=1))
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in own]
        self.least = np.full(len(own), -np.inf) if least is None else least.copy()
        heavy = np.argsort(-(queries**2).sum(axis=0), kind="stable")
        self.heavy = heavy[: max(1, len(heavy) // 2)]
        self.rest = np.sqrt(np.maximum(self.lengths**2 - (queries[:, self.heavy] ** 2).sum(axis=1), 0))

    def limit(self) -> np.ndarray:
        """A bit less than the least product that still gets in, to allow for rounding."""
        return self.least - 1e-6 * np.abs(np.where(np.isfinite(self.least), self.least, 0)) - 0.5

    def needed_length(self) -> np.ndarray:
        """The least length of a vector that can still get in, for each query."""
        limit = self.limit()
        return np.where(limit > 0, limit * (1 - 1e-9) / np.maximum(self.lengths, 1e-300), 0.0)

    def search(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in a bucket, whose vectors are ordered by falling length."""
        if not len(vectors):
            return
        lengths = np.sqrt((vectors**2).sum(axis=1))
        limit = self.limit()
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(limit > 0, limit / (self.lengths * lengths[0]), -1.0)
        open_ = np.flatnonzero(~(cosine > 1))
        exact = np.abs(vectors).max() * np.abs(self.queries).max() * vectors.shape[1] < 2**53
        by_coordinates = exact & (cosine[open_] >= COORDINATES_FROM)
        for pruned, q in ((True, open_[by_coordinates]), (False, open_[~by_coordinates])):
            if not len(q):
                continue
            if pruned:
                part = self.queries[np.ix_(q, self.heavy)] @ vectors[:, self.heavy].T
                rest = np.sqrt(np.maximum(lengths**2 - (vectors[:, self.heavy] ** 2).sum(axis=1), 0))
                a, b = np.nonzero(part + np.outer(self.rest[q], rest) >= limit[q, None])
                products = np.einsum("ij,ij->i", self.queries[q[a]], vectors[b])
            else:
                shortest = np.min(np.where(limit[q] > 0, limit[q] / np.maximum(self.lengths[q], 1e-300), 0))
                n = int(np.searchsorted(-lengths, -shortest * (1 - 1e-9), "right"))
                if exact:
                    every = self.queries[q] @ vectors[:n].T
                else:
                    every = self.queries[q].astype(np.int64) @ vectors[:n].T.astype(np.int64)
                a, b = np.nonzero(every >= self.least[q, None])
                products = every[a, b]
            cuts = np.searchsorted(a, np.arange(len(q) + 1))
            for i, s, e in zip(q.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if e > s:
                    self._take(i, products[s:e].astype(np.int64), ids[b[s:e]], rows[b[s:e]])

    def _take(self, i: int, products: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        other = rows != self.own[i]
        products, ids = (np.r_[x, y[other]] for x, y in zip(self.found[i], (products, ids), strict=True))
        if len(products) > self.k:
            near = products >= np.partition(products, -self.k)[-self.k]
            products, ids = products[near], ids[near]
        order = np.lexsort((ids, -products))[: self.k]
        self.found[i] = products[order], ids[order]
        if len(order) == self.k:
            self.least[i] = products[order[-1]]


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    flat = np.zeros((len(lists), width))
    ends = lists.offsets.to_numpy()
    flat[np.arange(width) < np.diff(ends)[:, None]] = lists.values.to_numpy()[ends[0] : ends[-1]]
    return flat


def _blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Vectors of each partition, in its order, as rows of up to ``size`` vectors; ``bound`` is that of the first.

    Small whole numbers take two bytes each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(t: pa.Table) -> pa.RecordBatch:
            flat = _matrix(t.column("v").combine_chunks(), width)
            if np.abs(flat).max(initial=0) < 2**15:
                flat = flat.astype(np.int16)
            cells = [t.column(c).to_numpy().tobytes() for c in ("id", "row", "least")] + [flat.tobytes()]
            bound = pa.array([t.column("bound")[0].as_py()], pa.float64())
            return pa.RecordBatch.from_arrays(
                [pa.array([t.num_rows], pa.int32()), bound, *[pa.array([c], pa.binary()) for c in cells]],
                [f.split()[0] for f in BLOCKS.split(", ")],
            )

        for b in batches:
            held.append(b)
            t = pa.Table.from_batches(held)
            while t.num_rows >= size:
                yield out(t.slice(0, size))
                t = t.slice(size)
            held = t.to_batches()
        if held and sum(b.num_rows for b in held):
            yield out(pa.Table.from_batches(held))

    return vectors.select("id", "row", "v", "least", "bound").mapInArrow(run, BLOCKS)


def _joined(blocks: list[dict], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, ids, rows and least products of several blocks."""
    kinds = {"ids": np.int64, "rows": np.int64, "least": np.float64}
    small = all(len(b["vectors"]) == 2 * width * b["size"] for b in blocks)
    vectors = [np.frombuffer(b["vectors"], np.int16 if len(b["vectors"]) == 2 * width * b["size"] else np.float64) for b in blocks]
    flat = np.concatenate([np.zeros(0, np.int16 if small else np.float64), *vectors]).reshape(-1, width)
    return flat, *[np.concatenate([np.zeros(0, t), *[np.frombuffer(b[c], t) for b in blocks]]) for c, t in kinds.items()]


def meetings(needs: Part, lengths: Part, group: int, together: int) -> tuple[list[int], list[int]]:
    """For each partition of queries the last slice of vectors to meet, and for each of vectors the last group of queries.

    Both are given as numbers of rows and a bound: the least length that the
    queries need, in rising order, and the greatest length of the vectors, in
    falling order.  -1 stands for none.
    """
    (n_asking, need), (n_vectors, length) = ((np.array(n, np.int64), np.array(x, float)) for n, x in (needs, lengths))
    long_enough = np.searchsorted(-length, -need, "right")
    asked_by = np.searchsorted(need, length, "right")
    last_slice = (np.r_[0, np.cumsum(n_vectors)][long_enough] - 1) // together
    last_group = (np.r_[0, np.cumsum(n_asking)][asked_by] - 1) // group
    return last_slice.tolist(), last_group.tolist()


def _stored_blocks(ordered: DataFrame, size: int, width: int, path: str) -> tuple[DataFrame, list[int], Part]:
    """Written blocks with their partition and place in it, and the number, rows and bound of each partition."""
    place = F.monotonically_increasing_id()
    _blocks(ordered, size, width).select("*", F.shiftright(place, 33).cast("int").alias("part"), (place % (1 << 33)).alias("place")).write.parquet(path)
    blocks = ordered.sparkSession.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("size").alias("n"), F.min_by("bound", "place").alias("bound")).orderBy("part").collect()
    return blocks, [r["part"] for r in parts], ([r["n"] for r in parts], [r["bound"] for r in parts])


def _sent(blocks: DataFrame, numbers: list[int], sizes: list[int], last: list[int], size: int, together: int, own: str, other: str) -> DataFrame:
    """Blocks with the number of their ``own`` set of about ``together`` rows, once for each ``other`` set up to the last."""
    before = np.cumsum([0, *sizes])[:-1].tolist()
    plan = blocks.sparkSession.createDataFrame(list(zip(numbers, before, last, strict=True)), "part int, before long, last long")
    return (
        blocks.join(F.broadcast(plan.where("last >= 0")), "part")
        .withColumn(own, F.floor((F.col("before") + F.col("place") * size) / together))
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        .drop("part", "before", "last")
    )


def largest_products(vectors: DataFrame, is_query: str, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is an SQL condition
    for the rows that are queries.  A component x counts as floor(scale * x), so
    scores are whole numbers; they must fit a long.  Equal scores go to the
    smaller id, a null id last.  Rows with a null vector, or with components that
    are null or not finite, take no part.  Shorter vectors count as filled up with
    zeros.  A row is never its own result, but a repeated row is.  An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "products")
    usable = F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors.where(usable).select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(_NO_ID)).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
        F.expr(f"transform(embedding, x -> cast(floor(cast(x as double) * {scale}D) as double))").alias("v"),
    ).withColumn("bound", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).write.parquet(f"{path}/vectors")
    stored = spark.read.parquet(f"{path}/vectors").withColumn("least", F.lit(0.0))
    width, n_vectors, n_asking = stored.agg(F.max(F.size("v")), F.count("*"), F.count_if("asks")).first()
    width = width or 1
    longest = _blocks(stored.orderBy(F.desc("bound"), "row").limit(BUCKET), BUCKET, width).collect()
    leaders = spark.sparkContext.broadcast([r.asDict() for r in longest])

    def meet_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, rows, _ = _joined(leaders.value, width)
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_BLOCK):
                b = batch.slice(at, QUERY_BLOCK)
                best = Best(_matrix(b.column("v"), width), b.column("row").to_numpy(), k)
                best.search(first.astype(float), ids, rows)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(best.least), pa.array(best.needed_length())], ["id", "row", "v", "least", "bound"])

    asking = stored.where("asks").select("id", "row", "v").mapInArrow(meet_longest, "id long, row long, v array<double>, least double, bound double")
    asking.write.parquet(f"{path}/asking")

    def search(queries: pa.Table, own: pa.Table) -> pa.Table:
        asked, own_ids, own_rows, least = _joined(queries.to_pylist(), width)
        bucket, ids, rows, _ = _joined(sorted(own.to_pylist(), key=lambda b: -b["bound"]), width)
        out: list[tuple[int, int, int, int]] = []
        for a in range(0, len(asked), QUERY_BLOCK):
            q = slice(a, a + QUERY_BLOCK)
            best = Best(asked[q].astype(float), own_rows[q], k, least[q])
            for b in range(0, len(bucket), BUCKET):
                v = slice(b, b + BUCKET)
                best.search(bucket[v].astype(float), ids[v], rows[v])
            for row, i, (products, found) in zip(own_rows[q].tolist(), own_ids[q].tolist(), best.found, strict=True):
                out += [(row, i, f, p) for f, p in zip(found.tolist(), products.tolist(), strict=True)]
        cols = list(zip(*out, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in cols], ["row", "query_id", "vec_id", "score"])

    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    query_tasks, bucket_tasks = (min(most, n // size + 1) for n, size in ((n_asking, QUERY_BLOCK), (n_vectors, BUCKET)))
    by_need, by_length = [F.asc("bound"), F.asc("row")], [F.desc("bound"), F.asc("row")]
    needing = spark.read.parquet(f"{path}/asking").repartitionByRange(query_tasks, *by_need).sortWithinPartitions(*by_need)
    falling = stored.repartitionByRange(bucket_tasks, *by_length).sortWithinPartitions(*by_length)
    queries, query_parts, needs = _stored_blocks(needing, QUERY_BLOCK, width, f"{path}/queries")
    buckets, bucket_parts, lengths = _stored_blocks(falling, BUCKET, width, f"{path}/buckets")
    last_slice, last_group = meetings(needs, lengths, GROUP, SLICE)
    left = _sent(queries, query_parts, needs[0], last_slice, QUERY_BLOCK, GROUP, "group", "slice")
    right = _sent(buckets, bucket_parts, lengths[0], last_group, BUCKET, SLICE, "slice", "group")
    found = (
        left.groupBy("group", "slice")
        .cogroup(right.groupBy("group", "slice"))
        .applyInArrow(search, "row long, query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.when(F.col("vec_id") != _NO_ID, F.col("vec_id")).alias("vec_id"), "score")
    )
