"""Remove byte strings that occur more than once in a corpus, by suffix arrays.

A first pass finds where repeats can be: every string of the least length holds
an *anchor*, the place with the smallest hash in its first part, and equal
strings have equal anchors.  Only text around anchors whose following bytes occur
twice goes on.  There, each shard sorts all suffixes into a suffix array by
Larsson-Sadakane refinement, takes the common prefixes of neighbours as Kasai
does, and so knows which strings of the least length it has more than once.  The
distinct strings of all shards, sent as runs of neighbours with their places, are merged by
binary search on their fingerprints.  A shard gets back the places of those that other
shards have too, and removes them with its own repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.exchange import ANSWERS, RUNS, Roller, among, answered, deal, pack_keys, repeated, runs, unpack_keys

LEAST_BYTES = 400
_REACH = 128
_CHUNK_BYTES = 64_000
#: A place takes 21 bits, so that two ranks and a place fit one number.
_PLACE_BITS = 21
_MOST_SUFFIXES = (1 << _PLACE_BITS) - 1
#: Bytes sorted in one suffix array.
ARRAY_BYTES = 1_000_000
#: Strings are merged in so many times more ranges than anchors are, as text that repeats has one for nearly every byte.
STRING_RANGES = 2
_CELL = 32
STRINGS = "shard int, bucket int, heads binary, places binary, sizes binary, left binary, right binary, many binary, sure binary, regions binary"
REPEATS = ANSWERS + ", regions binary"
_HIGH = np.uint64(0xFFFFFFFF00000000)
_SYMBOLS = np.random.default_rng(400).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a byte array in sorted order.

    Suffixes are first sorted by as many bytes as a key holds.  Then each group of
    equals is sorted by the ranks its members have that many bytes further on, which
    doubles the sorted depth; groups of one are left alone from then on.
    """
    n = len(text)
    mask, shift = np.uint64(_MOST_SUFFIXES), np.uint64(_PLACE_BITS)
    if n > _MOST_SUFFIXES:
        raise ValueError("too long for one suffix array")
    used = np.bincount(text, minlength=256) > 0
    bits = int(used.sum()).bit_length()
    depth = (64 - _PLACE_BITS) // max(bits, 1)
    codes = np.r_[np.cumsum(used).astype(np.uint64)[text], np.zeros(depth, np.uint64)]
    keys = codes[:n].copy()
    for k in range(1, depth):
        keys <<= np.uint64(bits)
        keys |= codes[k : k + n]
    keys <<= shift
    keys |= np.arange(n, dtype=np.uint64)
    sa, rank = np.empty(n, np.int64), np.zeros(n + 1, np.uint64)
    # Places in the array that are not settled yet; sorted keys fill them in order.
    places = np.arange(n)
    while len(keys):
        keys.sort()
        at = (keys & mask).view(np.int64)
        keys >>= shift
        new = np.r_[True, keys[1:] != keys[:-1], True]
        head = np.flatnonzero(new)
        base = np.repeat(places[head[:-1]], np.diff(head)).view(np.uint64)
        sa[places] = at
        rank[at] = base + np.uint64(1)
        left = np.flatnonzero(~(new[:-1] & new[1:]))
        at, places = at[left], places[left]
        keys = base[left] << shift
        keys |= rank.take(at + depth, mode="clip")
        keys <<= shift
        keys |= at.view(np.uint64)
        depth *= 2
    return sa


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in the array and the one before it; zero for the first.

    Taken in text order, a suffix shares at least one byte less with its
    neighbour than the suffix one place before it did, and exactly one less if the
    bytes before both are equal.  So only the others are compared.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    before = np.zeros(n, np.int64)
    before[sa[1:]] = sa[:-1]
    previous = np.r_[text[:1], text[:-1]]
    follows = (previous[before] == previous) & (before > 0)
    follows[[0, sa[0]]] = False
    own = np.flatnonzero(~follows)
    other = before[own]
    padded = np.r_[text, np.zeros(8, np.uint8)]
    words = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (n + 1,), (1,))
    shared = np.zeros(len(own), np.int64)
    left, a, b = np.arange(len(own)), own, other
    while len(left):
        differ = words[a] ^ words[b]
        same = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3
        shared[left] += same
        on = np.flatnonzero(same == 8)
        left, a, b = left[on], a[on] + 8, b[on] + 8
        on = np.flatnonzero(np.maximum(a, b) < n)
        left, a, b = left[on], a[on], b[on]
    shared = np.minimum(shared, n - np.maximum(own, other))
    shared[np.searchsorted(own, sa[0])] = 0
    return (np.repeat(own + shared, np.diff(np.r_[own, n])) - np.arange(n))[sa]


def sorted_strings(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The joined parts, the starts of all strings of ``length`` within a part in sorted order, and each one's number.

    Equal strings have equal numbers, counted from 0.
    """
    text = np.frombuffer(b"".join(parts), np.uint8)
    inside, begin = np.zeros(len(text), bool), 0
    for part in parts:
        inside[begin : begin + max(len(part) - length + 1, 0)] = True
        begin += len(part)
    sa = suffix_array(text)
    group = np.cumsum(common_prefixes(text, sa) < length)
    whole = np.flatnonzero(inside[sa])
    group = group[whole]
    return text, sa[whole], np.cumsum(np.diff(group, prepend=group[:1]) > 0)


def _together(parts: list[bytes], most: int) -> Iterator[list[bytes]]:
    """Parts in runs of up to ``most`` bytes."""
    held, size = [], 0
    for part in parts:
        if size + len(part) > most:
            yield held
            held, size = [], 0
        held.append(part)
        size += len(part)
    if held:
        yield held


def _bucket(roller: Roller, text: np.ndarray, bounds: np.ndarray, at: np.ndarray, length: int, ranges: int) -> np.ndarray:
    """The range in which each string is merged; equal strings have the same, and neighbours mostly do.

    It follows from the text that all strings share whose anchor lies about as far from their start.
    """
    begin, _, anchor = _anchors(text, bounds, length)
    own = np.searchsorted(at, begin)
    anchor = np.repeat(anchor, np.diff(np.r_[own, len(at)]))
    cell = max(1, min(_CELL, length // 2))
    core = anchor - (anchor - at) // cell * cell
    first = np.flatnonzero(np.diff(core, prepend=-1))
    hashed = roller.windows(_SYMBOLS[text], length - cell + 1, core[first]) >> np.uint64(32)
    return np.repeat((hashed * np.uint64(ranges) >> np.uint64(32)).astype(np.int32), np.diff(np.r_[first, len(at)]))


def _send(shard: int, strings: np.ndarray, sure: np.ndarray, regions: bytes = b"") -> pa.Table:
    """A shard's distinct strings, by place, as a row for each range.

    Strings that start one after another make a run.  It has the fingerprint of its
    first string only; those of the others follow from the bytes that leave and enter
    on the way.  A row also tells which strings occur more than once in the shard,
    and one row has ``sure``, all places of these, and ``regions``, where places are in
    the texts; shards take turns in which, so that no range gets those of all.
    """
    strings = strings[np.argsort(strings["bucket"], kind="stable")]
    cuts = np.flatnonzero(np.diff(strings["bucket"], prepend=-1, append=-1)) if len(strings) else []
    rows = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        own = strings[a:b]
        head = np.flatnonzero(np.diff(own["place"], prepend=-2) != 1)
        sizes = np.diff(np.r_[head, b - a]).astype(np.uint32)
        packed = [own["key"][head].tobytes(), pack_keys(own["place"][head].astype(np.uint64)), sizes.view(np.uint8).reshape(-1, 4).T.tobytes()]
        once = (pack_keys(np.sort(sure).astype(np.uint64)), regions) if len(rows) == shard % (len(cuts) - 1) else (b"", b"")
        rows.append((shard, int(own["bucket"][0]), *packed, own["left"].tobytes(), own["right"].tobytes(), np.packbits(own["many"]).tobytes(), *once))
    cols = list(zip(*rows, strict=True)) or [[]] * 10
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 8]
    return pa.table([pa.array(c, t) for c, t in zip(cols, kinds, strict=True)], [f.split()[0] for f in STRINGS.split(", ")])


_STRING = np.dtype([("bucket", np.int32), ("place", np.int64), ("key", np.uint64), ("left", np.uint8), ("right", np.uint8), ("many", bool)])


def _merge(table: pa.Table, length: int) -> pa.Table:
    """For each row of a range, the places of its strings that occur more than once in the corpus, and those sure before."""
    roller, keys, runs_of, many = Roller(), [], [], []
    for heads, places, sizes, left, right, bits in zip(*(table.column(c) for c in ("heads", "places", "sizes", "left", "right", "many")), strict=True):
        n = np.ascontiguousarray(np.frombuffer(sizes.as_py(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)
        sides = [_SYMBOLS[np.frombuffer(side.as_py(), np.uint8)] for side in (left, right)]
        keys.append(roller.slide(np.frombuffer(heads.as_py(), np.uint64), n, length, *sides))
        runs_of.append((unpack_keys(places.as_py()), n))
        many.append(np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=len(keys[-1])).view(bool))
    every = np.concatenate([*keys, *[k[m] for k, m in zip(keys, many, strict=True)]])
    every.sort()
    repeats = every[1:][every[1:] == every[:-1]]
    sizes, hits = [], []
    for own, twice, (begin, n), sure in zip(keys, many, runs_of, table.column("sure"), strict=True):
        at = np.flatnonzero(~twice)
        at = at[among(own[at], repeats)]
        places = np.repeat(begin.astype(np.int64) - (np.cumsum(n) - n), n)[at] + at
        found = np.sort(np.r_[places.astype(np.uint64), unpack_keys(sure.as_py())])
        sizes.append(len(found))
        hits.append(pack_keys(found))
    cells = [pa.array(sizes, pa.int32()), pa.array(hits, pa.binary()), table.column("regions")]
    return pa.table([table.column("shard"), table.column("bucket"), *cells], ["shard", "bucket", "sent", "hits", "regions"])


def _chunks(texts: pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First text, number of texts, their joined bytes and bounds, for runs of texts of bounded size."""
    held, first, size = [], 0, 0
    for k, text in enumerate(texts):
        held.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(held[-1])
        if size >= _CHUNK_BYTES or k == len(texts) - 1:
            yield first, len(held), np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])
            held, first, size = [], k + 1, 0


def _anchors(text: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of ``length`` that end within their text, as runs that share an anchor: first start, end of starts, anchor.

    From one string to the next, the anchor stays or moves on, so each has one run.
    """
    reach = min(_REACH, length // 2)
    last = bounds[1:] - length + 1
    whole = last > bounds[:-1]
    opens, last = bounds[:-1][whole], last[whole]
    if not len(opens):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.r_[text, np.zeros(8, np.uint8)]
    x = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(text),), (1,)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x &= _HIGH
    x |= np.arange(len(text), dtype=np.uint64)
    span = 1
    while span < reach:
        step = min(span, reach - span)
        x = np.minimum(x[:-step], x[step:])
        span += step
    new = np.r_[True, x[1:] != x[:-1]]
    new[opens] = True
    begin = np.flatnonzero(new)
    own = np.searchsorted(opens, begin, "right") - 1
    end = np.minimum(np.r_[begin[1:], len(text)], last[own])
    inside = (own >= 0) & (begin < end)
    begin = begin[inside]
    return begin, end[inside], (x[begin] & ~_HIGH).astype(np.int64)


def drop_repeated_strings(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``row_`` (all columns but the text), ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` of each row.

    A byte of a text (in UTF-8) goes if a string of ``least`` bytes around it
    starts anywhere else in the corpus too, in the same text or another; every
    occurrence goes.  ``n_spans`` counts the runs removed.  A null text counts as
    empty, and repeated rows count as repeats of each other.  ``kept`` is binary
    because a cut can divide a character.
    """
    dealt, ranges = deal(docs, numbered=True)
    tail = least - min(_REACH, least // 2) + 1
    shift, most = np.uint64(16), ARRAY_BYTES

    def anchored(texts: pa.ChunkedArray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """For each chunk, the runs of strings that share an anchor; and the keys of all anchors."""
        roller, found, keys = Roller(), [], [np.zeros(0, np.uint64)]
        for _, _, text, bounds in _chunks(texts):
            begin, end, anchor = _anchors(text, bounds, least)
            found.append((begin, end))
            keys.append(roller.windows(_SYMBOLS[text], tail, anchor) >> shift << shift)
        return found, np.concatenate(keys)

    def anchors(table: pa.Table) -> pa.Table:
        return runs(table.column("shard")[0].as_py(), anchored(table.column("text"))[1], ranges)

    def regions(table: pa.Table, found: pa.Table) -> dict[bytes, list[tuple[int, int]]]:
        """Text where repeats can be, each with its places (row and start), in an order that row order does not change."""
        texts, numbers, places = table.column("text"), table.column("number").to_numpy(), {}
        strings, keys = anchored(texts)
        near, done = among(keys, answered(found, keys)), 0
        for (first, _, text, bounds), (begin, end) in zip(_chunks(texts), strings, strict=True):
            hit = near[done : done + len(begin)]
            done += len(begin)
            begin, end = begin[hit], end[hit]
            if not len(begin):
                continue
            cut = np.flatnonzero(begin[1:] != end[:-1]) + 1
            begin, end = begin[np.r_[0, cut]], end[np.r_[cut - 1, len(end) - 1]] + least - 1
            row = np.searchsorted(bounds, begin, "right") - 1
            raw = text.tobytes()
            for a, b, number, zero in zip(begin.tolist(), end.tolist(), numbers[first + row].tolist(), bounds[row].tolist(), strict=True):
                for s in range(a, b - least + 1, most - least + 1):
                    places.setdefault(raw[s : min(b, s + most)], []).append((number, s - zero))
        return {part: places[part] for part in sorted(places)}

    def where(places: dict[bytes, list[tuple[int, int]]]) -> bytes:
        """Row, start in its text, place among all parts joined and size, for each place of each part."""
        begin = np.cumsum([0, *map(len, places)]).tolist()
        found = [(*place, a, len(part)) for a, (part, at) in zip(begin, places.items(), strict=False) for place in at]
        return np.array(found, np.int64).T.tobytes()

    def sort_suffixes(table: pa.Table, found: pa.Table) -> pa.Table:
        places, roller = regions(table, found), Roller()
        strings, sure, before = [np.zeros(0, _STRING)], [np.zeros(0, np.int64)], 0
        for parts in _together(list(places), most):
            text, at, number = sorted_strings(parts, least)
            first = np.flatnonzero(np.diff(number, prepend=-1))
            copied = np.repeat([len(places[p]) > 1 for p in parts], [len(p) for p in parts])
            many = (np.diff(np.r_[first, len(at)]) > 1) | copied[at[first]]
            sure.append(at[many[number]] + before)
            times = np.zeros(len(text), np.uint8)
            times[at[first]] = 1 + many
            at = np.flatnonzero(times)
            own = np.zeros(len(at), _STRING)
            own["bucket"] = _bucket(roller, text, np.cumsum([0, *map(len, parts)]), at, least, ranges * STRING_RANGES)
            own["place"], own["many"] = at + before, times[at] > 1
            head = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(own["bucket"], prepend=-1) != 0))
            own["key"][head] = roller.plain(_SYMBOLS[text], least, at[head])
            own["left"], own["right"] = text[at], text[np.minimum(at + least, len(text) - 1)]
            strings.append(own)
            before += len(text)
        return _send(table.column("shard")[0].as_py(), np.concatenate(strings), np.concatenate(sure), where(places))

    def merge(table: pa.Table) -> pa.Table:
        return _merge(table, least)

    names = ["row_", "kept", "n_bytes", "n_removed", "n_spans"]
    schema = T.StructType([dealt.schema["row_"], T.StructField("kept", T.BinaryType()), *[T.StructField(c, T.LongType()) for c in names[2:]]])

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        texts, numbers = table.column("text"), table.column("number").to_numpy()
        bounds = np.cumsum(np.r_[0, pc.fill_null(pc.binary_length(texts), 0).to_numpy()])
        gone = np.zeros(bounds[-1], bool)
        at = np.sort(np.concatenate([np.zeros(0, np.uint64), *[unpack_keys(h.as_py()) for h in found.column("hits")]])).astype(np.int64)
        if len(at):
            number, start, begin, size = np.frombuffer(b"".join(found.column("regions").to_pylist()), np.int64).reshape(4, -1)
            goes = np.zeros((begin + size).max(), bool)
            cut = np.flatnonzero(np.diff(at) > least) + 1
            for a, b in zip(at[np.r_[0, cut]].tolist(), (at[np.r_[cut - 1, len(at) - 1]] + least).tolist(), strict=True):
                goes[a:b] = True
            order = np.argsort(numbers)
            start = start + bounds[order[np.searchsorted(numbers, number, sorter=order)]]
            for to, a, n in zip(start.tolist(), begin.tolist(), size.tolist(), strict=True):
                gone[to : to + n] |= goes[a : a + n]
        kept: list[bytes] = []
        counts: list[tuple[int, int, int]] = []
        for text, a, b in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            raw, g = text.as_buffer().to_pybytes() if b > a else b"", gone[a:b]
            removed = int(np.count_nonzero(g))
            kept.append(np.frombuffer(raw, np.uint8)[~g].tobytes() if removed else raw)
            counts.append((b - a, removed, int(g[0]) + int(np.count_nonzero(g[1:] & ~g[:-1])) if removed else 0))
        columns = [table.column("row_"), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]]
        return pa.table(columns, names)

    by_shard = dealt.groupBy("shard")
    near = repeated(by_shard.applyInArrow(anchors, RUNS))
    sent = by_shard.cogroup(near.groupBy("shard")).applyInArrow(sort_suffixes, STRINGS)
    strings = sent.groupBy("bucket").applyInArrow(merge, REPEATS)
    return by_shard.cogroup(strings.groupBy("shard")).applyInArrow(remove, schema)
