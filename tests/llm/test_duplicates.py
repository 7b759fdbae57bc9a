"""Repeated passages, repeated strings and near duplicates against plain searches over all pairs or windows."""

import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cumulus.llm import exchange, passages, simhash, suffixes


def covered_by_repeats(sequences, length):
    seen = {}
    for s in sequences:
        for i in range(len(s) - length + 1):
            seen[tuple(s[i : i + length])] = seen.get(tuple(s[i : i + length]), 0) + 1
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if seen[tuple(s[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out.append(gone)
    return out


def test_answers_for_many_keys_are_read_quickly():
    keys = np.random.default_rng(5).integers(0, 2**63, 2_000_000, np.uint64)
    keys[1::9] = keys[0]
    ordered = np.array(sorted(set(keys.tolist())), np.uint64)
    bits = np.arange(len(ordered)) % 5 == 0
    answers = pa.table({"bucket": [0], "sent": [len(ordered)], "hits": [np.packbits(bits).tobytes()]})
    seconds = []
    for _ in range(3):
        began = time.process_time()
        found = exchange.answered(answers, keys)
        seconds.append(time.process_time() - began)
    assert np.array_equal(found, ordered[bits]) and min(seconds) < 0.5


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(3)
    for k in range(60):
        text = rng.integers(97, 98 + k % 4, k).astype(np.uint8).tobytes() * (1 + k % 3)
        order = sorted(range(len(text)), key=lambda i: text[i:])
        data = np.frombuffer(text, np.uint8)
        array = suffixes.suffix_array(data)
        assert array.tolist() == order
        shared = [0] * len(text)
        for at in range(1, len(text)):
            a, b = text[order[at - 1] :], text[order[at] :]
            shared[at] = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert suffixes.common_prefixes(data, array).tolist() == shared


def test_sorted_strings_number_equal_strings_alike():
    text, at, number = suffixes.sorted_strings([b"abcab", b"xab", b"a", b"bcab"], 2)
    assert [text[i : i + 2].tobytes() for i in at] == [b"ab"] * 4 + [b"bc"] * 2 + [b"ca"] * 2 + [b"xa"]
    assert number.tolist() == [0, 0, 0, 0, 1, 1, 2, 2, 3]
    assert suffixes.sorted_strings([], 2)[2].tolist() == []


def test_strings_are_sent_as_runs_of_neighbours():
    rng, length, sent = np.random.default_rng(6), 400, []
    shared = rng.integers(97, 123, 5_000, np.uint8)
    for shard in range(3):
        text = np.r_[rng.integers(97, 123, 20_000, np.uint8), shared]
        at, roller = np.arange(len(text) - length + 1), exchange.Roller()
        strings = np.zeros(len(at), suffixes._STRING)
        strings["place"], strings["key"] = at, roller.plain(suffixes._SYMBOLS[text], length, at)
        strings["left"], strings["right"] = text[at], text[np.minimum(at + length, len(text) - 1)]
        strings["bucket"] = suffixes._bucket(roller, text, np.array([0, len(text)]), at, length, 7)
        sent.append(suffixes._send(shard, strings, np.array([30_000 + shard])))
        assert sum(len(c.as_py()) for name in sent[-1].column_names[2:] for c in sent[-1].column(name)) < 5 * len(at)
    table, found = pa.concat_tables(sent), {0: [], 1: [], 2: []}
    sure = table.filter(pc.greater(pc.binary_length(table.column("sure")), 0))
    assert len(set(sure.column("bucket").to_pylist())) == len(sure) == 3
    for bucket in range(7):
        merged = suffixes._merge(table.filter(pc.equal(table.column("bucket"), bucket)), length)
        for shard, hits in zip(merged.column("shard").to_pylist(), merged.column("hits").to_pylist()):
            found[shard] += exchange.unpack_keys(hits).tolist()
    assert all(sorted(places) == [*range(20_000, 24_601), 30_000 + shard] for shard, places in found.items())


def test_each_string_has_one_anchor_and_equal_strings_have_equal_ones():
    rng, length = np.random.default_rng(8), 300
    shared = rng.integers(97, 123, 700, np.uint8)
    texts = [np.r_[rng.integers(97, 123, n, np.uint8), shared] for n in (0, 50, 900)] + [shared[:299], shared[:0], shared[:300]]
    bounds = np.cumsum([0, *map(len, texts)])
    begin, end, anchor = suffixes._anchors(np.concatenate(texts), bounds, length)
    starts = [s for a, b in zip(begin.tolist(), end.tolist()) for s in range(a, b)]
    assert starts == [s for a, b in zip(bounds.tolist(), bounds[1:].tolist()) for s in range(a, b - length + 1)]
    assert len(set(anchor.tolist())) == len(anchor) < len(starts) / 10
    distance = dict(zip(starts, (np.repeat(anchor, end - begin) - starts).tolist()))
    first, second, third = ([distance[bounds[k + 1] - 700 + i] for i in range(401)] for k in range(3))
    assert first == second == third


def test_places_of_repeats_are_handed_on_once_for_each_shard():
    strings = np.zeros(6, suffixes._STRING)
    strings["bucket"], strings["place"], strings["key"] = [0, 0, 1, 1, 2, 2], range(0, 60, 10), range(6)
    sent = pa.concat_tables([suffixes._send(shard, strings, np.array([shard]), b"places %d" % shard) for shard in range(3)])
    merged = pa.concat_tables([suffixes._merge(sent.filter(pc.equal(sent.column("bucket"), bucket)), 400) for bucket in range(3)])
    handed = [(s, r) for s, r in zip(merged.column("shard").to_pylist(), merged.column("regions").to_pylist()) if r]
    assert sorted(handed) == [(0, b"places 0"), (1, b"places 1"), (2, b"places 2")]


def roots(fps, radius):
    root = {f: f for f in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (a ^ b).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_takes_the_majority_of_each_bit():
    words = "A b C d b C d".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint("A b C\td  b C d") == expected
    assert simhash.fingerprint(" \n") == 0


def test_links_join_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MOST_TOGETHER", 20)
    rng = np.random.default_rng(5)
    fps = set()
    for start in rng.integers(0, 2**62, 25).tolist():
        for _ in range(6):
            fps.add(start)
            for _ in range(int(rng.integers(0, 4))):
                start ^= 1 << int(rng.integers(0, 62))
    fps |= {1 << a | 1 << b for a in range(12) for b in range(12)}
    found = simhash.connected_components(simhash.links(spark.createDataFrame([(f,) for f in fps], "fp long"), 2))
    got = {r["node"]: r["root"] for r in found.collect()}
    assert {f: got.get(f, f) for f in fps} == roots(sorted(fps), 2)


def test_different_texts_stay_whatever_their_ids(spark):
    texts = ["the cat sat on a mat", "rain fell all day long", "nobody knew the way home", "bread is baked at dawn"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[3]), (None, texts[0])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
