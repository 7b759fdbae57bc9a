"""Classes of overlapping documents against a comparison of all pairs."""

import random
import time

import numpy as np

from cumulus.llm import overlaps


def similar(a, b):
    return bool(a) and 100 * len(a & b) >= 85 * len(a | b)


def plain_classes(sets):
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if root[i] != root[j] and similar(sets[i], sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def edited(rng, words, n):
    """Copies of a text in a chain, each with another word changed, so that only neighbours are close."""
    out, text = [], list(words)
    for _ in range(n):
        out.append(" ".join(text))
        text[rng.randrange(len(text))] = rng.choice("pqrst") * 3
    return out


def test_search_joins_all_classes_with_similar_sets():
    rng = random.Random(8)
    for _ in range(40):
        base = rng.sample(range(1000), 60)
        sets = [np.array(sorted({*base[: rng.randint(5, 60)], *rng.sample(range(1000), rng.randint(0, 8))})) for _ in range(15)]
        sets.sort(key=len)
        classes = list(range(15))
        for a, b in overlaps.linked(sets, classes, 85):
            assert similar(set(sets[a].tolist()), set(sets[b].tolist()))
            classes = [min(classes[a], classes[b]) if c in (classes[a], classes[b]) else c for c in classes]
        assert classes == plain_classes([set(s.tolist()) for s in sets])


def test_many_sets_with_common_shingles_are_searched_quickly():
    """3,000 sets of 100 shingles share 90 of them, which is too little to link any but the last two."""
    rng = np.random.default_rng(2)
    sets = [np.r_[np.arange(90), np.sort(rng.integers(1000, 2**62, 10))] for _ in range(2999)]
    sets.append(np.r_[sets[-1][:-1], 2**62])
    started = time.process_time()
    assert list(overlaps.linked(sets, list(range(3000)), 85)) == [(2998, 2999)]
    assert time.process_time() - started < 20


def test_sketches_leave_similar_sets_and_few_others():
    rng, sets = np.random.default_rng(9), []
    for n in (7, 60, 130, 500):
        base = rng.integers(0, 2**64, n, np.uint64)
        for changed in (0, n // 14, n // 2):
            sets.append(np.unique(np.r_[base[changed:], rng.integers(0, 2**64, rng.integers(0, changed + 1), np.uint64)]))
    sets.sort(key=len)
    plain = [set(s.tolist()) for s in sets]
    similar_to_another = [any(similar(a, b) for b in plain if b is not a) for a in plain]
    found = overlaps.near([overlaps._sketch(s) for s in sets], np.array([len(s) for s in sets]), np.arange(len(sets)), 85)
    assert all(f or not s for f, s in zip(found, similar_to_another))
    large = [overlaps._sketch(rng.integers(0, 2**64, 700, np.uint64)) for _ in range(50)]
    assert not overlaps.near(large, np.full(50, 700), np.arange(50), 85).any()
