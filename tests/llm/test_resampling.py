"""Importance resampling against the plain formulas on small documents."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from cumulus.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def expected(docs, target):
    rows = [(d, *features(t)) for d, t in docs]
    s, t = (Counter(b for f in part for b in f) for part in ([r[2] for r in rows], [features(x)[1] for x in target]))
    size_s, size_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (size_s + 10000) / ((s[b] + 1) * (size_t + 10000))))

    out = []
    for doc_id, n_words, buckets in rows:
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for k, r in enumerate(able[: len(able) * 25 // 100]):
        r[5] = k + 1
    return out


def test_frequent_and_rare_words_give_the_same_buckets():
    words = resampling.words_of("Über den 3 Dächern, über DEN Wolken\x00x _y".encode())
    plain = resampling.FeatureHasher.of([])(words)
    for head, pairs in ((2, 1), (4, 4), (9, 3)):
        assert resampling.FeatureHasher.of(sorted(set(words))[:head], pairs)(words).tolist() == plain.tolist()
