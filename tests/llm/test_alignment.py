"""Aligned tokens of two vocabularies against a plain walk over byte offsets."""

import hashlib

import numpy as np
import sentencepiece

from cumulus.llm import alignment, tokens

# odd texts made up for the test: names of special tokens, the blank mark, long words
ODD = ["<|endoftext|> <s> a", "▁ab", " two  blanks\n", "it's 12'o", "x" * 300, "日本 é", "\x00", "<0x0A>\n", "🙂🙂"]


def plain(text, a_model, b_model, surface):
    """Ids, groups and links of a text, or None if the bytes differ."""
    if not text:
        return None
    a, b = a_model.encode(" " + text, add_special_tokens=False), b_model.encode(text)
    sides = []
    for ids, spell in ((a.ids, surface.get), (b, lambda i: piece(b_model, i))):
        end, out = 0, []
        for i in ids:
            end += len(spell(i))
            out.append((i, end))
        if b"".join(map(spell, ids)) != (" " + text).encode():
            return None
        sides.append(out)
    ends = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
    groups = [[[str(i) for i, e in side if low < e <= high] for side in sides] for low, high in zip([0, *ends], ends)]
    links = [(i, j) for i, e in sides[0] for j, f in sides[1] if e == f]
    return len(a.ids), len(b), ";".join("|".join(map(",".join, g)) for g in groups), len(groups), links


def piece(model, i):
    return bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()


def test_a_shard_sends_each_pair_once_however_its_texts_are_spread(spark):
    pairs, times = alignment.pack_keys(np.array([3, 9], np.uint64)), np.array([1, 2], np.uint32).tobytes()
    rows = [(k % 2, 1 + k % 3, bytearray(pairs), bytearray(times)) for k in range(12)]
    texts = spark.createDataFrame(rows, "shard int, copies long, pairs binary, times binary").repartition(6)
    sent = alignment._pairs_of(texts)
    assert sorted(map(tuple, sent.collect())) == [(0, 3, 12), (0, 9, 24), (1, 3, 12), (1, 9, 24)]
    assert "MapInArrow" not in sent._jdf.queryExecution().toString()  # that would count each part of a shard alone
