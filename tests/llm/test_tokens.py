"""Packing, piece encoding and pseudonyms: exact round trips and equality with the tokenizer libraries."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cumulus.llm import packing, pseudonyms, reports, tokens

ODD = ["  a  b ", "\n \n x \t ", "▁a ▁", "<s> </s><0x0A>", "=" * 90, "\x00b", "it's 12 o'clock", "😀😀 é "]


def test_short_documents_fill_windows_of_their_own_size():
    # only the gap of the one long document takes short ones
    lengths = [1900, *[120] * 100, *[250] * 40]
    windows = packing.pack_lengths(lengths)
    assert [size for size, _ in windows].count(2048) == 1
    assert sum(n for _, parts in windows for _, _, n in parts) == sum(lengths)
    assert sum(size for size, _ in windows) - sum(lengths) < packing.TIERS[0]


def test_windows_hold_all_tokens_with_little_padding():
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.lognormal(6, 1.2, 800).astype(int) + 1, 20000).tolist()
    windows = packing.pack_lengths(lengths)
    seen = defaultdict(int)
    for size, parts in windows:
        assert sum(n for _, _, n in parts) <= size
        for d, _, n in parts:
            seen[d] += n
    assert [seen[d] for d in range(len(lengths))] == lengths
    assert sum(size for size, _ in windows) - sum(lengths) < packing.TIERS[0]
    steps = packing.balance_steps(windows)
    assert max(np.bincount(steps)) <= packing.STEP_WINDOWS
    assert packing.pack_lengths([]) == []


def test_pseudonyms_keep_format_and_can_be_undone():
    p = pseudonyms.Pseudonymizer(b"key of the test")
    # values made up for the test
    values = {
        "card": "4111 1111 1111 1111", "phone": "+1 (212) 555-0147", "address": "10.20.30.255", "date": "2024-02-29",
        "email": "élan.7@mail.example.com", "iban": "GB82WEST12345698765432", "social": "123-45-6789",
    }
    for kind, value in values.items():
        text, spans = p.text(f"see {value}, and {value}")
        assert [k for _, _, k in spans] == [kind, kind]
        new = text[4 : 4 + len(value)]
        assert new != value and text == f"see {new}, and {new}"
        assert p.value(new, kind, back=True) == value
        assert [c.isalnum() for c in new] == [c.isalnum() for c in value]
    for text in ("card 4111111111111112", "version 2.0.1", "999.1.1.1", "2023-02-30", ""):
        assert p.text(text) == (text, [])


def test_pseudonyms_of_values_beside_other_numbers_and_words():
    p = pseudonyms.Pseudonymizer(b"key of the test")
    # values made up for the test
    card, account = "4111 1111 1111 1111", "BE68 5390 0754 7034"
    cases = [(f"{card} 12/27", card), (f"{card} 123", card), (f"no 12 {card}", card), ("4111111111111111 123", "4111111111111111")]
    cases += [(f"{account} EUR", account), ("BE68539007547034 BIC", "BE68539007547034"), (f"{account} BANK", account)]
    cases += [("at 2024-02-29T10:15:00Z", "2024-02-29")]
    for text, value in cases:
        new, spans = p.text(text)
        assert [text[s:e] for s, e, _ in spans] == [value] and value not in new, text
    column = " ".join(str(k) for k in range(10, 99))
    assert p.text("2024-02-29Test")[1] == []
    assert len(p.text(column)[1]) <= len(column) // 50


def test_long_white_space_is_encoded_like_short(monkeypatch):
    file = reports.tokenizer_file(reports.PACKING_TOKENIZER)
    encode = tokens.ByteLevelIds(file)
    blanks = np.frombuffer(encode("a" + " \n\t　" * 500_000 + " b<|endoftext|>"), "<u4")
    assert b"".join(encode.surface[i] for i in blanks[:-1].tolist()).decode() == "a" + " \n\t　" * 500_000 + " b"
    monkeypatch.setattr(tokens, "_LONG_BLANKS", re.compile(tokens._LONG_BLANKS.pattern.replace("10000", "3")))
    library, rng = Tokenizer.from_buffer(file), random.Random(1)
    parts = [" ", " ", "\n", "\t", "\xa0", "\x1c", "　", "a", "é", "1", "'s", "<|endoftext|>", "."]
    for _ in range(1000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_mail_addresses_are_found_beside_escapes_and_long_text_is_quick():
    domain = next(p for name, p, *_ in pseudonyms._PATTERNS if name == "email")
    # addresses made up for the test
    cases = {
        "ann.b+c@mail.example, x@y": ["ann.b+c@mail.example"],
        "q=%20ann@mail.example&b%C3%A9@a.b.de": ["ann@mail.example"],
        "<-élan_7@b.de>;a@b.de@c.de": ["élan_7@b.de", "a@b.de"],
        f"{'a' * 64}@b.de {'a' * 65}@b.de @b.de": ["a" * 64 + "@b.de"],
    }
    for text, expected in cases.items():
        assert [text[a:b] for a, b in pseudonyms.mail_addresses(text, domain)] == expected
    text = "%20%E3%81" * 500_000 + "%20ann@mail.example" + " 1@" * 200_000
    new, spans = pseudonyms.Pseudonymizer(b"key").text(text)
    assert len(new) == len(text) and [text[a:b] for a, b, _ in spans] == ["ann@mail.example"]
