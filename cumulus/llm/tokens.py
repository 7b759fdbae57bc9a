"""Token ids of whole texts by a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of white space that the split pattern can't take in one go, as it looks ahead after each character.
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevelIds:
    """Ids of a text, as the tokenizer file gives them.

    In such a vocabulary the ids follow the order of merges, so a faster encoder
    gives the same ids from it.  Long runs of white space are one token sequence of
    their own, but for the last character, which may belong to the word after it.
    """

    def __init__(self, tokenizer: bytes) -> None:
        content = json.loads(tokenizer)
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        letters = _byte_letters()
        #: Bytes of each ordinary token.
        self.surface = {i: bytes(letters[c] for c in t) for t, i in content["model"]["vocab"].items() if t not in self.special}
        ranks = {b: i for i, b in self.surface.items()}
        self._words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self._cut = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def plain(self, text: str) -> np.ndarray:
        """Ids of a text in which the names of special tokens are ordinary text."""
        parts, at = [], 0
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self._words.encode_to_numpy(text[at : run.start()], disallowed_special=())]
            parts += [self._blanks.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            at = end
        parts.append(self._words.encode_to_numpy(text[at:] if at else text, disallowed_special=()))
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def __call__(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text in which names of special tokens stand for them."""
        parts, at = [], 0
        for name in self._cut.finditer(text):
            parts += [self.plain(text[at : name.start()]), np.array([self.special[name.group()]], np.uint32)]
            at = name.end()
        parts.append(self.plain(text[at:] if at else text))
        return np.concatenate(parts).astype(np.dtype("<u4"), copy=False).tobytes()
