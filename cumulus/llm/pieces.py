"""Encode texts with a piece vocabulary of the merge (BPE) type, and decode them.

Merging character pairs one by one is replaced by a search with backtracking:
take the longest piece that matches at a position, accept it if it is
compatible with the piece before, else try its shorter prefixes, and step back
when none fits.  Two neighbours are compatible if merging their joined text
again gives the same two pieces; a text has one segmentation in which all
neighbours are compatible, and it is the one that merging produces.  A bit for
each position that failed keeps the search from trying it twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "\u2581"
_WORDS = re.compile(f"{BLANK}+[^{BLANK}]*")
_KEEP = 500_000
_LONGEST = 100
_SLICE_CHARS = 4_000_000


class PieceCodec:
    """Encoder and decoder for one vocabulary; remembers the ids of frequent words.

    Expects a vocabulary that keeps texts as they are, marks blanks, puts one
    before the text, has no piece with a blank after another character, and
    spells unknown characters in bytes.
    """

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.end_id = sp.eos_id()
        self.scores: dict[str, float] = {}
        self.id_of: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        for i in ids:
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i):
                self.surface.append(b"")
            else:
                self.scores[piece] = sp.get_score(i)
                self.id_of[piece] = i
                self.surface.append(piece.replace(BLANK, " ").encode())
        if any(BLANK in p.lstrip(BLANK) for p in self.scores):
            raise ValueError("the vocabulary has pieces that reach across words")
        #: Pieces that merging can produce; the others never appear in a segmentation.
        self.whole = {p for p in self.scores if len(p) == 1 or self.merge(p) == [p]}
        self.matches = ahocorasick.Automaton()
        for piece in self.whole:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best-scored pair first, the left one of equals."""
        parts, scores = list(text), self.scores
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and score > best:
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Merging the joined text of two neighbours gives them again."""
        if len(self.compatible) > _KEEP:
            self.compatible.clear()
        fits = self.compatible[left, right] = self.merge(left + right) == [left, right]
        return fits

    def segment(self, text: str) -> list[str]:
        """Pieces of a text by longest matches and backtracking."""
        n, known = len(text), self.compatible
        longest = [1] * n
        for end, size in self.matches.iter(text):
            longest[end - size + 1] = size
        failed = 0  # a bit for each place from which no segmentation goes on
        parts: list[str] = []
        at, size, last = 0, longest[0] if n else 0, ""
        while at < n:
            while size:
                end = at + size
                if not (failed and failed >> end & 1):
                    piece = text[at:end]
                    if size == 1 or piece in self.whole:
                        fits = known.get((last, piece)) if last else True
                        if fits is None:
                            fits = self._fits(last, piece)
                        if fits:
                            parts.append(piece)
                            at, last = end, piece
                            size = longest[at] if at < n else 0
                            break
                size -= 1
            else:
                failed |= 1 << at
                size = len(parts.pop())
                at -= size
                last = parts[-1] if parts else ""
        return parts

    def _ids(self, word: str) -> bytes:
        ids: list[int] = []
        for p in self.segment(word):
            i = self.id_of.get(p)
            ids += [i] if i is not None else [self.byte_ids[b] for b in p.encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text and the end id."""
        end = np.array([self.end_id], np.int32).tobytes()
        if not text:
            return np.frombuffer(end, np.int32)
        known, out = self.words, []
        for w in _WORDS.findall(BLANK + text.replace(" ", BLANK)):
            x = known.get(w)
            if x is None:
                x = self._ids(w)
                if len(known) < _KEEP and len(w) <= _LONGEST:
                    known[w] = x
            out.append(x)
        out.append(end)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of ids, without the blank put before it."""
        surface = self.surface
        return b"".join([surface[i] for i in ids]).removeprefix(b" ").decode("utf-8", "replace")


_codecs: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The codec of a model file's content, built once in each Python worker."""
    key = hashlib.sha256(model).digest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model)
    if len(_codecs[key].words) >= _KEEP:  # make room for the words of other texts
        _codecs[key].words.clear()
    return _codecs[key]


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids array<int>`` (with the end id) and the ``decoded`` text of each row.

    ``model`` is the content of the vocabulary file.  A null text counts as
    empty: the end id alone, decoded to an empty text.  Repeated rows and null
    ids are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(shared.value)

        def out(doc_ids: list, ids: list, texts: list) -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"]
            )

        for batch in batches:
            doc_ids, ids, texts, size = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                x = c.encode(text.as_py() or "")
                doc_ids.append(doc_id)
                ids.append(x)
                texts.append(c.decode(x.tolist()))
                size += len(texts[-1])
                if size > _SLICE_CHARS:
                    yield out(doc_ids, ids, texts)
                    doc_ids, ids, texts, size = [], [], [], 0
            if ids:
                yield out(doc_ids, ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string"
    )
