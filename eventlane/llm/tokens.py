"""Whole-text encoding with a byte-level BPE vocabulary file of the ``tokenizers`` library.

A byte-level BPE never merges across the space that starts a word, so a text's ids are
the ids of its space-led pieces put together. Most pieces repeat: Arrow finds the distinct
ones of many texts at once, their ids are kept in a bounded dictionary for each Python
worker, and only new pieces reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
# Pieces whose ids a worker keeps (about 160 MB), and the longest of them in characters.
KEPT_PIECES = 700_000
LONGEST_KEPT = 64
# Bytes of text that are cut into pieces together.
PART_BYTES = 1 << 23
# Byte-level vocabularies write a byte as a printable character: these bytes stand for
# themselves, the others follow from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTES = "".join(chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256))
# Stands before each piece while texts are cut.
CUT = "\0"
# White space but for the space itself. Runs of it are units of the vocabulary's split pattern,
# unless they are one character and the space of the next word: other runs are left whole.
_WHITE = r"\t-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_RUN = rf"[ {_WHITE}]([{_WHITE}]| [ {_WHITE}]| \z)"
_WORD_END = rf"([^ {_WHITE}])([ {_WHITE}])"
# Letters, and what follows from a character on that is none. Up to U+024F, letters are letters
# in every Unicode version.
_WORD = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)((?:[\t-@\[-`{-~].*)?)", re.DOTALL)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, kept: int = KEPT_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # these become single ids wherever they stand in a text
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept = kept
        # when the first is half of what is kept, it replaces the second
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _encode(self, text: str) -> bytes:
        encoding, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def _ids(self, piece: str) -> bytes:
        """Ids of one piece. Letters alone are a single unit to the vocabulary's split pattern,
        so they go straight to its merge rules, and what follows them is a piece of its own."""
        ids = self.known.get(piece) or self.older.get(piece)
        if not ids:
            word, rest = found.groups() if (found := _WORD.fullmatch(piece)) else ("", piece)
            if word and rest:
                ids = self._ids(word) + self._ids(rest)
            elif word:
                unit, _ = charmap_decode(word.encode(), "strict", _BYTES)
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(unit)]).tobytes()
            else:
                ids = self._encode(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self.known) >= self.kept // 2:
                self.older, self.known = self.known, {}
            self.known[piece] = ids
        return ids

    def _encode_part(self, texts: pa.Array) -> list[bytes]:
        texts = texts.fill_null("")
        whole = np.logical_or.reduce([pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
                                      for mark in (CUT, *self.special)])
        apart = texts.filter(pa.array(whole))
        texts = pc.if_else(pa.array(whole), pa.scalar("", texts.type), texts)
        pieces = pc.replace_substring(pc.replace_substring(texts, " ", f"{CUT} "), "\n", f"{CUT}\n{CUT}")
        runs = pc.match_substring_regex(texts, _RUN)
        if runs.true_count:
            pieces = pc.replace_with_mask(pieces, runs, pc.replace_substring_regex(
                texts.filter(runs), _WORD_END, rf"\1{CUT}\2"))
        pieces = pc.split_pattern(pieces, CUT)
        distinct, known = pieces.flatten().dictionary_encode(), self.known
        ids = pa.array([known.get(p) or self._ids(p) for p in distinct.dictionary.to_pylist()], pa.binary())
        found = pc.binary_join(pa.ListArray.from_arrays(
            pieces.offsets.cast(pa.int32()), ids.take(distinct.indices)), b"").to_pylist()
        for i, text in zip(np.flatnonzero(whole), apart):
            found[i] = self._encode(text.as_py())
        return found

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each whole text in turn (none for a null text), without an end id."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_part(texts.slice(start, end - start))

    def encode(self, text: str | None) -> bytes:
        """Ids of one text."""
        return next(self.encode_all(pa.array([text], pa.string())))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder of a vocabulary file, loaded once for each Python process."""
    return Encoder(path)
