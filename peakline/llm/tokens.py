"""Token ids of whole texts with a public tokenizer, each distinct piece of text encoded once.

The word tokenizer of ``PieceEncoder`` lowers case, drops white space and never joins a run of letters with
what stands around it. So a text falls into pieces that can be encoded alone: runs of letters, and
what lies between them. A task keeps the ids of the pieces that it has seen.
"""

from __future__ import annotations

import os
from codecs import charmap_decode

import numpy as np
from tokenizers import Tokenizer

from peakline.llm.words import NOT_SPACE, Texts, hash_spans, split_words

#: Pieces whose ids are kept at most; beyond it they are encoded anew.
KEPT_PIECES = 1_500_000

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True


def _byte_letters() -> str:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b) if b in plain else chr(next(others)) for b in range(256))


class PieceEncoder:
    """Encodes batches of texts with the tokenizer file at ``path``."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _split(self, texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
        """The texts as encoded, and the start and end of each piece with whether it can skip word splitting."""
        lowered = texts.lowered()
        return lowered, *_pieces(lowered)

    def _encode_piece(self, piece: bytes, letters_only: bool) -> list[int]:
        if letters_only:
            if not piece.isascii():
                piece = piece.decode().lower().encode()
                return [t.id for t in self.model.tokenize(charmap_decode(piece, "strict", self.letters)[0])]
            return [t.id for t in self.model.tokenize(piece.decode())]
        return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the offsets of each text's ids."""
        lowered, start, end, plain = self._split(texts)
        hashes = hash_spans(lowered.data, start, end)
        distinct, place, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > KEPT_PIECES:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            data = lowered.data.tobytes()
            found = [
                self._encode_piece(data[start[i] : end[i]], plain[i]) for i in place[new].tolist()
            ]
            size = np.array([len(x) for x in found], np.int64)
            begin = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
            self.known = np.insert(self.known, at[new], distinct[new])
            self.begin = np.insert(self.begin, at[new], begin)
            self.size = np.insert(self.size, at[new], size)
            at = np.searchsorted(self.known, distinct)
        size = self.size[at][which]
        after = np.cumsum(size)
        spread = np.arange(after[-1] if len(after) else 0) + np.repeat(self.begin[at][which] - after + size, size)
        offsets = np.r_[0, after][np.searchsorted(start, texts.offsets)]
        return self._with_special(texts, self.ids[spread], offsets)

    def _with_special(
        self, texts: Texts, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Texts that spell a special token are encoded whole, as such a token spans several pieces."""
        data = texts.data.tobytes()
        if not any(s in data for s in self.special):
            return ids, offsets
        parts = []
        for i in range(len(texts.offsets) - 1):
            text = texts.text(i)
            if any(s in text for s in self.special):
                whole = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
                parts.append(np.array(whole, np.uint32))
            else:
                parts.append(ids[offsets[i] : offsets[i + 1]])
        return np.concatenate(parts), np.r_[0, np.cumsum([len(x) for x in parts])]


class ByteLevelEncoder(PieceEncoder):
    """The same for byte-level vocabularies, which keep case and white space.

    Such a tokenizer joins a word with the one space before it, and nothing else across the start
    of a run of white space or the end of a run of letters. A piece goes from one such place to the next.
    """

    def _split(self, texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
        data = texts.data
        if not len(data):
            none = np.zeros(0, np.int64)
            return texts, none, none, np.zeros(0, bool)
        space, letter, ascii_ = ~NOT_SPACE[data], _LETTER[data | 32] & (data < 128), data < 128
        # Behind other characters beyond ASCII no cut is made, as they may be white space themselves.
        narrow = ascii_.copy()
        narrow[1:] |= data[:-1] == 0xC3
        cut = np.zeros(len(data), bool)
        cut[1:] = space[1:] & ~space[:-1] & narrow[:-1]
        cut[1:] |= letter[:-1] & ascii_[1:] & ~letter[1:]
        cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        letters_before = np.r_[0, np.cumsum(letter)]
        other = end - start - (letters_before[end] - letters_before[start])
        return texts, start, end, (other == 0) | ((other == 1) & (data[start] == 32) & (end - start > 1))

    def _encode_piece(self, piece: bytes, letters_only: bool) -> list[int]:
        if letters_only:
            return [t.id for t in self.model.tokenize(charmap_decode(piece, "strict", self.letters)[0])]
        return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each piece, and whether it holds nothing but letters.

    A cut is made where a letter meets an ASCII character other than a letter, except behind an
    apostrophe, which may belong to the letters that follow. Letters are a-z and the accented
    Latin ones of two bytes that begin with C3.
    """
    data = texts.data
    words = split_words(texts, NOT_SPACE)
    if not len(words.start):
        return words.start, words.end, np.zeros(0, bool)
    lead = data == 0xC3
    follows = np.r_[False, lead[:-1]]
    letter = _LETTER[data] | (lead & ~np.isin(np.r_[data[1:], np.uint8(0)], (0x97, 0xB7)))
    letter |= follows & ~np.isin(data, (0x97, 0xB7))
    other = (data < 128) & ~letter
    inside = NOT_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (letter[:-1] & other[1:]) | (other[:-1] & letter[1:] & (data[:-1] != 39))
    cut[1:-1] &= inside[:-1] & inside[1:]
    cut[words.start] = True
    start = np.flatnonzero(cut[:-1])
    # A piece ends at the next cut or at the end of its word.
    last = np.searchsorted(words.start, start, "right") - 1
    end = np.minimum(np.r_[start[1:], len(data)], words.end[last])
    letters_before = np.r_[0, np.cumsum(letter)]
    return start, end, letters_before[end] - letters_before[start] == end - start
