"""Token ids of whole texts, remembered word by word."""

from __future__ import annotations

import unicodedata

import numpy as np
from tokenizers import Tokenizer

#: The characters that stand for the 256 bytes in byte-level vocabularies: visible
#: Latin-1 characters stand for themselves, the others for characters from 256 up.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = dict(
    zip(_VISIBLE + sorted({*range(256)} - {*_VISIBLE}), [*_VISIBLE, *range(256, 256 + 68)], strict=True)
)


class WordEncoder:
    """Encodes texts as the given lower-casing word tokenizer does, ``add_special_tokens=False``.

    Such a tokenizer drops white space and never joins characters across it, so
    a text's ids are those of its space-separated parts in turn.  Each part is
    encoded once and remembered; when ``most`` parts are known, the memory is
    emptied and filled anew.  A vocabulary of under 65,536 ids is assumed.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        self._model, self._most, self._known = self._tokenizer.model, most, {"": b""}

    def _encode(self, part: str) -> bytes:
        """The ids of a part, two bytes each.

        Words of plain letters, perhaps with a mark after them, are most of
        all parts; the tokenizer's normalising and splitting leaves them whole,
        so they go to its model at once.  All others take the full way.
        """
        word = part[:-1] if part[-1] in ".,!?;:" and len(part) > 1 else part
        if not word.isalpha() or max(word) > "ɏ" or "İ" in word or not unicodedata.is_normalized("NFC", word):
            ids = self._tokenizer.encode(part, add_special_tokens=False).ids
        elif word is not part:
            return self._part(word) + self._part(part[-1])
        elif (lower := word.lower()) != word:
            return self._part(lower)
        else:
            marks = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [token.id for token in self._model.tokenize(marks)]
        return np.array(ids, "<u2").tobytes()

    def _part(self, part: str) -> bytes:
        ids = self._known.get(part)
        if ids is None:
            ids = self._encode(part)
            if len(self._known) >= self._most:
                self._known = {"": b""}
            if len(part) <= 64:
                self._known[part] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 16-bit integers; none for null and empty texts."""
        parts, known = (text or "").replace("\n", " ").split(" "), self._known
        try:
            ids = b"".join([known[part] for part in parts])
        except KeyError:
            ids = b"".join([known[p] if p in known else self._part(p) for p in parts])
        return np.frombuffer(ids, "<u2")


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder for a tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]
