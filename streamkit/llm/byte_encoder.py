"""Token ids of whole texts by a byte-level tokenizer, remembered word by word."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from streamkit.llm.encoder import BYTE_CHARACTERS

#: A single space between two marks always begins a token of its own, so texts can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: A space before white space or the end. A text without one can be cut at every space.
_LOOSE = re.compile(r" (?!\S)")
#: What may stand before a word, as the vocabulary writes it.
_BEFORE = {"": "", " ": chr(BYTE_CHARACTERS[ord(" ")])}


class ByteEncoder:
    """Encodes texts as the given byte-level tokenizer does, ``add_special_tokens=False``.

    Such a tokenizer keeps white space and joins a single space to the word after
    it.  Each word is encoded once with its space and remembered; when ``most``
    are known, the memory is emptied and filled anew.  A vocabulary of up to
    65,536 ids is assumed.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        self._model, self._most = self._tokenizer.model, most
        self._known: dict[str, dict[str, bytes]] = {"": {}, " ": {}}  # by what stands before the word

    def _word(self, word: str, space: str) -> bytes:
        """The ids of ``word`` after ``space``, two bytes each.

        A single line break between two marks is a token of its own, and so is a
        mark after plain letters; plain letters go to the model at once.
        """
        known = self._known[space]
        ids = known.get(word)
        if ids is None:
            letters = word[:-1] if word[-1] in ".,!?;:" and len(word) > 1 else word
            if not letters.isalpha() or max(letters) > "ɏ":
                line, _, rest = word.partition("\n")
                if line and rest and not line[-1].isspace() and not rest[0].isspace():
                    ids = self._word(line, space) + self._word("\n", "") + self._word(rest, "")
                else:
                    ids = array("H", self._tokenizer.encode(space + word, add_special_tokens=False).ids).tobytes()
            elif letters is not word:
                ids = self._word(letters, space) + self._word(word[-1], "")
            else:
                marks = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                ids = array("H", [token.id for token in self._model.tokenize(_BEFORE[space] + marks)]).tobytes()
            if len(known) >= self._most:
                known.clear()
            if len(word) <= 64:
                known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 16-bit integers; none for null and empty texts."""
        text = text or ""
        first, *words = _CUT.split(text) if _LOOSE.search(text) else text.split(" ")
        ids = list(map(self._known[" "].get, words))
        if None in ids:
            ids = [self._word(word, " ") if found is None else found for word, found in zip(words, ids, strict=True)]
        return np.frombuffer((self._word(first, "") if first else b"") + b"".join(ids), np.uint16)


@lru_cache(maxsize=1)
def process_encoder(tokenizer_json: str, job: str) -> ByteEncoder:
    """The encoder that this process keeps for ``job``, so that later tasks of a Python worker know the words of earlier ones.

    Another job begins with an empty memory.
    """
    return ByteEncoder(tokenizer_json)
