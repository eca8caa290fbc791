"""Token ids of whole texts, word by word, for a lower-casing vocabulary of word pieces."""

from __future__ import annotations

import os
from functools import cache
from unicodedata import normalize

import numpy as np
import regex

#: How the vocabulary cuts a word: English endings, letters, single digits, other characters.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Up to this letter, words are cut here; the tokenizer cuts those with later ones itself, since its
#: own tables decide what newer characters are.
LAST_SPLIT_HERE = "\u024f"


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: itself if it prints, else the next one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in prints]
    return {byte: 256 + n for n, byte in enumerate(others)}


class WordIds(dict):
    """The token ids of a word as little-endian unsigned 32-bit bytes, remembered per word.

    The vocabulary splits texts at white space and drops it, so the ids of a text are those of its
    words in a row. Words recur, so most are looked up, and so are the pieces of new words. The
    memory is cleared once it holds ``most_words``, which bounds it without changing any result.
    """

    def __init__(self, path: str, most_words: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.model = self.tokenizer.model
        self.special = [token.content for token in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if max(text) > LAST_SPLIT_HERE or "<" in text and any(token in text for token in self.special):
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        else:
            text = normalize("NFC", text)
            # Letter by letter where a letter's lower case depends on its neighbours.
            lower = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
            found = [lower] if lower.isalpha() else PIECE.findall(lower)
            ids = b"".join([self.pieces.get(piece) or self._piece(piece) for piece in found])
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.letters)
        ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(spelled)])
        self.pieces[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > self.most_words:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


@cache
def word_ids(path: str, most_words: int) -> WordIds:
    """One memory for each worker process, kept from task to task."""
    return WordIds(path, most_words)
