"""Token ids of whole texts under two vocabularies, remembered for the stretches that texts repeat."""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np

#: A stretch up to the next single space between two words. No token of either vocabulary crosses
#: such a place, so the ids of a text are those of its stretches in a row.
STRETCH = re.compile(r"\s*\S*(?:(?! \S)\s+\S*)*")
LONGEST_REMEMBERED = 100
ENCODED_AT_ONCE = 1000
NONE = np.zeros(0, "<u4")


def stretches(text: str | None) -> list[str]:
    """The stretches of a space and the text; none if the text is empty."""
    return STRETCH.findall(" " + text) if text else []


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    A printing byte is its own letter; the others take the letters from 256 on.
    """
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in prints]
    return {chr(byte): byte for byte in prints} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenUnits:
    """Both tokenizers of one worker, and the ids of up to about ``most_stretches`` stretches.

    ``byte_file`` is a byte-level vocabulary of the tokenizers library; ``piece_file`` is a
    sentencepiece model that puts a space before each text. ``a_lengths`` and ``b_lengths`` give the
    bytes of each token. The memory is cleared when full, which changes no result.
    """

    def __init__(self, byte_file: str, piece_file: str, most_stretches: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_file)
        letters = byte_letters()
        self.a_tokens = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.a_tokens[number] = bytes(letters.get(letter, 0) for letter in token)
        self.b_tokens = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in ((n, self.b.id_to_piece(n)) for n in range(self.b.get_piece_size()))]
        if any(b" " in token.lstrip(b" ") for token in self.b_tokens):
            raise ValueError(f"{piece_file} has pieces that reach over a space")
        self.a_lengths = np.array([len(token) for token in self.a_tokens])
        self.b_lengths = np.array([len(token) for token in self.b_tokens])
        self.most_stretches = most_stretches
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text under each vocabulary.

        There are none if the text is empty, or if the tokens of one vocabulary don't spell it.
        """
        found = self.of_stretches(stretches(text))
        if not found or None in found:
            return NONE, NONE
        a, b = zip(*found)
        return np.frombuffer(b"".join(a), "<u4"), np.frombuffer(b"".join(b), "<u4")

    def of_stretches(self, parts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of each stretch as little-endian unsigned 32-bit bytes; none if tokens don't spell it."""
        if len(self.known) > self.most_stretches:
            self.known.clear()
        new = [part for part in parts if part not in self.known]
        for low in range(0, len(new), ENCODED_AT_ONCE):
            some = new[low:low + ENCODED_AT_ONCE]
            self.known.update(zip(some, self._encode(some)))
        found = [self.known[part] for part in parts]
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                self.known.pop(part, None)
        return found

    def _encode(self, parts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of stretches, found together; if their tokens don't spell each of them, half by half."""
        text = "".join(parts)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = [*chain.from_iterable(self.b.encode([part[1:] for part in parts], num_threads=1))]
        ends = np.cumsum([len(part.encode()) for part in parts])
        found = [_cut(a, self.a_tokens, self.a_lengths, text, ends),
                 _cut(b, self.b_tokens, self.b_lengths, text, ends)]
        if None not in found:
            return [*zip(*found)]
        if len(parts) == 1:
            return [None]
        middle = len(parts) // 2
        return self._encode(parts[:middle]) + self._encode(parts[middle:])


def _cut(ids: list[int], tokens: list[bytes], lengths: np.ndarray, text: str,
         ends: np.ndarray) -> list[bytes] | None:
    """The ids up to each of the byte ``ends``; none if tokens spell another text or reach over an end."""
    if b"".join(map(tokens.__getitem__, ids)) != text.encode():
        return None
    numbers = np.array(ids, "<u4")
    token_ends = np.append(0, np.cumsum(lengths[numbers]))
    last = np.searchsorted(token_ends, ends, "right") - 1
    if (token_ends[last] != ends).any():
        return None
    packed, cuts = numbers.tobytes(), [0, *(4 * last).tolist()]
    return [packed[low:high] for low, high in zip(cuts, cuts[1:])]


@cache
def token_units(byte_file: str, piece_file: str, most_stretches: int) -> TokenUnits:
    """One memory for each worker process, kept from task to task."""
    return TokenUnits(byte_file, piece_file, most_stretches)
