"""Reading public byte-level vocabularies, and cutting text where they never join bytes."""

from __future__ import annotations

import base64
import json
import os
import re

import regex

# The pattern that byte-level vocabularies use to cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)

# Unicode's White_Space characters. A piece of SPLIT_PATTERN never runs from another
# character into one of them, so text can be cut there and its parts handled alone.
_WHITE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                          0x202F, 0x205F, 0x3000)))
WORDS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_RUN = re.compile(r"\s\s")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a JSON vocabulary, mapped to the byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_merges(path: str) -> tuple[list[int], dict[int, int], list[int], list[str]]:
    """A JSON vocabulary as: id of each byte, rank of each pair, id of each merge, special strings.

    A pair of ids is one number, ``left << 32 | right``.
    """
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    ids = whole["model"]["vocab"]
    of_byte = [0] * 256
    for letter, byte in byte_letters().items():
        of_byte[byte] = ids[letter]
    ranks, merged = {}, []
    for rank, pair in enumerate(whole["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[ids[left] << 32 | ids[right]] = rank
        merged.append(ids[left + right])
    return of_byte, ranks, merged, [t["content"] for t in whole["added_tokens"]]


class WordCache(dict):
    """Results for texts, put together from results by word.

    Keys are words without the single space before them; a word at the start of a line has its
    line break as first character. The table starts anew when full, so its memory is bounded.
    Subclasses give ``of_piece`` (the result for one piece of SPLIT_PATTERN) and ``join`` (for
    several results).
    """

    def __init__(self, size: int = 800_000, longest: int = 40):
        super().__init__()
        self.size, self.longest = size, longest
        self.loose: dict = {}  # by piece, for those without a space before them

    def of_text(self, text: str):
        if _RUN.search(text):
            return self.join(list(map(self.of_word, WORDS.findall(text))))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.join([self.of_pieces(first), *map(self.__getitem__, rest)])

    def of_word(self, word: str):
        """The result for a word with the white space before it."""
        if word[0] == "\n":
            return self[word]
        return self[word[1:]] if word[0] == " " and word[1:2] != "\n" else self.of_pieces(word)

    def __missing__(self, word: str):
        if word.isalpha():  # letters are one piece
            return self._keep(self, word, self.of_piece(" " + word))
        return self._keep(self, word, self.of_pieces(word if word[:1] == "\n" else " " + word))

    def of_pieces(self, text: str):
        pieces = SPLIT.findall(text)
        if len(pieces) == 1:
            return self.of_piece(text)
        found = []
        for piece in pieces:
            table, name = (self, piece[1:]) if piece[0] == " " and piece[1:2] != "\n" else (self.loose, piece)
            known = table.get(name)
            found.append(self._keep(table, name, self.of_piece(piece)) if known is None else known)
        return self.join(found)

    def _keep(self, table: dict, name: str, result):
        if len(name) <= self.longest:
            if len(table) >= self.size:
                table.clear()
            table[name] = result
        return result
