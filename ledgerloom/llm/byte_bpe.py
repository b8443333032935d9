"""Byte-level BPE vocabularies in the tokenizers library's file format."""

from __future__ import annotations

import json
from dataclasses import dataclass

import regex
import tiktoken

# How texts are cut into words before merging, as for the public 50k vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: printable ones for themselves, the
    rest for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each id, and the ids of special strings."""

    pieces: list[bytes]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file that the driver can open; tasks get the vocabulary itself."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = {**content["model"]["vocab"], **special}
        pieces = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            pieces[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        return cls(pieces, special)

    def encoding(self) -> tiktoken.Encoding:
        """The encoding of the tiktoken library. An earlier merge has a smaller id."""
        ranks = {p: i for i, p in enumerate(self.pieces) if i not in self.special.values()}
        return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks,
                                 special_tokens=self.special)


class Splitter:
    """Cuts texts into the words that are merged one by one."""

    def __init__(self, special: dict[str, int]):
        self.special = special
        self.apart = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") \
            if special else None
        self.word = regex.compile(PATTERN)

    def words(self, text: str) -> list[str]:
        """All words in order; a special string is a word of its own."""
        if not self.apart or not self.apart.search(text):
            return self.word.findall(text)
        return [w for part in self.apart.split(text)
                for w in ([part] if part in self.special else self.word.findall(part))]


def merge(encoding: tiktoken.Encoding, word: str, special: dict[str, int]) -> list[int]:
    """The ids of one word."""
    return [special[word]] if word in special else encoding._encode_single_piece(word)


def encode(encoding: tiktoken.Encoding, splitter: Splitter, text: str) -> list[int]:
    """The ids of a text, with special strings as their own ids."""
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:  # the library's splitter gives up on very long white space
        return [i for w in splitter.words(text) for i in merge(encoding, w, splitter.special)]
