"""Chunks of text that byte-pair encoders treat on their own, with cached results.

A chunk is a run of white space and the word after it. The split patterns of
the public byte-level encoders never match across the border between a word and
the white space after it, so the encoding of a text is that of its chunks in a
row. Words recur, so workers encode each chunk once and look it up afterwards.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from string import ascii_lowercase

#: Unicode's White_Space characters; ``\s`` of Python also takes U+001C to U+001F.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[^{WHITE_SPACE}]+")
CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

#: Longer chunks are encoded each time, so that the bound on entries bounds memory.
LONGEST_CACHED = 48


#: Punctuation that is a piece of its own after a word.
ENDS = frozenset(".,;:!?")

#: The letters by which byte-level vocabularies write bytes that are not printable: U+0100 onwards, in order.
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(
    byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174))}


def split_words(text: str) -> list[str]:
    """The words of ``text`` between white space, by ``str.split`` where that means the same."""
    if any(separator in text for separator in "\x1c\x1d\x1e\x1f"):
        return WORD.findall(text)
    return text.split()


class ChunkCache(dict):
    """Maps a chunk to its encoding, computing it on a miss.

    Holds at most ``size`` entries besides those it held when it was last full,
    so that frequent chunks stay known, and always those of ``frequent``.
    """

    def __init__(self, encode: Callable[[str], object], size: int = 300_000):
        super().__init__()
        self.encode, self.frequent, self.size, self.before = encode, {}, size, {}

    def __missing__(self, chunk: str):
        value = self.before.get(chunk)
        if value is None:
            value = self.encode(chunk)
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= self.size:
                self.before = dict(self)
                self.clear()
                self.update(self.frequent)
            self[chunk] = value
        return value


class ChunkEncoder:
    """Token ids of chunks, 32 bits each, as a byte-level ``tokenizers`` tokenizer gives them.

    Its split patterns keep a run of letters, with one space before it, as one
    piece and part it from punctuation. Such pieces recur with and without
    punctuation, so each goes to the model once. All else is left to the
    tokenizer as a whole, and so are the strings of special tokens.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.normalizer = tokenizer, tokenizer.normalizer
        self.small_stay = not self.normalizer or self.normalizer.normalize_str(ascii_lowercase) == ascii_lowercase
        self.pieces = ChunkCache(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def __call__(self, chunk: str) -> bytes:
        small = self.small_stay and chunk.isascii() and chunk.islower()
        plain = chunk if small or not self.normalizer else self.normalizer.normalize_str(chunk)
        word = plain[1:] if plain[0] == " " else plain
        if word.isalpha():
            return self.pieces[plain]
        if word[-1:] in ENDS and word[:-1].isalpha():
            return self.pieces[plain[:-1]] + self.pieces[word[-1]]
        return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()


#: What the classes in split patterns hold of Latin-1 in lower case.
LATIN_CLASSES = {r"\p{L}": "a-zªµºß-öø-ÿ", r"\p{N}": "0-9²³¹¼½¾", r"\s": "\t-\r \x85\xa0"}


def latin_pieces(definition: str) -> Callable[[str], list[str] | None] | None:
    """What cuts a text into the pieces that a ``tokenizers`` tokenizer gives to its model.

    Only for tokenizers that write all in lower case and keep nothing of white
    space; None for others. Pieces recur more than words with their case and
    punctuation do. For a text with letters beyond Latin-1, which may be
    composed, or with what may be a special token, the function returns None.
    """
    parts = json.loads(definition)
    normalizers = [part["type"] for part in (parts["normalizer"] or {}).get("normalizers", [])]
    splitters = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if normalizers != ["NFC", "Replace", "Lowercase"] or splitters[0].get("behavior") != "Removed":
        return None
    pattern = splitters[0]["pattern"]["Regex"]
    for name, letters in LATIN_CLASSES.items():
        pattern = pattern.replace(name, letters)
    find = re.compile(pattern).findall
    special = re.compile("|".join(re.escape(token["content"]) for token in parts["added_tokens"]) or "(?!)").search

    def pieces(text: str) -> list[str] | None:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        return None if special(text) else find(text.lower())

    return pieces
