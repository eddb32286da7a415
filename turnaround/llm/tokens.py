"""Token ids of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

_SPACE = r"\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the word after it. No token reaches from a word into the
#: white space behind it, so texts can be encoded in these pieces.
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: White space to Python only.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: A word of Latin letters between a line break and signs, which are tokens of their own.
_LETTERS = re.compile(r"(\n?)([ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: Byte-level vocabularies write each byte as a visible character: most as the
#: one of that number, the others as those from 256 on.
_SHOWN = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Memory(dict):
    """Remembers what ``make`` gives for each key. When ``most`` keys are held, those
    not used since the last time are forgotten."""

    def __init__(self, make, most: int):
        self.make, self.most, self.before = make, most // 2, {}

    def __missing__(self, key: str) -> bytes:
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Gives the ids of a text as little-endian 32-bit integers, the same as a plain
    call of the tokenizer. The tokenizer works out each piece of text once.

    Special tokens written in a text are read as such, or with ``specials=False`` as
    ordinary text."""

    def __init__(self, path: str, most: int = 2_000_000, specials: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not specials
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if specials or not t.special]
        self.lower = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        #: Whether a blank is part of the word behind it; else it is dropped.
        self.blank = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0][0] != "a"
        self.pieces = _Memory(self.piece_ids, most)
        #: Words with a blank before them.
        self.spaced = _Memory(lambda word: self.piece_ids(" " + word), most)

    def whole_ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def piece_ids(self, piece: str) -> bytes:
        plain = piece.removeprefix(" ")
        if plain.isascii() and plain.isalpha():  # shown as it is, but for the blank
            word = "Ġ" * (self.blank and plain is not piece) + (plain.lower() if self.lower else plain)
            ids = [t.id for t in self.model.tokenize(word)]
            return struct.pack(f"<{len(ids)}I", *ids)
        found = _LETTERS.fullmatch(piece)
        if found is None:
            return self.whole_ids(piece)
        if found[1] or found[3]:
            return b"".join([self.spaced[part[1:]] if part[0] == " " else self.pieces[part] for part in found.groups() if part])
        # one word for the model: nothing to normalise or split
        word = piece if self.blank else piece.lstrip(" ")
        word = word.lower() if self.lower else word
        ids = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(_SHOWN))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(token in text for token in self.added):
            return self.whole_ids(text)
        words = text.split()
        if not self.blank and not _SEPARATORS.search(text):
            return b"".join(map(self.pieces.__getitem__, words))
        gaps = max(0, len(words) - 1)
        if len(text) - sum(map(len, words)) != gaps or text.count(" ") + text.count("\n") != gaps:
            return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))
        # a single blank or line break between any two words
        lines = [line.split(" ") for line in text.split("\n")] if "\n" in text else [words]
        lines = [b"".join([self.pieces[line[0]], *map(self.spaced.__getitem__, line[1:])]) for line in lines if line]
        return (self.pieces["\n"] if len(lines) > 1 else b"").join(lines)


@lru_cache(maxsize=2)
def encoder(path: str, specials: bool = True) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path, specials=specials)
