"""A byte-level BPE vocabulary file: merges, token bytes and the split into pre-tokens."""

from __future__ import annotations

import json
from functools import cache, cached_property

import numpy as np
import regex

#: How byte-level vocabularies cut text before merging: contractions, then
#: letters, digits or other signs with a leading space, then white space.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in such files: printable Latin-1 for itself, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Merges and tokens of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, source: str) -> None:
        self.source = source
        file = json.loads(source)
        model, split = file["model"], file["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True) or file["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without normalizer or prefix space is needed")
        code = {letter: b for b, letter in enumerate(byte_letters())}
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(code[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [ids[letter] for letter in byte_letters()]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: Left part, right part and result of each merge, in rank order.
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return _loaded, (self.source,)

    @cached_property
    def ranks(self) -> dict[tuple[int, int], int]:
        """Rank of each pair that merges."""
        return {(a, b): rank for rank, (a, b, _) in reversed([*enumerate(self.merges)])}

    @cached_property
    def special_bytes(self) -> np.ndarray:
        """Which bytes, other than letters inside, occur in special tokens."""
        found = np.zeros(256, bool)
        for token in self.special:
            found[[token.encode()[0], *(b for b in token.encode() if not chr(b).isalnum())]] = True
        return found

    def pretokens(self, text: str) -> list[str | int]:
        """Pre-tokens of a text in order; a special token's string becomes its id."""
        if self._special is None or not self._special.search(text):
            return PRETOKEN.findall(text)
        out, last = [], 0
        for match in self._special.finditer(text):
            out += [*PRETOKEN.findall(text[last:match.start()]), self.special[match[0]]]
            last = match.end()
        return out + PRETOKEN.findall(text[last:])


@cache
def _loaded(source: str) -> Vocabulary:
    """The same object for every task of a worker."""
    return Vocabulary(source)
