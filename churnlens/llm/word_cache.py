"""Encoding of texts word by word, so that a task encodes each different word once."""

from __future__ import annotations

from collections.abc import Callable

import regex

#: Cuts a text into pieces that byte-level tokenizers encode separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before white space or the end: only there a cut before spaces would part a piece.
LOOSE_SPACE = regex.compile(r" (?=\s|$)")


class WordCache(dict):
    """Encoded words by their text, each with a space before. ``encode_part`` turns a text into ids as bytes.

    At most ``most`` words are kept; then the cache starts anew.
    """

    def __init__(self, encode_part: Callable[[str], bytes], pattern: str = PATTERN, most: int = 500_000):
        super().__init__()
        self.encode_part, self.pieces, self.most = encode_part, regex.compile(pattern).findall, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = self.encode_part(" " + word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids, one after the other; none for null.

        A space before a word always begins a piece, so most texts are cut at
        spaces. Where white space follows a space, the pattern does all cuts.
        """
        text = text or ""
        if LOOSE_SPACE.search(text):
            return b"".join([self[p[1:]] if p[0] == " " else self.encode_part(p) for p in self.pieces(text)])
        first, *rest = text.split(" ")
        return self.encode_part(first) + b"".join(map(self.__getitem__, rest))
