"""Split text into pre-tokens at the same boundaries as tiktoken, regardless of Unicode version differences.

An older regex engine treats a recently added Unicode letter as a symbol and splits next to it. For matching only,
characters that the two engines classify differently are replaced with older ones from the category tiktoken assigns.
"""

from __future__ import annotations

import sys
from functools import cache

import regex
import tiktoken

# A placeholder letter and number that exist in every Unicode version and appear literally in no split pattern.
_STAND_INS = {r"\p{L}": "ª", r"\p{N}": "²"}
_SIGN = "¤"
_SURROGATES = range(0xD800, 0xE000)


class Splitter:
    def __init__(self, pattern: str):
        self.pattern = regex.compile(pattern)
        self.disputed = frozenset(_disputed_characters())
        self.stand_ins = str.maketrans(_disputed_characters())

    def split(self, text: str) -> list[str]:
        if text.isascii() or self.disputed.isdisjoint(text):
            return self.pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(text.translate(self.stand_ins))
        ]


@cache
def _disputed_characters() -> dict[str, str]:
    """Map each character that `regex` and tiktoken classify differently to its placeholder.

    tiktoken drops text that its pattern does not match, so encoding every character lists the members of a category.
    """
    all_chars = "".join(
        map(
            chr,
            [*range(_SURROGATES.start), *range(_SURROGATES.stop, sys.maxunicode + 1)],
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    replacements: dict[str, str] = {}
    for category, placeholder in _STAND_INS.items():
        encoding = tiktoken.Encoding(
            category,
            pat_str=f"{category}+",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(bytes(encoding.encode_ordinary(all_chars)).decode())
        regex_chars = set(regex.findall(category, all_chars))
        replacements = (
            dict.fromkeys(regex_chars - tiktoken_chars, _SIGN)
            | replacements
            | dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
        )
    return replacements
