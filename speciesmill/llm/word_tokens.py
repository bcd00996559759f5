"""Compute token ids and sentence boundaries with a `tokenizers` file, caching the encoding of each distinct word.

This is exact for tokenizers that drop whitespace and never merge across it. Others fall back to encoding whole texts.
"""

from __future__ import annotations

import re
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

from speciesmill.llm.vocabularies import TOKEN_ID_DTYPE, WordCache, pack_ids

SENTENCE_END_FLAG = 1 << 31
"""Bit flag set on the last token id of a sentence."""

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["'”’»)\]]{0,3}(?!\S)|[。！？]""")
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = " It's  Zoë's 1,204th\n\ncafé, isn't it?! Ja.\tNein: naïve\r\nДа "


class SentenceTokenizer:
    def __init__(self, tokenizer_file: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize, self.spellings = self.tokenizer.model.tokenize, self._spellings()
        self.stops = "".join(
            char for char in punctuation if self._pieces(f"a{char}") == ["a", char]
        ).encode()
        self.is_plain = re.compile(
            f"[{''.join(map(chr, self.spellings))}]+" if self.spellings else "(?!)"
        ).fullmatch
        self.memory = WordCache(self._encode_word)
        self.by_word = self.memory.join(
            _PROBE_TEXT.encode().split()
        ) == self._encode_whole(_PROBE_TEXT)

    def encode(self, text: bytes) -> np.ndarray:
        """Encode text without special tokens, setting SENTENCE_END_FLAG on the last token id of each sentence."""
        packed = (
            self.memory.join(text.split())
            if self.by_word
            else self._encode_whole(text.decode(errors="replace"))
        )
        return np.frombuffer(packed, TOKEN_ID_DTYPE)

    def _encode_whole(self, text: str) -> bytes:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        ids = encoding.ids
        if sentence_ends := [
            match.end() for match in _SENTENCE_END_PATTERN.finditer(text)
        ]:
            token_index_by_end = {
                end: index for index, (_, end) in enumerate(encoding.offsets)
            }
            for end in token_index_by_end.keys() & sentence_ends:
                ids[token_index_by_end[end]] |= SENTENCE_END_FLAG
        return pack_ids(ids)

    def _encode_word(self, word: bytes) -> bytes:
        stripped = word.rstrip(self.stops)
        decoded = stripped.decode(errors="replace")
        if not self.is_plain(decoded):
            return self._encode_whole(word.decode(errors="replace"))
        if stripped != word:
            return self.memory[stripped] + self.memory[word[len(stripped) :]]
        return pack_ids(
            [token.id for token in self.tokenize(decoded.translate(self.spellings))]
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )

    def _spellings(self) -> dict[int, str]:
        """Map letters to their normalized in-word form, so words made of them can be passed directly to the model."""
        if any(
            token.content[0].isalpha()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ):
            return {}
        normalized_forms = {
            letter: "".join(self._pieces(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): form
            for letter, form in normalized_forms.items()
            if self._pieces(f"a{letter}a") == [f"a{form}a"]
        }
