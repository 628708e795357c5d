"""Token ids and counts of whole texts, tokenizing each distinct word once per worker.

Both classes give what the tokenizer gives for the whole text. They use that these tokenizers
never join characters across the boundaries named below, and hand over the whole text
whenever a text might break that rule.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

MAX_REMEMBERED = 700_000
#: Latin letters, with and without accents, have codes below this.
LATIN_END = 0x250


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Remembered(dict):
    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Strings are looked up one by one, which is much faster than a pattern of alternatives.
        self.unusual = [*self.UNUSUAL, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]

    def irregular(self, text: str) -> bool:
        """Whether the text might break the rule and has to be tokenized as a whole."""
        return any(map(text.__contains__, self.unusual))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def remember(self, key: str, value):
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[key] = value
        return value


class WordTokenIds(_Remembered):
    """Ids, as little-endian unsigned 32-bit bytes, for tokenizers that ignore case, drop white
    space and never join words across it, nor letters with punctuation."""

    UNUSUAL = "\x1c\x1d\x1e\x1f"  # white space for str.split, but not for tokenizers

    def __init__(self, path: str):
        super().__init__(path)
        self.letters = self._letters()
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else r"(?!)")

    def _letters(self) -> dict[int, str]:
        """What the vocabulary is asked for in place of each Latin letter; empty if the tokenizer
        does not prepare words letter by letter."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return {}

        def prepared(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]

        parts = {code: prepared(chr(code)) for code in range(LATIN_END) if chr(code).isalpha()}
        letters = {code: part[0] for code, part in parts.items() if len(part) == 1}
        return letters if prepared("".join(map(chr, letters))) == ["".join(letters.values())] else {}

    def ids(self, text: str) -> list[int]:
        # Most new words hold letters alone. Preparing them takes the tokenizer longer than finding their tokens.
        if self.plain.fullmatch(text):
            return [token.id for token in self.tokenizer.model.tokenize(text.translate(self.letters))]
        return super().ids(text)

    def __missing__(self, word: str) -> bytes:
        # Letters and the marks behind them never share a token, and case is ignored. A letter whose
        # lower case ends in an accent, such as the dotted capital I, may share one with the marks.
        letters = word.rstrip(".,;:!?")
        plain = letters.lower() if letters.isascii() else letters
        if plain != word and letters.isalpha() and letters.lower()[-1].isalpha():
            marks = word[len(letters) :]
            return self.remember(word, self[plain] + (self[marks] if marks else b""))
        return self.remember(word, np.array(self.ids(word), "<u4").tobytes())

    def of(self, text: str) -> bytes:
        if self.irregular(text):
            return np.array(super().ids(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


class SpacedTokenCounts(_Remembered):
    """Token counts for byte-level tokenizers whose tokens may begin, but not go on, with a
    blank: texts fall apart before every blank that follows a visible character."""

    UNUSUAL = ()
    BLANKS = re.compile(r"\s ")

    def irregular(self, text: str) -> bool:
        return super().irregular(text) or self.BLANKS.search(text) is not None

    def __missing__(self, word: str) -> int:
        return self.remember(word, len(self.ids(" " + word)))

    def of(self, text: str) -> int:
        first, *words = [text] if self.irregular(text) else text.split(" ")
        return len(self.ids(first)) + sum(map(self.__getitem__, words))


@cache
def word_token_ids(path: str) -> WordTokenIds:
    return WordTokenIds(path)


@cache
def spaced_token_counts(path: str) -> SpacedTokenCounts:
    return SpacedTokenCounts(path)
