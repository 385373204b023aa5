"""Pre-tokenization: split text into the spans within which BPE merges are applied."""

import re
import sys
from collections.abc import Callable
from functools import cache
from itertools import groupby

import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

# The split pattern used by public byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Splits a text into pre-tokens that concatenate back to the original.
PreTokenizer = Callable[[str], list[str]]

_LETTER_OR_NUMBER = r"[\p{L}\p{N}]"
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


@cache
def _newer_unicode_pattern() -> re.Pattern | None:
    """Compile a regex for any letters and numbers newer than the tokenizer libraries' Unicode."""
    known_chars = "".join(
        regex.findall(_LETTER_OR_NUMBER, "".join(map(chr, range(sys.maxunicode))))
    )
    newer_chars = Replace(Regex(_LETTER_OR_NUMBER), "").normalize_str(known_chars)
    if not newer_chars:
        return None
    runs = [
        list(run)
        for _, run in groupby(enumerate(newer_chars), lambda x: ord(x[1]) - x[0])
    ]
    ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    # The leading range is a cheap prefilter that lets the search skip older scripts.
    return re.compile(f"[{newer_chars[0]}-{newer_chars[-1]}](?<=[{ranges}])")


def make_pretokenizer(pattern: str = BYTE_LEVEL_PATTERN) -> PreTokenizer:
    """Build a pre-tokenizer. ``pattern`` must match every character, with no groups or lookbehind.

    To match the tokenizer libraries, letters missing from their Unicode tables count as symbols.
    """
    splitter = regex.compile(pattern)
    newer_pattern = _newer_unicode_pattern()

    def split(text: str) -> list[str]:
        if text.isascii() or not (newer_pattern and newer_pattern.search(text)):
            return splitter.findall(text, concurrent=False)
        matches = splitter.finditer(newer_pattern.sub(_PLACEHOLDER_SYMBOL, text))
        return [text[match.start() : match.end()] for match in matches]

    return split
