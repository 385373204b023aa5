"""Read and inspect the tokenization settings in a ``tokenizers`` JSON file."""

import json
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel


def read_spec(path: str) -> dict:
    """Load a tokenizer JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if printable, else the next one above U+00FF."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def is_plain_byte_level(spec: dict) -> bool:
    """Return whether the tokenizer uses only added tokens, the byte-level regex and BPE merges."""
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        not spec.get("normalizer")
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(map(model.get, model_options))
        and all(char in model["vocab"] for char in byte_alphabet())
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )


def added_tokens(spec: dict) -> list[str]:
    """Return the added token strings, longest first. Each always encodes to a single token."""
    return sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
