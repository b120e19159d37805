"""The 50k byte-level tokenizer: its split pattern and ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import tiktoken
from tokenizers import Tokenizer

#: How the tokenizer splits a text before it merges bytes, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: No token spans the place between a word and a blank.
WORD_END = re.compile(r"(?<=\S)(?= )")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Bytes and id of every token besides the special one."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken", folder), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _quick(folder: str | None) -> tiktoken.Encoding:
    return tiktoken.Encoding("bytes-50k", pat_str=PATTERN, mergeable_ranks=token_ranks(folder), special_tokens=SPECIAL)


@cache
def full_tokenizer(folder: str | None = None, plain: bool = False) -> Tokenizer:
    """The tokenizer as its own library reads it; ``plain``: a special token's string is ordinary text."""
    found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json", folder))
    found.encode_special_tokens = plain
    return found


def encode(text: str, folder: str | None = None, plain: bool = False) -> list[int]:
    """Ids of a whole text, none added."""
    try:
        return _quick(folder).encode(text, allowed_special=set() if plain else "all", disallowed_special=())
    except ValueError:  # a run of about a million blanks exceeds the quick encoder's stack
        return full_tokenizer(folder, plain).encode(text, add_special_tokens=False).ids


def stretches(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``size`` characters whose tokens, in order, are those of the whole."""
    start = 0
    while len(text) - start > size and (end := WORD_END.search(text, start + size)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]
