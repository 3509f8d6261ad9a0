"""Load a byte-level BPE vocabulary and split text into independently encoded pre-tokens."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import regex
import tiktoken

from tillage.llm.blocks import DIGIT, LETTER, SPACE, SYMBOL, TextBlock, Words

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# Each match of this pattern is a pre-token. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = regex.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# The split pattern distinguishes only four character classes: letters, digits, whitespace and everything else.
_PRE_TOKEN_CLASS_TABLE = bytes(
    (
        LETTER
        if char_class <= LETTER
        else char_class if char_class in (DIGIT, SPACE) else SYMBOL
    )
    for char_class in range(256)
)

Ranks = Mapping[bytes, int]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the mapping from token bytes to rank (the token id) from a local file of `base64 rank` lines.

    Defaults to the multilingual vocabulary in the `TOKENIZER_DIR` directory.
    """
    lines = (
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return ranks


def build_tiktoken_encoder(ranks: Ranks, pattern: str = r"(?s).+") -> tiktoken.Encoding:
    """Build a tiktoken encoder for `ranks`. The default pattern treats the whole input as a single pre-token."""
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=dict(ranks), special_tokens={}
    )


def pre_tokenize(block: TextBlock) -> Words:
    """Split every text in the block into pre-tokens, using a vectorized equivalent of `SPLIT_PATTERN`."""
    size = len(block.data)
    char_classes = np.frombuffer(
        block.kinds.tobytes().translate(_PRE_TOKEN_CLASS_TABLE), np.uint8
    )
    is_text_start = np.zeros(size + 1, bool)
    is_text_start[block.bounds] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:size] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next pre-token.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_start[1:size]
    )
    is_boundary[last_whitespace[block.data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := ~block.leads[last_whitespace]).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True

    for match in _CONTRACTION.finditer(block.raw):
        start, end = match.span()
        if is_boundary[start] and not (
            is_text_start[start + 1] or is_text_start[end - 1]
        ):
            is_boundary[start + 1], is_boundary[end] = False, True

    boundaries = np.flatnonzero(is_boundary)
    return block.cut(boundaries[:-1], boundaries[1:])
