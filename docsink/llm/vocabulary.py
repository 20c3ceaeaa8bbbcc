"""Byte-level BPE vocabulary: token ranks, pre-tokenization and per-word merging."""

from __future__ import annotations

import base64
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import tiktoken

# The pre-tokenization pattern for the 50k byte-level rank files, and the Unicode classes it uses.
_SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(f"[^\\x00-{chr(_MAX_BMP_CODE_POINT)}]")

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Limit the vocabulary size because the token table is broadcast.
MAX_TOKENS = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary and its pre-tokenization patterns.

    ``ranks`` maps each token's bytes to its id; lower ids are merged first. ``basic_pattern`` is
    a much faster equivalent of ``pattern`` for text in the Basic Multilingual Plane (BMP).
    """

    ranks: dict[bytes, int]
    pattern: re.Pattern
    basic_pattern: re.Pattern

    def __post_init__(self) -> None:
        ids = set(self.ranks.values())
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        if len(ids) != len(self.ranks) or not 0 <= min(ids) <= max(ids) < MAX_TOKENS:
            raise ValueError(
                f"token ids must be distinct, and from 0 to {MAX_TOKENS - 1}"
            )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into words that are encoded independently."""
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        return (self.basic_pattern if is_bmp else self.pattern).findall(text)

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids, merging the lowest-ranked pair first (leftmost on ties).

        A heap of candidate pairs keeps the runtime near linear even for a million-byte word.
        """
        get_rank, size = self.ranks.get, len(word)
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        # Linked list by offset: each token's end (0 once merged away) and its predecessor's start.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapify(pairs)
        while pairs:
            _, start, middle, end = heappop(pairs)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(pairs, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(pairs, (rank, start, end, ends[end]))
        return [
            get_rank(word[start:end]) for start, end in zip(range(size), ends) if end
        ]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a file with one base64 token and its rank per line.

    Defaults to the 50k rank file in ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    return Vocabulary(
        ranks,
        _compile_split_pattern(sys.maxunicode),
        _compile_split_pattern(_MAX_BMP_CODE_POINT),
    )


@cache
def _compile_split_pattern(last_point: int) -> re.Pattern:
    """Compile the split pattern for code points up to and including ``last_point``.

    Character classes are expanded to the explicit ranges that ``tiktoken`` matches, so both
    libraries split text identically even if their Unicode versions differ.
    """
    code_points = np.r_[:0xD800, 0xE000 : last_point + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_class(char_class: str) -> str:
        matcher = tiktoken.Encoding(
            char_class, pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
        matched_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(matched_points, np.flatnonzero(np.diff(matched_points) > 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    return re.compile(
        _SPLIT_PATTERN.format(
            **{k: expand_class(char_class) for k, char_class in _CHAR_CLASSES.items()}
        )
    )
