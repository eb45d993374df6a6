"""A public byte-level BPE vocabulary, read from the JSON file of the tokenizers library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_FILE = "byte_bpe_50k.json"


def default_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names in every Python process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_of_character() -> dict[str, int]:
    """The file writes each byte as a visible character: itself if printable in Latin-1, else 256 and up."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """`encode` merges ordinary text; `special` has the strings that always are one token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = _byte_of_character()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special
        }
        self.encoding = tiktoken.Encoding("from_file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode = self.encoding.encode_ordinary
        tokens = [b""] * (max([*ranks.values(), *self.special.values()]) + 1)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in self.special.items())]:
            tokens[i] = token
        #: Bytes of each id.
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)
