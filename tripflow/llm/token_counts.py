"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Neighbouring chunks share `overlap` characters. Both encodings of the shared part are laid over each other,
and the text is spliced at a token boundary that both have and that no other context could move: between
a letter and a character that is none, where the vocabulary's split pattern always ends a match. If the
shared part has no such place, it is widened until it has one or reaches the end of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.llm.byte_bpe import ByteBpe, default_path, load
from tripflow.llm.tables import read_table

_AFTER_LETTER = re.compile(r"(?<=[^\W\d_])(?=[\W\d_])")


def _splice(shared: str, left: np.ndarray, right: np.ndarray, shared_at: int) -> int | None:
    """Bytes into `shared` of the first stable boundary of both chunks; left and right have their token ends,
    and `shared` starts at byte `shared_at` of the left chunk."""
    for match in _AFTER_LETTER.finditer(shared):
        at = len(shared[: match.start()].encode("utf-8", "surrogatepass"))
        if at and match.start() < len(shared) and shared[match.start() - 1].isalpha():
            if _has(left, shared_at + at) and _has(right, at):
                return at
    return None


def _has(ends: np.ndarray, value: int) -> bool:
    i = np.searchsorted(ends, value)
    return i < len(ends) and ends[i] == value


def count_tokens(text: str, bpe: ByteBpe, chunk: int = 1 << 16, overlap: int = 256) -> int:
    """Tokens of the whole text; strings of special tokens count as one each."""
    for special in bpe.special:
        if special in text:
            parts = text.split(special)
            return len(parts) - 1 + sum(count_tokens(p, bpe, chunk, overlap) for p in parts)
    if len(text) <= chunk + overlap:
        return len(bpe.encode(text))
    ends = lambda part: np.cumsum(bpe.lengths[bpe.encode(part)])
    start, stop, total, used = 0, chunk + overlap, 0, 0
    left, shared_chars = ends(text[:stop]), overlap
    while stop < len(text):
        next_start = stop - shared_chars
        next_stop = min(len(text), next_start + chunk + shared_chars)
        right = ends(text[next_start:next_stop])
        shared_at = len(text[start:next_start].encode("utf-8", "surrogatepass"))
        at = _splice(text[next_start:stop], left, right, shared_at)
        if at is None:
            stop = min(len(text), stop + shared_chars)
            shared_chars = min(2 * shared_chars, stop - start)
            left = ends(text[start:stop])
            continue
        total += int(np.searchsorted(left, shared_at + at, "right") - np.searchsorted(left, used, "right"))
        start, stop, left, used, shared_chars = next_start, next_stop, right, at, overlap
    return total + len(left) - int(np.searchsorted(left, used, "right"))


def with_token_counts(docs: DataFrame, text_col: str = "text", path: str | None = None, chunk: int = 1 << 16) -> DataFrame:
    """`docs` with `n_bytes` and `n_tokens` of each text; null counts as empty, other columns stay."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(path or default_path())
        for texts in batches:
            yield pd.Series([count_tokens(t, bpe, chunk) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens(text)})


def document_token_counts(spark: SparkSession, base_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a model's context of `limit` tokens."""
    counted = with_token_counts(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
