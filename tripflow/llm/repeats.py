"""Removal of passages that occur more than once, with prefix-partitioned groups of suffixes.

Every run of `width` words is the top of a suffix of its text. Suffixes are dealt to groups by a prefix: the
eight words with the lowest hash among those of the run, so that runs that follow one another mostly go
together in one row. Where so many suffixes share those words that a group would not fit into memory, the
prefix is lengthened to the whole run. A group is sorted by the words of the runs; where two suffixes agree in all
of them lies an inner node at least `width` words deep, which is a repeat.

Prefixes that occur once can't hold a repeat. A bitmap of the others spares their suffixes the shuffle; its
size is bounded, and a crowded one only lets more suffixes through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.llm.tables import read_table, written
from tripflow.llm.words import Words, batches, mix, ngrams

_PREFIX = 8
_BLOCK_WORDS = 1 << 15


class _Suffixes:
    """Runs of `width` words in some texts: `start` in all words, `prefix` hash, and `first` where the words
    that gave the prefix are not those of the run before."""

    def __init__(self, words: Words, width: int):
        ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        self.start = np.flatnonzero(np.arange(len(words.hashes)) + width <= ends)
        self.run = self.prefix = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=bool)
        if len(self.start):
            heads = ngrams(words.hashes, _PREFIX)
            lowest = np.lib.stride_tricks.sliding_window_view(heads, width - _PREFIX + 1)[self.start].argmin(axis=1) + self.start
            self.prefix, self.run = heads[lowest], ngrams(words.hashes, width)[self.start]
            self.first = np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (self.start[1:] != self.start[:-1] + 1)))


def _bit_filter(shared: DataFrame, most_bits: int) -> np.ndarray:
    """A bitmap of the prefixes, with 16 bits for each up to `most_bits` in all.

    Tasks put it together in blocks, so that the driver holds no rows, only the bitmap itself.
    """
    bits = min(most_bits, max(1 << 16, 1 << (16 * shared.count()).bit_length()))
    words = min(bits // 64, _BLOCK_WORDS)

    def block(p: pd.DataFrame) -> pd.DataFrame:
        out = np.zeros(words, dtype=np.int64)
        out[p["word"].to_numpy() % words] = p["bits"].to_numpy()
        return pd.DataFrame({"block": p["block"].iloc[:1], "bits": [out.tobytes()]})

    at = F.col("prefix").bitwiseAND(F.lit(bits - 1))
    one = F.expr("shiftleft(1L, CAST(at % 64 AS INT))")
    filled = shared.select(at.alias("at")).groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(one).alias("bits"))
    blocks = filled.withColumn("block", F.floor(F.col("word") / words)).groupBy("block").applyInPandas(block, "block long, bits binary")
    out = np.zeros((bits // 64 // words, words), dtype=np.int64)
    for number, data in blocks.toLocalIterator():
        out[number] = np.frombuffer(data, dtype=np.int64)
    return out.reshape(-1).view(np.uint64)


def repeated_ranges(docs: DataFrame, width: int = 35, most_bits: int = 1 << 28, group_rows: int = 1 << 16) -> DataFrame:
    """(text_key, begin, end): word ranges of `docs` (text_key, text) under runs that occur elsewhere too."""
    spark = docs.sparkSession

    def prefixes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for _, texts in batches(part.column(0).to_pylist()):
                found = _Suffixes(Words(texts), width)
                yield pa.RecordBatch.from_arrays([pa.array(found.prefix[found.first].view(np.int64))], ["prefix"])

    shared = written(docs.select("text").mapInArrow(prefixes, "prefix long").groupBy("prefix").count().where("count > 1"), "prefixes")
    known = _bit_filter(shared, most_bits)
    # Each of these stands for over group_rows rows, so they are few.
    crowded = np.sort(shared.where(F.col("count") > group_rows).toPandas()["prefix"].to_numpy(dtype=np.int64).view(np.uint64))
    tables = spark.sparkContext.broadcast((known, crowded))

    def suffixes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, crowded = tables.value
        for part in parts:
            keys = part.column(0).to_numpy(zero_copy_only=False)
            for first_text, texts in batches(part.column(1).to_pylist()):
                words = Words(texts)
                found = _Suffixes(words, width)
                at = found.prefix & np.uint64(len(known) * 64 - 1)
                kept = np.flatnonzero((known[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1))
                if not len(kept):
                    continue
                prefix, start, run = found.prefix[kept], found.start[kept], found.run[kept]
                alone = np.isin(prefix, crowded)
                prefix = np.where(alone, mix(run), prefix)
                row = np.flatnonzero(np.concatenate(([True], (np.cumsum(found.first)[kept][1:] != np.cumsum(found.first)[kept][:-1]) | alone[1:])))
                text = np.searchsorted(words.bounds, start[row], "right") - 1
                offsets = np.append(row, len(run)).astype(np.int32) * 8
                runs = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(run.tobytes())])
                columns = [pa.array(prefix[row].view(np.int64)), pa.array(keys[first_text + text]), pa.array((start[row] - words.bounds[text]).astype(np.int32)), runs]
                yield pa.RecordBatch.from_arrays(columns, ["prefix", "text_key", "start", "runs"])

    def deep_nodes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for p in parts:
            p = p if rest is None else pd.concat((rest, p), ignore_index=True)
            whole = int(p["prefix"].ne(p["prefix"].iloc[-1]).sum())  # the last group may go on in the next part
            rest = p.iloc[whole:]
            if whole:
                yield repeats(p.iloc[:whole])
        if rest is not None:
            yield repeats(rest)

    def repeats(p: pd.DataFrame) -> pd.DataFrame:
        sizes = p["runs"].map(len).to_numpy() // 8
        run = np.frombuffer(b"".join(p["runs"]), dtype=np.uint64)
        order = np.argsort(run, kind="stable")
        same = run[order][1:] == run[order][:-1]
        twice = np.zeros(len(run), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        row = np.repeat(np.arange(len(p)), sizes)
        start = p["start"].to_numpy()[row] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row, start = row[twice], start[twice]
        breaks = np.flatnonzero((np.diff(row) != 0) | (np.diff(start) != 1)) + 1 if len(row) else np.zeros(0, dtype=np.int64)
        first, last = np.append(0, breaks)[: len(row)], np.append(breaks, len(row))[: len(row)] - 1
        return pd.DataFrame({"text_key": p["text_key"].to_numpy()[row[first]], "begin": start[first], "end": start[last] + width})

    rows = docs.select("text_key", "text").mapInArrow(suffixes, "prefix long, text_key long, start int, runs binary")
    return rows.repartition("prefix").sortWithinPartitions("prefix").mapInPandas(deep_nodes, "text_key long, begin int, end int")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """One row per row of `docs`: its id, `n_words`, `n_removed`, and `kept`, the words left, joined by spaces.

    A word goes if it lies in a run of `width` words that also starts elsewhere, in the same text or another.
    All copies go, the first one too. Null counts as empty; repeated rows repeat each other; other columns
    are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    ranges = written(repeated_ranges(docs, width), "repeats").distinct()
    # A text has at most one range for each of its words.
    listed = ranges.groupBy("text_key").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            n_words, n_removed, kept = [], [], []
            begins, ends = part.column(2).to_pylist(), part.column(3).to_pylist()
            for i, data in enumerate(part.column(1).to_pylist()):
                words = data.encode().split()  # bytes part at the same six characters as words do
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if begins[i]:
                    np.add.at(gone, begins[i], 1)
                    np.add.at(gone, ends[i], -1)
                left = np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist() if begins[i] else None
                kept.append(b" ".join(words if left is None else [words[k] for k in left]))
                n_words.append(len(words))
                n_removed.append(0 if left is None else len(words) - len(left))
            columns = [part.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    id_type = docs.schema["id"].dataType.simpleString()
    return (
        docs.join(listed, "text_key", "left")
        .select("id", "text", "begins", "ends")
        .mapInArrow(remove, f"id {id_type}, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", id_col)
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in passages of 35 words found elsewhere, and a digest of the others."""
    found = without_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
