"""Packing tokenised texts into training windows of near-equal length.

Each text's ids end with an end-of-text id. Whole windows are cut off long texts; what is left of them, and
the short texts, are dealt to windows by Karmarkar-Karp differencing. Every text starts as a partial partition
of its own. The two partitions with the largest imbalance are merged again and again, the fullest window of
one with the emptiest of the other, until a single one is left. Whenever one of its windows exceeds the
capacity, the number of windows rises and the texts are dealt anew.

Differencing leaves each window short of the capacity by about the same. The emptiest windows are cut up to
fill the others where that adds at least `min_cut` ids, and the last of them is divided into windows whose
lengths are powers of two, which need no padding.

Texts are packed within the task that reads them, some thousand at a time, so nothing is shuffled and the
memory of a task doesn't grow with the table.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.llm.byte_bpe import ByteBpe, default_path, load
from tripflow.llm.tables import read_table

#: Item, start within the item, length.
Piece = tuple[int, int, int]


def differencing(sizes: np.ndarray, n_windows: int) -> list[list[int]]:
    """Deal items of the given sizes to `n_windows` windows of near-equal sums; item numbers by window.

    A partial partition lists its windows that hold something, fullest first, as sums and as nodes of a
    forest: node i below len(sizes) is item i, later nodes join two others.
    """
    if not len(sizes):
        return [[] for _ in range(n_windows)]
    joined: list[tuple[int, int]] = []
    heap = [(-int(size), i, np.array([size]), np.array([i])) for i, size in enumerate(sizes.tolist())]
    if n_windows == 1:
        return [list(range(len(sizes)))]
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other_sums, other_nodes = heapq.heappop(heap)
        both = len(sums) + len(other_sums) - n_windows
        if both > 0:
            # The emptiest `both` windows of each side meet, the fuller with the emptier.
            a, b = len(sums) - both, len(other_sums) - both
            first = len(sizes) + len(joined)
            joined += zip(nodes[a:].tolist(), other_nodes[b:][::-1].tolist())
            sums = np.concatenate((sums[:a], other_sums[:b], sums[a:] + other_sums[b:][::-1]))
            nodes = np.concatenate((nodes[:a], other_nodes[:b], np.arange(first, first + both)))
        else:
            sums, nodes = np.concatenate((sums, other_sums)), np.concatenate((nodes, other_nodes))
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        least = int(sums[-1]) if len(sums) == n_windows else 0
        heapq.heappush(heap, (least - int(sums[0]), turn, sums, nodes))
        turn += 1
    windows = []
    for node in heap[0][3].tolist():
        items, rest = [], [node]
        while rest:
            node = rest.pop()
            if node < len(sizes):
                items.append(node)
            else:
                rest += joined[node - len(sizes)]
        windows.append(sorted(items))
    return windows + [[] for _ in range(n_windows - len(windows))]


def _length(window: list[Piece]) -> int:
    return sum(length for _, _, length in window)


def _cut(window: list[Piece], length: int) -> list[Piece]:
    """Take the last `length` ids off a window."""
    taken = []
    while length:
        item, start, size = window.pop()
        if size > length:
            window.append((item, start, size - length))
            start, size = start + size - length, length
        taken.append((item, start, size))
        length -= size
    return taken[::-1]


def windows_of(sizes: np.ndarray, capacity: int, min_cut: int) -> list[list[Piece]]:
    """Windows of at most `capacity` ids that hold all ids of the items, each once."""
    full = sizes // capacity
    windows = [[(i, k * capacity, capacity)] for i in np.flatnonzero(full).tolist() for k in range(full[i])]
    items = np.flatnonzero(sizes % capacity)
    if not len(items):
        return windows
    rests = sizes[items] % capacity
    count = -(-int(rests.sum()) // capacity)
    while True:
        dealt = differencing(rests, count)
        fullest = max(int(rests[w].sum()) for w in dealt)
        if fullest <= capacity:
            break
        count = max(count + 1, count * fullest // capacity)
    starts = full[items] * capacity
    packed = [[(int(items[i]), int(starts[i]), int(rests[i])) for i in w] for w in dealt if w]
    left = deque(sorted(packed, key=_length))
    cut_up = left.popleft()
    while left:
        window = left.pop()
        room = capacity - _length(window)
        while room >= min_cut and (cut_up or left):
            cut_up = cut_up or left.popleft()
            taken = _cut(cut_up, min(room, _length(cut_up)))
            window += taken
            room -= _length(taken)
        if room >= min_cut:
            cut_up = window
        else:
            windows.append(window)
    while cut_up:
        windows.append(_cut(cut_up, 1 << (_length(cut_up).bit_length() - 1)))
    return windows


#: White space that the vocabulary's split pattern keeps as one word, too long for its regular expression.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}(?!\S)")


def _plain_ids(text: str, bpe: ByteBpe) -> list[int]:
    ids, at = [], 0
    for match in _LONG_SPACE.finditer(text) if len(text) > 65536 else ():
        ids += bpe.encode(text[at : match.start()])
        ids += bpe.encoding._encode_single_piece(match.group())
        at = match.end()
    return ids + bpe.encode(text[at:])


def token_ids(text: str, bpe: ByteBpe, special: re.Pattern) -> list[int]:
    """Ids of the whole text; strings of special tokens become their ids."""
    ids, at = [], 0
    for match in special.finditer(text):
        ids += _plain_ids(text[at : match.start()], bpe)
        ids.append(bpe.special[match.group()])
        at = match.end()
    return ids + _plain_ids(text[at:], bpe)


def packed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    min_cut: int = 16,
    docs_at_once: int = 4096,
    ids_at_once: int = 1 << 22,
) -> DataFrame:
    """The pieces of all texts, with their window and their ids.

    Columns: the id, `start` (ids of the text before the piece), `ids`, `ids_crc32` (checksum of the ids as
    little-endian 32-bit numbers), `doc_tokens` (ids of the text with the end id), `sequence_id`, and `offset`
    (place in the window). A null text counts as empty and has the end id
    alone. Repeated rows are packed each on their own; other columns are not read. A task packs texts whenever
    it holds `docs_at_once` of them or `ids_at_once` ids; a single longer text is held whole.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = ["id", "start", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path or default_path())
        special = re.compile("|".join(map(re.escape, bpe.special)) or r"(?!)")
        next_id = TaskContext.get().partitionId() << 33
        keys, held, n_ids = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, keys, held, n_ids
            rows: list[tuple] = []
            size = 0
            for window in windows_of(np.array([len(ids) for ids in held], dtype=np.int64), capacity, min_cut):
                offset = 0
                for item, start, length in window:
                    ids = held[item][start : start + length]
                    rows.append((keys[item], start, ids, zlib.crc32(ids.tobytes()), len(held[item]), next_id, offset))
                    offset += length
                next_id += 1
                size += offset
                if size >= 1 << 19:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)
            keys, held, n_ids = [], [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            key, start, ids, *rest = zip(*rows)
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            longs = [pa.array(x, pa.int64()) for x in (start, *rest)]
            return pa.RecordBatch.from_arrays([pa.array(key, key_type), longs[0], lists, *longs[1:]], fields)

        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(np.array([*token_ids(text.as_py(), bpe, special), end_id], dtype="<i4"))
                keys.append(key)
                n_ids += len(held[-1])
                if len(held) >= docs_at_once or n_ids >= ids_at_once:
                    yield from flush()
        if held:
            yield from flush()

    schema = f"id {id_type}, start long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def document_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = packed(read_table(spark, base_dir, "documents"))
    return pieces.select(
        "doc_id", "start", F.size("ids").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
