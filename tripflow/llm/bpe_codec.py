"""BPE encoding and decoding with a lexicon of frequent words.

Frequent words of the corpus are compiled into a minimal acyclic transducer: words with the same ends share
states, and the outputs on a word's path add up to its number in a table of token ids. Executors map the
automaton into memory and look up all distinct words of a batch at once. Words it lacks are merged one by
one, by the vocabulary's own merge rules, so the ids are those of a plain encoder.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.llm.byte_bpe import ByteBpe, default_path, load
from tripflow.llm.tables import read_table
from tripflow.llm.words import _BASE, _INVERSE, _power_tables, mix, slices

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_kinds: list[np.ndarray] = []


def _kind_of_character() -> np.ndarray:
    """Letter, number, white space or other, by code point."""
    if not _kinds:
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        kinds = np.zeros(0x110000, dtype=np.uint8)
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
            for m in regex.finditer(pattern, every):
                shift = [0x800 * (i >= 0xD800) for i in m.span()]
                kinds[m.start() + shift[0] : m.end() + shift[1]] = kind
        kinds[0x1C:0x20] = _OTHER  # white space to Python only
        _kinds.append(kinds)
    return _kinds[0]


def split_words(codes: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the words that the vocabulary's split pattern finds in texts laid end to end.

    A word is a run of letters, of numbers or of other characters, with a space before it if there is one.
    Of white space before a word, the last character stands apart. An apostrophe takes s, t, m, d, re, ve
    or ll after it.
    """
    kind = _kind_of_character()[codes]
    new_text = np.zeros(len(codes) + 1, dtype=bool)
    new_text[text_starts] = True
    new_text[-1] = True
    starts = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])) | new_text[:-1])
    ends = np.append(starts[1:], len(codes))
    kinds = kind[starts]
    before_word = np.flatnonzero((kinds == _SPACE) & ~new_text[ends])
    last = ends[before_word] - 1
    joins = codes[last] == 32
    extra = last[~joins & (starts[before_word] < last)]
    ends[before_word[joins]] -= 1
    starts[before_word[joins] + 1] -= 1
    ends[before_word[~joins & (starts[before_word] < last)]] -= 1
    quote = np.flatnonzero((codes[starts] == 39) & (ends - starts == 1) & ~new_text[ends])
    quote = quote[kinds[quote + 1] == _LETTER] if len(quote) else quote
    if len(quote):
        one = codes[ends[quote]]
        two = np.where(ends[quote + 1] - ends[quote] > 1, codes[np.minimum(ends[quote] + 1, len(codes) - 1)], 0)
        is_pair = np.isin(one * 65536 + two, [ord(a) * 65536 + ord(b) for a, b in ("re", "ve", "ll")])
        taken = np.where(np.isin(one, list(map(ord, "stmd"))), 1, np.where(is_pair, 2, 0))
        ends[quote] += taken
        starts[quote + 1] += taken
    kept = starts < ends
    starts, ends = np.concatenate((starts[kept], extra)), np.concatenate((ends[kept], extra + 1))
    order = np.argsort(starts, kind="stable") if len(extra) else slice(None)
    return starts[order], ends[order]


class WordBatch:
    """Words of some texts: the distinct ones, and for each word the number of its distinct form."""

    def __init__(self, texts: Sequence[str]):
        text = "".join(texts)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        text_starts = np.cumsum(sizes) - sizes
        if not len(codes):
            self.forms, self.of_word, self.bounds = [], np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
            return
        starts, ends = split_words(codes, text_starts[sizes > 0])
        up, down = _power_tables(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + _BASE) * up[: len(codes)], out=sums[1:])
        _, first, self.of_word = np.unique((sums[ends] - sums[starts]) * down[starts], return_index=True, return_inverse=True)
        self.forms = [text[a:b].encode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        self.bounds = np.searchsorted(starts, np.append(text_starts, len(codes)))


class Lexicon:
    """A minimal acyclic transducer from words (as bytes) to their numbers in sorted order.

    `arcs` has state * 256 + byte in order; `to` and `skip` have each arc's next state and output.
    """

    def __init__(self, words: Sequence[bytes]):
        known: dict[tuple, int] = {}  # a state is its finality and arcs; equal ones are shared
        counts: list[int] = []

        def close(node: list) -> int:
            signature = (node[0], tuple(node[1]))
            if signature not in known:
                known[signature] = len(counts)
                counts.append(node[0] + sum(counts[s] for _, s in node[1]))
            return known[signature]

        path, previous = [[False, []]], b""
        for word in [*sorted(set(words) - {b""}), b""]:
            common = next((i for i, (a, b) in enumerate(zip(word, previous)) if a != b), min(len(word), len(previous)))
            while len(path) > common + 1:
                state = close(path.pop())
                path[-1][1].append((previous[len(path) - 1], state))
            path += [[False, []] for _ in word[common:]]
            path[-1][0] = bool(word)
            previous = word
        self.root = close(path[0])
        rows = []
        for (final, arcs), state in known.items():
            skip = int(final)
            for byte, target in arcs:
                rows.append((state * 256 + byte, target, skip))
                skip += counts[target]
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
        self.arcs, self.to, self.skip = (np.ascontiguousarray(table[:, i]) for i in range(3))
        self.final = np.array([final for final, _ in known], dtype=bool)
        self.words = sorted(set(words) - {b""})

    def mapped(self) -> Lexicon:
        """The same automaton with its arcs in a memory-mapped file, which goes when the process ends."""
        for name in ("arcs", "to", "skip"):
            values = getattr(self, name)
            if len(values) and not isinstance(values, np.memmap):
                file = tempfile.TemporaryFile()
                values.tofile(file)
                file.flush()
                setattr(self, name, np.memmap(file, dtype=np.int64, mode="r"))
        return self

    def numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """Number of each word, or -1. All words take their next step together."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        begins = np.cumsum(sizes) - sizes
        state, number = np.full(len(words), self.root), np.zeros(len(words), dtype=np.int64)
        live, step = np.flatnonzero(sizes > 0), 0
        lost = np.ones(len(words), dtype=bool)
        while len(live) and len(self.arcs):
            key = state[live] * 256 + data[begins[live] + step]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            found = self.arcs[arc] == key
            live, arc = live[found], arc[found]
            state[live] = self.to[arc]
            number[live] += self.skip[arc]
            step += 1
            done = sizes[live] == step
            lost[live[done]] = ~self.final[state[live[done]]]
            live = live[~done]
        return np.where(lost, -1, number)


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = 32_768, min_in_batch: int = 2) -> list[bytes]:
    """The `size` most frequent words of all texts.

    Each 1 MB of text sends on the words it holds at least `min_in_batch` times, so rare words never travel. The
    lexicon only saves time: any choice of words gives the same ids.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _texts(batches):
            words = WordBatch(texts)
            n = np.bincount(words.of_word, minlength=len(words.forms))
            often = np.flatnonzero(n >= min_in_batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.forms[i] for i in often], pa.binary()), pa.array(n[often], pa.int64())], ["word", "n"]
            )

    counts = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(count, "word binary, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [bytes(r["word"]) for r in top.collect()]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """The last column's texts, in lists of about 1 MB.

    Encoding takes many times the memory of its texts, and a Python worker keeps most of it for later tasks.
    """
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        for rows in slices(column):
            yield column[rows.start : rows.stop].to_pylist()


class Codec:
    """Encodes and decodes lists of texts with a vocabulary and a lexicon."""

    def __init__(self, bpe: ByteBpe, lexicon: Lexicon):
        self.bpe, self.lexicon = bpe, lexicon.mapped()
        self.merge = bpe.encoding._encode_single_piece
        self.known = [self.merge(w) for w in lexicon.words]
        self.pieces = np.frombuffer(b"".join(bpe.tokens), dtype=np.uint8)
        self.piece_starts = np.cumsum(bpe.lengths) - bpe.lengths
        self.special = regex.compile("|".join(map(regex.escape, bpe.special)) or r"(?!)")

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and end."""
        parts, owner, marks = [], [], []
        for i, text in enumerate(texts):
            at = 0
            for m in self.special.finditer(text):
                parts.append(text[at : m.start()])
                owner.append(i)
                marks.append(self.bpe.special[m.group()])
                at = m.end()
            parts.append(text[at:])
            owner.append(i)
            marks.append(-1)
        words = WordBatch(parts)
        ids = [self.known[k] if k >= 0 else self.merge(w) for k, w in zip(self.lexicon.numbers(words.forms).tolist(), words.forms)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter((t for form in ids for t in form), dtype=np.int32, count=int(sizes.sum()))
        out = flat[_ranges((np.cumsum(sizes) - sizes)[words.of_word], sizes[words.of_word])]
        ends = np.concatenate(([0], np.cumsum(sizes[words.of_word])))[words.bounds]
        marks = np.array(marks)
        if (marks >= 0).any():
            out = np.insert(out, ends[1:][marks >= 0], marks[marks >= 0])
            ends[1:] += np.cumsum(marks >= 0)
        last_part = np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)
        return out, np.concatenate(([0], ends[1:][last_part]))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of `encode`'s ids."""
        sizes = self.bpe.lengths[ids]
        data = self.pieces[_ranges(self.piece_starts[ids], sizes)].tobytes()
        at = np.concatenate(([0], np.cumsum(sizes)))[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, `sizes` of them, in a row."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def coded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None, words: int = 32_768) -> DataFrame:
    """One row per row of `docs`: its id, the token `ids` of its text, and `decoded`, the text of those ids.

    Null counts as empty and has no ids. Strings of special tokens become their ids. Repeated rows are coded
    each on their own; other columns are not read.
    """
    spark = docs.sparkSession
    lexicon = spark.sparkContext.broadcast(Lexicon(frequent_words(docs, text_col, words)))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(load(path or default_path()), lexicon.value)
        for batch in batches:
            at = 0
            for texts in _texts(iter([batch])):
                ids, bounds = codec.encode(texts)
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                    pa.array(codec.decode(ids, bounds), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"])
                at += len(texts)

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .mapInArrow(code, f"id {id_type}, ids array<int>, decoded string")
        .withColumnRenamed("id", id_col)
    )


def token_digests(docs: DataFrame) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    return coded(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of all documents' tokens."""
    return token_digests(read_table(spark, base_dir, "documents"))
