"""Periodic runs of words: stretches that repeat a phrase over and over, found and collapsed to one copy.

A run is a stretch of words with smallest period q that no neighbouring word extends, at least `min_exponent`
times as long as q. Loops like these come from crawled boilerplate and from degenerate generated text.

Runs are found with a suffix automaton of the words. Its suffix links form a tree in which the path from a
prefix's state to the root holds all suffixes of that prefix. Appending word i recolours that path with i, by a
link-cut tree's access; the old colours on it are where its suffixes last ended. A segment of colour j whose
longest string has m words says that the last m words also end at j, and no more. With p = i - j and m >= p the
last 2p words are a square of period p, and the repetition reaches m + p words back from i. Each word of a run
gives the same start and period, and the last one gives its end.

Only stretches that could hold a run are given to the automaton. In a run, every few words recur at a distance of
at most its period; stretches without such recurrences are left out beforehand, by sorted hashes of word n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tripflow.llm.words import Words, mix, ngrams

#: Start and length in words, and period.
Run = tuple[int, int, int]


class SuffixAutomaton:
    """States 1 (the root) and up: `length` of the longest string, suffix `link`; `prefixes` has the state of
    each prefix."""

    def __init__(self, words: Sequence[int]):
        self.length, self.link, self.prefixes = [0, 0], [0, 0], []
        length, link, arcs = self.length, self.link, [{}, {}]
        last = 1
        for word in words:
            state = len(length)
            length.append(length[last] + 1)
            link.append(1)
            arcs.append({})
            at = last
            while at and word not in arcs[at]:
                arcs[at][word] = state
                at = link[at]
            if at:
                target = arcs[at][word]
                if length[target] != length[at] + 1:
                    clone = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    arcs.append(arcs[target].copy())
                    link[target] = clone
                    while at and arcs[at].get(word) == target:
                        arcs[at][word] = clone
                        at = link[at]
                    target = clone
                link[state] = target
            self.prefixes.append(state)
            last = state


class LastEnds:
    """The suffix-link tree with the last end of every state's strings, as a link-cut tree.

    States that last ended at the same word along a path lie in one splay tree, ordered by depth. The root of a
    splay tree holds that end, -1 if there is none yet, and its parent is the state above the path.
    """

    def __init__(self, automaton: SuffixAutomaton):
        n = len(automaton.length)
        self.length, self.parent = automaton.length, list(automaton.link)
        self.above, self.below, self.end = [0] * n, [0] * n, [-1] * n

    def _splay(self, x: int) -> None:
        parent, above, below = self.parent, self.above, self.below

        def rotate(x: int) -> None:
            p = parent[x]
            g = parent[p]
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x
            if above[p] == x:
                inner = above[p] = below[x]
                below[x] = p
            else:
                inner = below[p] = above[x]
                above[x] = p
            if inner:
                parent[inner] = p
            parent[p], parent[x] = x, g

        top = x
        while (p := parent[x]) and (above[p] == x or below[p] == x):
            g = parent[p]
            if g and (above[g] == p or below[g] == p):
                top = g
                rotate(p if (above[g] == p) == (above[p] == x) else x)
            else:
                top = p
            rotate(x)
        if top != x:
            self.end[x] = self.end[top]

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Let all strings of the path to the root end at `end`; gives each earlier end with the length of the
        longest string that it was the last end of."""
        x, lower = state, 0
        while x:
            self._splay(x)
            if self.end[x] >= 0 and self.length[x]:
                yield self.end[x], self.length[x]
            if self.below[x]:
                self.end[self.below[x]] = self.end[x]
            self.below[x] = lower
            lower, x = x, self.parent[x]
        self._splay(state)
        self.end[state] = end


def runs_of(words: Sequence[int], min_length: int = 6, min_exponent: int = 4) -> list[Run]:
    """All runs of a sequence, by start and period."""
    automaton = SuffixAutomaton(words)
    ends, found = LastEnds(automaton), {}
    for i, state in enumerate(automaton.prefixes):
        for j, length in ends.access(state, i):
            period = i - j
            if length >= (min_exponent - 1) * period:
                found[j - length + 1, period] = i + 1
    return sorted((start, end - start, period) for (start, period), end in found.items() if end - start >= min_length)


def _stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def candidates(words: Words, min_length: int, min_exponent: int) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end) of disjoint stretches that between them hold every run whole.

    A run of length n and period q has n - q - size + 1 n-grams of `size` words in a row that occurred at most q
    words before.
    """
    size = min(max(min_length, min_exponent * q) - q for q in range(1, min_length + 1))
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    grams = ngrams(words.hashes, size)
    if not len(grams):
        return
    whole = text[: len(grams)] == text[size - 1 :]
    key = grams + mix(text[: len(grams)].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    distance = np.full(len(grams), len(text) + 1)
    distance[order[again + 1]] = order[again + 1] - order[again]
    distance[~whole] = len(text) + 1
    marked = distance <= len(text)
    while True:
        starts, ends = _stretches(marked)
        longest = (ends - starts + size - 1) // (min_exponent - 1)
        far = marked.copy()
        far[marked] = distance[marked] > np.repeat(longest, ends - starts)
        if not far.any():
            break
        marked &= ~far
    first = np.maximum(starts - longest, words.bounds[text[starts]]).tolist()
    held = None
    for a, b, i in sorted(zip(first, (ends + size - 1).tolist(), text[starts].tolist())):
        if held and held[0] == i and a <= held[2]:
            held = (i, held[1], max(b, held[2]))
            continue
        if held:
            yield held
        held = (i, a, b)
    if held:
        yield held


def text_runs(texts: list[bytes], min_length: int = 6, min_exponent: int = 4) -> list[list[Run]]:
    """The runs of each text's words."""
    words, runs = Words(texts), [[] for _ in texts]
    for i, a, b in candidates(words, min_length, min_exponent):
        numbers: dict[bytes, int] = {}
        spelled = words.data[words.starts[a] : words.ends[b - 1]].tobytes().split()
        shift = a - int(words.bounds[i])
        found = runs_of([numbers.setdefault(w, len(numbers)) for w in spelled], min_length, min_exponent)
        runs[i] += [(start + shift, length, period) for start, length, period in found]
    return runs


def collapse(text: bytes, runs: list[Run]) -> bytes:
    """The words joined by single spaces, without those that a run has after its first period."""
    words = text.split()
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def collapsed(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6, min_exponent: int = 4
) -> DataFrame:
    """One row per row of `docs`: its id, the `runs` of its words, and the text `collapsed` to one copy of each.

    `runs` lists structs of start (word number), length and period by start, then period. `min_exponent` is 3 or
    more. A text that is null, empty or white space has no runs and collapses to an empty one. Repeated rows are
    handled each on their own; other columns are not read.
    """
    if min_exponent < 3:
        raise ValueError("min_exponent must be 3 or more")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch], bytes_at_once: int = 1 << 18) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // bytes_at_once
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
            for first, last in zip(cuts, cuts[1:]):
                texts = batch.column(1).slice(first, last - first).to_pylist()
                runs = text_runs(texts, min_length, min_exponent)
                bounds = np.concatenate(([0], np.cumsum([len(r) for r in runs])))
                columns = np.array([x for r in runs for x in r], dtype=np.int64).reshape(-1, 3).T
                lists = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run))
                )
                texts = pa.array([collapse(t, r) for t, r in zip(texts, runs)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), lists, texts], ["id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(find, f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string")).withColumnRenamed("id", id_col)
