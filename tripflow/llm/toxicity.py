"""Toxicity of texts by a small convolutional network, trained in numpy.

A word is the sum of two hashed embeddings, of the whole word and of its first letters, so that inflected
forms share what was learned of their stem. Filters over one, two and three words slide over the whole text;
the highest response of each filter feeds a logistic output. Embeddings start from how much more often
toxic training texts hold a word, and are then trained with the filters.

The decision level is set for each language, on labelled texts the network was not trained on. A text's
language is told by its common words, never by a column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripflow.llm.tables import read_table
from tripflow.llm.words import Words, batches

_BITS, _DIMENSIONS, _FILTERS, _WIDTHS, _STEM_BYTES = 17, 8, 4, (1, 2, 3), 4
_NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Common words by language; a text with none of them has no known language.
COMMON_WORDS = {
    "en": "the of and to in is that it for with was",
    "de": "der die das und den von mit ist ein auf",
    "fr": "le les des et un une dans est pour qui",
    "es": "el los las y que del por con una para",
}


@dataclass
class Features:
    """Rows of the two embedding tables for the words of some texts, each text followed by three blanks."""

    word: np.ndarray
    stem: np.ndarray
    bounds: np.ndarray
    language: np.ndarray


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BITS)).astype(np.int64) + 1  # row 0 is the blank


def featurise(texts: Sequence[str | None]) -> Iterator[Features]:
    """Features of the texts, in order, some at a time."""
    lists = [w.split() for w in COMMON_WORDS.values()]
    common = [np.sort(Words([" ".join(words).encode()]).hashes) for words in lists]
    for _, part in batches(texts):
        words = Words(part, lower=True, gaps=_NOT_LETTER)
        sizes = np.diff(words.bounds)
        place = np.arange(len(words.hashes)) + 3 * np.repeat(np.arange(len(part)), sizes)
        out = np.zeros((2, len(place) + 3 * len(part)), dtype=np.int64)
        out[0, place], out[1, place] = _rows(words.hashes), _rows(words.prefixes(_STEM_BYTES))
        sums = np.zeros((len(common) + 1, len(words.hashes) + 1), dtype=np.int64)
        for i, known in enumerate(common):
            at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            np.cumsum(known[at] == words.hashes, out=sums[i + 1, 1:])
        counts = sums[:, words.bounds[1:]] - sums[:, words.bounds[:-1]]
        yield Features(out[0], out[1], words.bounds + 3 * np.arange(len(part) + 1), counts.argmax(axis=0))


class Network:
    """`words` and `stems` are embeddings, `filters[w]` the weights of width w, `levels` the raw output that
    counts as even odds in each language."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        rows = (1 << _BITS) + 1
        self.words = np.zeros((rows, _DIMENSIONS), dtype=np.float32)
        self.stems = np.zeros((rows, _DIMENSIONS), dtype=np.float32)
        self.filters = [rng.normal(0, 0.1, (w, _DIMENSIONS, _FILTERS)).astype(np.float32) for w in _WIDTHS]
        for weights in self.filters:
            weights[:, 0, :] += 1 / len(weights)
        self.output = np.full(_FILTERS * len(_WIDTHS), 1 / _FILTERS / len(_WIDTHS), dtype=np.float32)
        self.bias = 0.0
        self.levels = np.zeros(len(COMMON_WORDS) + 1)

    def start_from(self, texts: list[Features], toxic: np.ndarray, rng: np.random.Generator) -> None:
        """Embeddings of seen words: log-odds of toxic texts first, small random values after it."""
        for table, name in ((self.words, "word"), (self.stems, "stem")):
            counts = np.zeros((2, len(table)))
            for features, label in zip(texts, toxic):
                counts[int(label), np.unique(getattr(features, name))] += 1
            seen = counts.sum(axis=0)
            share = (counts + 0.5) / (np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]) + 1)
            table[:, 0] = np.log(share[1] / share[0]) * seen / (seen + 4) / 2
            table[seen > 0, 1:] = rng.normal(0, 0.05, (int((seen > 0).sum()), _DIMENSIONS - 1))
            table[seen == 0] = 0
            table[0] = 0

    def train(self, texts: list[Features], toxic: np.ndarray, epochs: int = 3, rate: float = 0.02, seed: int = 11) -> None:
        """One text a step; only each filter's best window has a gradient."""
        rng = np.random.default_rng(seed)
        self.start_from(texts, toxic, rng)
        for _ in range(epochs):
            for i in rng.permutation(len(texts)):
                word, stem = texts[i].word, texts[i].stem
                x = self.words[word] + self.stems[stem]
                best, pooled = [], []
                for weights in self.filters:
                    n = len(x) - len(weights) + 1
                    response = sum(x[k : k + n] @ weights[k] for k in range(len(weights)))
                    best.append(response.argmax(axis=0))
                    pooled.append(response.max(axis=0))
                pooled = np.concatenate(pooled)
                error = 1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - toxic[i]
                down = (error * self.output).reshape(len(_WIDTHS), _FILTERS)
                self.output -= rate * error * pooled
                self.bias -= rate * error
                for weights, at, slope in zip(self.filters, best, down):
                    for k in range(len(weights)):
                        step = rate * slope[:, None] * weights[k].T
                        weights[k] -= rate * (x[at + k] * slope[:, None]).T
                        for table, rows in ((self.words, word[at + k]), (self.stems, stem[at + k])):
                            np.subtract.at(table, rows[rows > 0], step[rows > 0])

    def raw(self, features: Features) -> np.ndarray:
        """Log-odds of each text, before its language's level."""
        x = self.words[features.word] + self.stems[features.stem]
        x = np.concatenate((x, np.zeros((max(_WIDTHS), _DIMENSIONS), dtype=np.float32)))
        starts, pooled = features.bounds[:-1], []
        for weights in self.filters:
            response = sum(x[k : len(features.word) + k] @ weights[k] for k in range(len(weights)))
            # Windows from the last two blanks on would reach into the next text.
            for last in (1, 2):
                response[features.bounds[1:] - last] = response[features.bounds[1:] - 3]
            pooled.append(np.maximum.reduceat(response, starts, axis=0))
        return np.concatenate(pooled, axis=1) @ self.output + self.bias

    def calibrate(self, raw: np.ndarray, language: np.ndarray, toxic: np.ndarray, least: int = 20) -> None:
        """Put each language's level where errors are fewest; one with under `least` texts of either label
        takes the level of all."""
        self.levels[:] = best_level(raw, toxic)
        for i in range(len(self.levels)):
            own = language == i
            if min((toxic[own] == 1).sum(), (toxic[own] == 0).sum()) >= least:
                self.levels[i] = best_level(raw[own], toxic[own])

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Toxicity from 0 to 1; 0.5 and more is toxic. A text without words has a low score of its own."""
        parts = [1 / (1 + np.exp(-(self.raw(f) - self.levels[f.language]).astype(float))) for f in featurise(texts)]
        return np.concatenate(parts) if parts else np.zeros(0)


def best_level(raw: np.ndarray, toxic: np.ndarray) -> float:
    """Middle of the widest gap among those that part the labels with the fewest errors."""
    order = np.argsort(raw)
    values, labels = raw[order], toxic[order]
    if labels.min(initial=1) == labels.max(initial=0):
        return 0.0
    errors = np.cumsum(labels)[:-1] + (labels == 0).sum() - np.cumsum(labels == 0)[:-1]
    gaps = np.where(errors == errors.min(), np.diff(values), -1)
    at = int(gaps.argmax())
    return float(values[at] + values[at + 1]) / 2


def fitted(texts: Sequence[str | None], toxic: Sequence[int], calibration_share: int = 4) -> Network:
    """A network trained on the texts but for one in `calibration_share`, which set the levels."""
    toxic = np.asarray(toxic)
    features = [f for text in texts for f in featurise([text])]
    network = Network()
    if len(features) == 0:
        return network
    held = np.zeros(len(toxic), dtype=bool)
    for label in (0, 1):  # one in so many of either label
        held[np.flatnonzero(toxic == label)[::calibration_share]] = True
    train = np.flatnonzero(~held) if (~held).any() else np.arange(len(toxic))
    network.train([features[i] for i in train], toxic[train])
    tested = [features[i] for i in np.flatnonzero(held)]
    network.calibrate(
        np.concatenate([network.raw(f) for f in tested]), np.concatenate([f.language for f in tested]), toxic[held]
    )
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, may_learn: Column, per_label: int) -> pd.DataFrame:
    """Text and label of up to `per_label` toxic and as many other texts, chosen by a hash of their id."""
    usable = labels.where(may_learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    pick = F.xxhash64("doc_id", F.lit("toxicity"))
    chosen = [usable.where(F.col("toxic") == label).orderBy(pick, "doc_id").limit(per_label) for label in (0, 1)]
    ids = F.broadcast(chosen[0].unionAll(chosen[1]))
    sample = docs.select("doc_id", "text", pick.alias("pick")).join(ids, "doc_id").toPandas()
    return sample.sort_values(["pick", "doc_id"], ignore_index=True)


def with_toxicity(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """`docs` with `toxicity` from 0 to 1. Null counts as empty; other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def toxicity(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn("toxicity", toxicity(F.col(text_col)))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of ids whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learned(spark: SparkSession, base_dir: str, per_label: int = 3000) -> Network:
    """A network trained on a sample of the labelled documents, at most `per_label` of either label."""
    tables = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    sample = labelled_sample(*tables, ~held_out(), per_label)
    return fitted(sample["text"].tolist(), sample["toxic"].to_numpy())


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, learned(spark, base_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
