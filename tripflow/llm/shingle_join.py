"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word n-grams.

Texts with equal n-gram sets are one set from the start. All n-grams are ordered alike, rare ones first and
frequent ones last. Two sets as similar as asked share an n-gram among the first few of each, so every set
is listed under its rare n-grams there. A set that has frequent n-grams so early is made of little else; for
these the prefix is extended and each two frequent n-grams that follow one another are a key together. Two
similar sets differ in fewer places than the extended prefix has gaps, so they share such a pair.

Sets that share a key are candidates. Sizes and bitmaps rule out most, the texts themselves decide. To keep
a large group of copies from being compared pair by pair, each set first meets two others of each of its
keys. Under keys of more than three sets, those still apart then meet the one most like them. Where that leaves
likely pairs apart, the n-grams themselves are brought together by key, and only links that join two groups come
out. A key with very many sets is dealt in blocks, each two of them to a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripflow.llm.components import components
from tripflow.llm.tables import in_few_files, read_table, written
from tripflow.llm.words import Words, batches, mix, ngrams, slices

_COUNTERS = 1 << 20
_GRAMS_AT_ONCE = 1 << 21


def shingle_sets(texts: Sequence[str | None], n: int = 5) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams of lower-case words; all words as one if they are fewer."""
    for _, part in batches(texts):
        words = Words(part, lower=True)
        grams = ngrams(words.hashes, n)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            else:
                yield ngrams(words.hashes[a:b], b - a) if b > a else grams[:0]


def set_name(grams: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def bitmap(grams: np.ndarray) -> bytes:
    """One bit for the parity of each part of the n-grams: two sets differ in at least as many n-grams as bits.

    It has a power of two of bits, at least 256 and 1.5 for each n-gram: unlike sets differ in nearly half of
    them, similar ones in far fewer. XOR of its halves gives half the bits.
    """
    bits = max(256, 1 << (3 * len(grams) // 2).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def prefix_keys(grams: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set for a similarity of `percent`: rare n-grams of the prefix, or pairs of frequent ones."""
    size = len(grams)
    spare = size - -(-percent * size // 100)  # n-grams that a similar set may lack
    if len(frequent):
        is_frequent = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
        rare, often = grams[~is_frequent], grams[is_frequent]
    else:
        rare, often = grams, grams[:0]
    keys = rare[: spare + 1]
    if len(rare) <= spare:
        # A similar set has up to size * 100 / percent n-grams, which bounds those that only one of both has.
        apart = (100 - percent) * (size + 100 * size // percent) // (100 + percent)
        chain = often[: apart + spare + 2]
        keys = np.concatenate((keys, mix(chain[:-1] * np.uint64(0x9E3779B97F4A7C15) + chain[1:])))
    return keys


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def whole_groups(parts: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames sorted by `columns`, cut anew so that no group lies in two of them."""
    rest = None
    for p in parts:
        p = p if rest is None else pd.concat((rest, p), ignore_index=True)
        last = int(p[columns].ne(p[columns].iloc[-1]).any(axis=1).sum()) if len(p) else 0
        rest = p.iloc[last:]
        if last:
            yield p.iloc[:last]
    if rest is not None and len(rest):
        yield rest


def _best(side: np.ndarray, leeway: np.ndarray) -> np.ndarray:
    """Position of the highest leeway of each value of `side`."""
    order = np.lexsort((-leeway, side))
    return order[np.append(True, np.diff(side[order]) != 0)[: len(order)]]


class Bitmaps:
    """Bitmaps of many sets, by length, each also at half its length."""

    def __init__(self, column: Sequence[bytes], size: np.ndarray):
        self.size, self.length = size, np.fromiter(map(len, column), dtype=np.int64, count=len(column))
        self.row = np.zeros(len(column), dtype=np.int64)
        self.full, self.half = {}, {}
        for length in np.unique(self.length).tolist():
            own = np.flatnonzero(self.length == length)
            self.row[own] = np.arange(len(own))
            self.full[length] = bits = np.frombuffer(b"".join(column[i] for i in own), dtype=np.uint64).reshape(len(own), -1)
            self.half[length] = bits[:, : bits.shape[1] // 2] ^ bits[:, bits.shape[1] // 2 :]

    def leeway(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Higher for sets that are more alike. Negative only for sets that differ in more n-grams than similar
        ones of their sizes can; sets i may not be larger than sets j."""
        out = np.zeros(len(j), dtype=np.int64)
        for length in self.full:
            for longer, of_j in ((length, self.full), (2 * length, self.half)):
                at = np.flatnonzero((self.length[i] == length) & (self.length[j] == longer))
                for part in np.array_split(at, len(at) * length // (1 << 24) + 1) if len(at) else ():
                    differ = np.bitwise_count(self.full[length][self.row[i[part]]] ^ of_j[longer][self.row[j[part]]]).sum(axis=1, dtype=np.int64)
                    out[part] = (100 - percent) * (self.size[i[part]] + self.size[j[part]]) - (100 + percent) * differ
        return out


@contextmanager
def bloom_filters(spark: SparkSession) -> Iterator[None]:
    """Let Spark filter one side of a shuffled join by a Bloom filter of the other, whatever their sizes."""
    settings = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1TB"}
    names = {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in settings.items()}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


#: Rows alike in these are compared with each other.
_MEETING = ["key", "p", "q"]


def likely_pairs(p: pd.DataFrame, meeting: np.ndarray, bitmaps: Bitmaps, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows i and j > i that meet, are of different groups and may be similar, with their leeway.

    All pairs of a row i come at once, and about a million are looked at at a time."""
    own, size, block = (p[c].to_numpy() for c in ("own", "size", "block"))
    across = (p["p"] != p["q"]).to_numpy()
    # Rows are in order of size, so those near enough in size follow at once.
    place, every = meeting << 40, np.arange(len(p))
    counts = np.searchsorted(place + size, place + 100 * size // percent, "right") - every - 1
    start, sums = 0, np.cumsum(counts)
    while start < len(p):
        before = sums[start] - counts[start]
        end = max(start + 1, int(np.searchsorted(sums, before + (1 << 20), "right")))
        some = counts[start:end]
        i = np.repeat(every[start:end], some)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(some) - some, some)
        apart = (own[i] != own[j]) & ~(across[i] & (block[i] == block[j]))
        i, j = i[apart], j[apart]
        leeway = bitmaps.leeway(i, j, percent)
        yield tuple(x[leeway >= 0] for x in (i, j, leeway))
        start = end


class ShingleJoin:
    """`groups` has the result; the other methods are its steps."""

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80, frequent_share: float = 0.001, block: int = 1 << 14):
        self.n, self.percent, self.id_col, self.block = n, percent, id_col, block
        self.docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        self.id_type = docs.schema[id_col].dataType.simpleString()
        rows = written(self._sets(frequent_share), "shingle-sets")
        #: Each row's set, with the hash of its text.
        self.rows = rows.where("seen IS NULL").select("id", "text_key", "name", "size")
        sets = rows.where("seen IS NULL AND size > 0").groupBy("name").agg(
            F.first("size").alias("size"), F.first("bits").alias("bits"), F.min(F.struct("id", "text_key")).alias("row")
        )
        self.sets = written(in_few_files(sets), "distinct-sets")
        # A set has some hundred n-grams, so at most some hundred over `frequent_share` can be this frequent.
        least = frequent_share * self.sets.count()
        often = rows.where("seen IS NOT NULL").groupBy("name").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= least)
        self.frequent = np.sort(often.select("name").toPandas()["name"].to_numpy(dtype=np.int64).view(np.uint64))

    def _sets(self, frequent_share: float) -> DataFrame:
        """A row for each text, and one with `seen` for each n-gram that many sets of a batch have."""
        n = self.n

        names = ["id", "text_key", "name", "size", "bits", "seen"]

        def frequent(sets: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
            least = max(2, frequent_share * len(sets))
            grams = np.concatenate(sets)
            counter = (grams & np.uint64(_COUNTERS - 1)).astype(np.int32)
            grams = grams[(np.bincount(counter, minlength=_COUNTERS) >= least)[counter]]
            grams, seen = np.unique(grams, return_counts=True)
            often = seen >= least
            none = [pa.nulls(int(often.sum()), t) for t in (id_type, pa.int64(), pa.int64(), pa.binary())]
            return pa.RecordBatch.from_arrays([*none[:2], pa.array(grams[often].view(np.int64)), *none[2:], pa.array(seen[often], pa.int64())], names)

        def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                known, sets, held = set(), [], 0
                for rows in slices(part.column(2)):
                    some = part.slice(rows.start, rows.stop - rows.start)
                    found = list(shingle_sets(some.column(2).to_pylist(), n))
                    name = [set_name(grams) for grams in found]
                    size, bits = pa.array([len(g) for g in found], pa.int64()), pa.array([bitmap(g) for g in found], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [some.column(0), some.column(1), pa.array(name, pa.int64()), size, bits, pa.nulls(len(found), pa.int64())], names
                    )
                    for k, grams in zip(name, found):
                        if k not in known:
                            known.add(k)
                            sets.append(grams)
                            held += len(grams)
                    if held > _GRAMS_AT_ONCE:
                        yield frequent(sets, part.column(0).type)
                        sets, held = [], 0
                if sets:
                    yield frequent(sets, part.column(0).type)

        keyed = self.docs.select("id", F.xxhash64("text").alias("text_key"), "text")
        return keyed.mapInArrow(describe, f"id {self.id_type}, text_key long, name long, size long, bits binary, seen long")

    def shared_keys(self) -> DataFrame:
        """(key, name, low, high, n): sets under keys that others have too, with the key's first and last set and
        how many it has."""
        n, percent = self.n, self.percent
        frequent = self.docs.sparkSession.sparkContext.broadcast(self.frequent)

        def keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, rows in ((p, r) for p in parts for r in slices(p.column(0))):
                done, key, size = {}, [], []
                for grams in shingle_sets(part.column(0)[rows.start : rows.stop].to_pylist(), n):
                    if len(grams) and (name := set_name(grams)) not in done:
                        done[name] = True
                        key.append(prefix_keys(grams, frequent.value, percent))
                        size.append(len(key[-1]))
                if key:
                    names = np.repeat(np.array(list(done), dtype=np.int64), size)
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(key).view(np.int64)), pa.array(names)], ["key", "name"])

        listed = self.docs.select("text").mapInArrow(keys, "key long, name long")
        of_key = Window.partitionBy("key")
        shared = listed.select("key", "name", F.min("name").over(of_key).alias("low"), F.max("name").over(of_key).alias("high")).where("low != high")
        return shared.distinct().withColumn("n", F.count("*").over(of_key))

    def likely(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that sizes and bitmaps leave."""
        percent = self.percent
        side = lambda x: self.sets.select(F.col("name").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}"))
        fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent

        def rule_out(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for p in parts:
                bitmaps = Bitmaps([*p["bits_a"], *p["bits_b"]], np.concatenate((p["size_a"], p["size_b"])))
                a, b = np.arange(len(p)), np.arange(len(p)) + len(p)
                swap = bitmaps.size[a] > bitmaps.size[b]
                yield p.loc[bitmaps.leeway(np.where(swap, b, a), np.where(swap, a, b), percent) >= 0, ["a", "b"]]

        # Sizes rule out most pairs, so the first join brings no bitmaps.
        near = pairs.join(side("a").drop("bits_a"), "a").join(side("b"), "b").where(fits).drop("size_a")
        return near.join(side("a"), "a").mapInPandas(rule_out, "a long, b long")

    def texts(self, names: DataFrame) -> DataFrame:
        """(name, text): a text of each of the named sets."""
        # As these are written, Spark knows before it plans the join whether they are few enough to send to the
        # texts. If not, it sends Bloom filters of at most 8 MB and shuffles the texts that pass.
        needed = names.distinct().join(self.sets, "name").select("name", "size", "row.id", "row.text_key")
        needed = written(in_few_files(needed), "candidate-rows")
        with bloom_filters(needed.sparkSession):
            texts = (
                self.docs.withColumn("text_key", F.xxhash64("text"))
                .join(needed.where("size > 0"), ["id", "text_key"])  # Spark makes filters of filtered tables only
                .dropDuplicates(["id", "text_key", "name"])  # one for each name, and found where the join has them
                .select("name", "text")
            )
            return written(in_few_files(texts), "candidate-texts")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs whose texts are similar."""
        n, percent = self.n, self.percent
        texts = self.texts(pairs.select(F.explode(F.array("a", "b")).alias("name")))

        def decide(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, rows in ((p, r) for p in parts for r in slices(p.column(2))):
                a, b, text_a, text_b = (c[rows.start : rows.stop].to_pylist() for c in part.columns)
                texts = dict(zip(a, text_a)) | dict(zip(b, text_b))
                grams = dict(zip(texts, shingle_sets(list(texts.values()), n)))
                similar = pa.array([_similar(grams[x], grams[y], percent) for x, y in zip(a, b)])
                yield part.select(["a", "b"])[rows.start : rows.stop].filter(similar)

        side = lambda x: texts.select(F.col("name").alias(x), F.col("text").alias(f"text_{x}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return both.select("a", "b", "text_a", "text_b").mapInArrow(decide, "a long, b long")

    @staticmethod
    def long_lists(shared: DataFrame) -> DataFrame:
        """(key, name) of those keys of `shared` that have more than three sets: of fewer, all pairs have met.

        Keys with the same first and last set become one, with the sets of all. They mostly come from one passage
        and have much the same sets, which then meet once and not again under every key."""
        return shared.where("n > 3").select(F.xxhash64("low", "high").alias("key"), "name").distinct()

    def _by_key(self, listed: DataFrame, groups: DataFrame, per_set: DataFrame) -> DataFrame:
        """Rows (key, p, q, block, name, own, size and the columns of `per_set`) of keys whose sets are not yet of
        one group, together and in order of size for each (key, p, q).

        The sets of a key are numbered by size and cut into blocks. Blocks p and q of a key meet once. Sets whose
        neighbours in order of size are too small and too large to be similar are left out."""
        sets = self.sets.select("name", "size").join(groups.withColumnRenamed("node", "name"), "name", "left")
        placed = listed.join(sets, "name").select("key", "name", "size", F.coalesce("component", "name").alias("own"))
        of_key = Window.partitionBy("key")
        mixed = placed.withColumns({"first": F.min("own").over(of_key), "last": F.max("own").over(of_key), "n": F.count("*").over(of_key)})
        rows = mixed.where("first != last")
        by_size = of_key.orderBy("size", "name")
        place = F.row_number().over(by_size) - 1
        rows = rows.withColumns({"block": F.floor(place / self.block).cast("int"), "below": F.lag("size").over(by_size), "above": F.lead("size").over(by_size)})
        rows = rows.where(f"100 * below >= {self.percent} * size OR 100 * size >= {self.percent} * above")
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / self.block).cast("int"))))
        rows = rows.select("key", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "block", "name", "own", "size")
        return rows.join(per_set, "name").repartition("key", "p", "q").sortWithinPartitions("key", "p", "q", "size", "name")

    def nearest(self, listed: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs (a, b) of each set under each key and the likeliest partner in another group, `left_out` false.

        A key that has other likely pairs is named by a row with `left_out` true and the key as a and b."""
        percent = self.percent

        def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for p in whole_groups(parts, _MEETING):
                meeting, key, name = p.groupby(_MEETING, sort=False).ngroup().to_numpy(), p["key"].to_numpy(), p["name"].to_numpy()
                likely, kept = np.zeros(meeting[-1] + 1, dtype=np.int64), []
                best, partner = np.full(len(p), -1), np.full(len(p), -1)
                for i, j, leeway in likely_pairs(p, meeting, Bitmaps(p["bits"].tolist(), p["size"].to_numpy()), percent):
                    likely += np.bincount(meeting[i], minlength=len(likely))
                    of_i, of_j = _best(i, leeway), _best(j, leeway)
                    kept.append(np.stack((i[of_i], j[of_i]), axis=1))
                    of_j = of_j[leeway[of_j] > best[j[of_j]]]
                    best[j[of_j]], partner[j[of_j]] = leeway[of_j], i[of_j]
                met = np.flatnonzero(partner >= 0)
                pairs = np.unique(np.concatenate((*kept, np.stack((partner[met], met), axis=1))), axis=0)
                names = np.sort(name[pairs], axis=1)
                yield pd.DataFrame(names, columns=["a", "b"]).assign(left_out=False)
                more = likely > np.bincount(meeting[pairs[:, 0]], minlength=len(likely))
                keys = np.unique(key[more[meeting]])
                yield pd.DataFrame({"a": keys, "b": keys, "left_out": True})

        rows = self._by_key(listed, groups, self.sets.select("name", "bits"))
        return rows.mapInPandas(compare, "a long, b long, left_out boolean").distinct()

    def joining_links(self, listed: DataFrame, groups: DataFrame) -> DataFrame:
        """Links (a, b) of sets that share a key: enough to join all groups that such links join."""
        n, percent = self.n, self.percent

        def grams(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, rows in ((p, r) for p in parts for r in slices(p.column(1))):
                sets = [g.tobytes() for g in shingle_sets(part.column(1)[rows.start : rows.stop].to_pylist(), n)]
                yield pa.RecordBatch.from_arrays([part.column(0)[rows.start : rows.stop], pa.array(sets, pa.binary())], ["name", "grams"])

        def join(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for p in whole_groups(parts, _MEETING):
                meeting, name, own = p.groupby(_MEETING, sort=False).ngroup().to_numpy(), p["name"].to_numpy(), p["own"].tolist()
                sets = [np.frombuffer(g, dtype=np.uint64) for g in p["grams"]]
                above: dict[int, int] = {}
                links = []

                def group(x: int) -> int:
                    while (up := above.get(x, x)) != x:
                        above[x] = x = above.get(up, up)
                    return x

                for i, j, leeway in likely_pairs(p, meeting, Bitmaps([bitmap(g) for g in sets], p["size"].to_numpy()), percent):
                    order = np.argsort(-leeway, kind="stable")
                    for x, y in zip(i[order].tolist(), j[order].tolist()):
                        of_x, of_y = group(own[x]), group(own[y])
                        if of_x != of_y and _similar(sets[x], sets[y], percent):
                            above[of_x] = of_y
                            links.append((name[x], name[y]))
                yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

        open_sets = listed.select("name").distinct()
        texts = self.texts(open_sets).select("name", "text")
        sets = written(texts.mapInArrow(grams, "name long, grams binary"), "candidate-sets")
        return self._by_key(listed, groups, sets).mapInPandas(join, "a long, b long")

    def groups(self) -> DataFrame:
        """One row per row of the documents: its id, `n_shingles` and `component_id`, the smallest id of all
        that links lead to. Texts without words, nulls among them, are on their own."""
        shared = written(self.shared_keys(), "shared-keys")
        met = shared.select("name", F.explode(F.array("low", "high")).alias("other")).where("name != other")
        first = met.select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct()
        links = written(self.links(written(self.likely(first), "pairs")), "links")
        found = components(links)
        unmet = shared.where("name != low AND name != high")  # a key's first and last set have met all its others
        listed = written(in_few_files(self.long_lists(unmet)), "long-lists")
        grouped = lambda links: components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(links))
        pairs = written(in_few_files(self.nearest(listed, found)), "pairs")
        found = grouped(self.links(pairs.where("NOT left_out").select("a", "b")))
        listed = written(listed.join(pairs.where("left_out").select(F.col("a").alias("key")), "key", "left_semi"), "open-lists")
        if not listed.isEmpty():
            found = grouped(self.joining_links(listed, found))
        named = self.rows.join(found.withColumnRenamed("node", "name"), "name", "left").select(
            "id", "size", F.when(F.col("size") > 0, F.coalesce("component", "name")).alias("own")
        )
        least = named.where("own IS NOT NULL").groupBy("own").agg(F.min("id").alias("component_id"))
        return named.join(least, "own", "left").select(
            F.col("id").alias(self.id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
        )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at five words and a similarity of 0.8."""
    return ShingleJoin(read_table(spark, base_dir, "documents")).groups()
