"""Near-duplicate embeddings by product quantisation.

A coarse codebook deals unit vectors to inverted lists; what a vector has beyond its list's centre is coded
in subspaces, one byte each. A vector looks into all lists that could hold one of its near copies, rates
their members as the codes have them, and takes the exact cosine of those near enough. A task decodes the
members of a list once, so that one matrix product rates them for many vectors.

Equal vectors are searched once. A long list is dealt out in blocks, and each block of queries meets each
block of members in a task of its own. A task sends on counts and one link for each vector, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.llm.components import components
from tripflow.llm.tables import read_table, written


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Up to k centres of x; a centre that loses all its rows stays where it was."""
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = nearest(x, centres)
        counts = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(counts)
        centres[filled] = np.add.reduceat(x[order], np.cumsum(counts[filled]) - counts[filled]) / counts[filled, None]
    return centres


@dataclass
class Index:
    """`centres` of the lists, and for each subspace the centres of what is left."""

    centres: np.ndarray
    parts: list[np.ndarray]
    margin: float

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, subspaces: int, margin: float, seed: int = 5) -> Index:
        rng = np.random.default_rng(seed)
        centres = k_means(x, lists, rng)
        rest = np.array_split(x - centres[nearest(x, centres)], subspaces, axis=1)
        return cls(centres, [k_means(part, 256, rng, rounds=4) for part in rest], margin)

    def codes(self, x: np.ndarray, own: int) -> np.ndarray:
        rest = np.array_split(x - self.centres[own], len(self.parts), axis=1)
        return np.stack([nearest(r, part) for r, part in zip(rest, self.parts)])

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of all lists whose centre is at most `margin` farther, squared, than the nearest."""
        far = (self.centres**2).sum(axis=1) - 2 * (x @ self.centres.T)
        return np.nonzero(far <= far.min(axis=1, keepdims=True) + self.margin)

    def decoded(self, own: int, codes: np.ndarray) -> np.ndarray:
        """The vectors of a list as their codes have them. Inner products with these rate its members."""
        return self.centres[own] + np.concatenate([part[code] for part, code in zip(self.parts, codes)], axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node that the links a, b lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    sample: int = 16_384,
    rows_per_list: int = 128,
    max_lists: int = 1024,
    subspaces: int = 8,
    margin: float = 0.25,
    slack: float = 0.25,
    block: int = 2048,
) -> DataFrame:
    """One row per row of `vectors`: its id, `n_links` (others with a cosine of at least `threshold`) and
    `component_id` (the smallest id reachable by links).

    Vectors that are null, empty or zero, or hold a null or a non-finite number, link with nothing. Shorter
    vectors count as if zeros followed. Codebooks are fitted on up to `sample` vectors; all are indexed.
    `margin` and `slack` trade time for recall; no link is below the threshold. Other columns are not read.
    """
    spark = vectors.sparkSession
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), values.alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    distinct = written(rows.where("v IS NOT NULL").groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("v"))).first()
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not n:
        return alone.withColumnRenamed("id", id_col)

    def unit(v: pd.Series) -> np.ndarray:
        out = np.zeros((len(v), width))
        for i, x in enumerate(v):
            out[i, : len(x)] = x
        out /= np.abs(out).max(axis=1, keepdims=True)
        return out / np.sqrt((out**2).sum(axis=1, keepdims=True))

    picked = distinct.orderBy(F.xxhash64("rep"), "rep").limit(sample).select("v").toPandas()["v"]
    lists = max(1, min(max_lists, n // rows_per_list))
    index = spark.sparkContext.broadcast(Index.fit(unit(picked), lists, subspaces, margin))

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 4096):
                some = part.iloc[at : at + 4096]
                x = unit(some["v"])
                row, own = index.value.probes(x)
                home = nearest(x, index.value.centres)
                data = np.array([r.tobytes() for r in x], dtype=object)
                every = np.arange(len(x))
                at_row = np.concatenate((every, row))
                yield pd.DataFrame(
                    {
                        "list": np.concatenate((home, own)).astype("int32"),
                        "asks": np.repeat([False, True], [len(x), len(row)]),
                        "rep": some["rep"].to_numpy()[at_row],
                        "copies": some["copies"].to_numpy()[at_row],
                        "x": data[at_row],
                    }
                )

    id_type = vectors.schema[id_col].dataType.simpleString()
    placed = written(distinct.mapInPandas(place, f"list int, asks boolean, rep {id_type}, copies long, x binary"), "vector-lists")
    # At most two counts for each list: how many blocks its members and its queries need.
    blocks = F.broadcast(
        placed.groupBy("list").agg(
            F.ceil(F.count_if(~F.col("asks")) / block).alias("member_blocks"), F.ceil(F.count_if("asks") / block).alias("query_blocks")
        )
    )
    own_block = lambda count: F.pmod(F.xxhash64("rep"), count)
    every_block = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)
    member, query = F.col("member_blocks"), F.col("query_blocks")
    dealt = (
        placed.join(blocks, "list")
        .where("member_blocks > 0 AND query_blocks > 0")
        .withColumn("member_block", F.explode(F.when(F.col("asks"), every_block(member)).otherwise(F.array(own_block(member)))))
        .withColumn("query_block", F.explode(F.when(F.col("asks"), F.array(own_block(query))).otherwise(every_block(query))))
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        reps, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
        order = np.argsort(reps, kind="stable")
        queries, members = order[asks[order]], order[~asks[order]]
        none = pd.DataFrame({"rep": reps[:0], "n": copies[:0], "root": reps[:0]})
        if not len(queries) or not len(members):
            return none
        x, own = _matrix(group["x"]), int(group["list"].iloc[0])
        coded = index.value.decoded(own, index.value.codes(x[members], own))
        a, b = [], []
        for at in range(0, len(queries), 256):
            some = queries[at : at + 256]
            near = np.flatnonzero(x[some] @ coded.T >= threshold - slack)  # much faster than nonzero on rows and columns
            q, m = np.divmod(near, len(members))
            for i in range(0, len(q), 1 << 16):
                qi, mi = some[q[i : i + (1 << 16)]], members[m[i : i + (1 << 16)]]
                linked = (np.einsum("ij,ij->i", x[qi], x[mi]) >= threshold) & (reps[qi] != reps[mi])
                a.append(qi[linked])
                b.append(mi[linked])
        a, b = np.concatenate(a or [queries[:0]]), np.concatenate(b or [queries[:0]])
        names, node = np.unique(reps, return_inverse=True)
        counts = np.bincount(node[a], weights=copies[b], minlength=len(names)).astype("int64")
        roots = _roots(node[a], node[b], len(names))
        kept = np.flatnonzero((counts > 0) | (roots != np.arange(len(names))))
        return pd.DataFrame({"rep": names[kept], "n": counts[kept], "root": names[roots[kept]]})

    found = written(
        dealt.groupBy("list", "member_block", "query_block").applyInPandas(search, f"rep {id_type}, n long, root {id_type}"), "vector-links"
    )
    groups = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("n").alias("others"))
    merged = (
        distinct.join(counts, "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    return rows.join(merged, "v", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    found = similar_vectors(read_table(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
