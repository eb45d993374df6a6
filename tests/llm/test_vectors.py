"""Near-duplicate vectors and components against brute force."""

import numpy as np
import pytest

pytest.importorskip("tripflow.llm.words")

from tripflow.llm.components import components
from tripflow.llm.vector_dedup import Index, nearest, similar_vectors


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 30)] + [(2, 1), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {1: 1, 2: 1}


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[:100] + rng.normal(size=(100, 16)) * 0.3
    x[200:220] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    found = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows_per_list=30).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert all(found[i] <= true[i] for i in range(300))
    assert sum(found[i] for i in range(300)) >= 0.9 * true.sum()
    assert [found[i] for i in range(900, 904)] == [0] * 4


def test_decoded_members_rate_as_table_lookups_do():
    x = np.random.default_rng(1).normal(size=(400, 11))
    index = Index.fit(x, lists=5, subspaces=4, margin=0.25)
    members = x[nearest(x, index.centres) == 2]
    codes = index.codes(members, 2)
    assert codes.shape == (4, len(members)) and codes.max() < 256
    expected = np.repeat((x @ index.centres[2])[:, None], len(members), axis=1)
    for part_of_x, part, code in zip(np.array_split(x, 4, axis=1), index.parts, codes):
        expected += (part_of_x @ part.T)[:, code]
    assert np.allclose(x @ index.decoded(2, codes).T, expected)


def test_repeated_ids_and_narrow_vectors(spark):
    """Fewer values than subspaces; equal vectors link with each other, those of one id across vectors do not."""
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [-1.0]), (4, None)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (4, 0, 4)]
