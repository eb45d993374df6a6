"""Periodic runs against brute force."""

import random

import pytest

from tripflow.llm.periodic_runs import collapse, collapsed, runs_of, text_runs


def brute_force(words, min_length, min_exponent):
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            end = j + q
            smaller = any(words[i : end - p] == words[i + p : end] for p in range(1, q))
            if end - i >= max(min_length, min_exponent * q) and not smaller:
                found[i, q] = end - i
            i = j + 1
    return [(start, length, q) for (start, q), length in sorted(found.items())]


def _sequences(n):
    rnd = random.Random(5)
    for _ in range(n):
        size, kinds = rnd.randint(0, 70), rnd.choice([1, 2, 3, 6])
        words = [rnd.randrange(kinds) for _ in range(size)]
        if words and rnd.random() < 0.7:
            a, p = rnd.randrange(size), rnd.randint(1, 8)
            b = rnd.randint(a, size)
            words = [words[min(size - 1, a + (i - a) % p)] if a <= i < b else w for i, w in enumerate(words)]
        yield words


@pytest.mark.parametrize("min_length,min_exponent", [(6, 4), (3, 3), (12, 5)])
def test_runs_equal_brute_force(min_length, min_exponent):
    texts, want = [], []
    for words in _sequences(1500):
        expected = brute_force(words, min_length, min_exponent)
        assert runs_of(words, min_length, min_exponent) == expected
        texts.append(b" \n".join(b"w%d" % w for w in words))
        want.append(expected)
    assert text_runs(texts, min_length, min_exponent) == want


def test_long_runs_take_little_time():
    assert runs_of([0] * 50_000) == [(0, 50_000, 1)]
    assert runs_of(list(range(5000)) * 9) == [(0, 45_000, 5000)]


def test_collapse_keeps_one_period():
    text = b"  so it is  no no no no no no\tend "
    assert text_runs([text]) == [[(3, 6, 1)]]
    assert collapse(text, [(3, 6, 1)]) == b"so it is no end"


def test_odd_rows_and_clashing_columns(spark):
    looped = "a b c " * 5
    rows = [(1, None, 0), (1, "", 0), (2, " \n ", 0), (3, looped, 0), (3, looped, 0), (None, "x y é", 0), (4, "w " * 300_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapsed(docs).collect()), key=str)
    want = [(1, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 15, 3)], "a b c"), (3, [(0, 15, 3)], "a b c")]
    assert got == sorted([*want, (None, [], "x y é"), (4, [(0, 300_000, 1)], "w")], key=str)
    assert collapsed(docs.limit(0)).count() == 0
