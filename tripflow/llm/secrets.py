"""Secrets in texts: known patterns, and strings that pass for random.

Patterns find assignments of passwords and keys, access key ids and long hexadecimal strings. Beyond these,
every long run of key characters goes through a battery of tests. Its encoding is inferred from its
characters; it stays if it uses that alphabet evenly (chi-squared), crosses the alphabet's middle as often
as random text (runs test) and shows no tie between neighbours (serial correlation). What is left must also
be surprising as ordinary text: its chance there is bounded by the likelihood ratio of random to ordinary
characters, and false discoveries are held at `fdr` among all runs of about the same length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripflow.llm.tables import read_table, written

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
_PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}", "random": r"[A-Za-z0-9+/_-]{20,}={0,2}"}
_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-="
_SPAN = "array<struct<start:int,kind:int,end:int,word:string>>"
_DIGITS, _LOWER, _UPPER = _ALPHABET[:10], _ALPHABET[10:36], _ALPHABET[36:62]
#: The characters of each encoding in their order, narrowest first. A run has the first that holds all of its
#: characters, else the last, which may also be written with _ and - and end in =.
_ENCODINGS = (
    _DIGITS,
    _DIGITS + _LOWER[:6],
    _DIGITS + _UPPER[:6],
    _LOWER,
    _UPPER,
    _LOWER + "234567",
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _ALPHABET[:64],
)
#: For each encoding, the place in it of every character of _ALPHABET. Those that it lacks follow its own.
_PLACES = [[i + 1 for i in map((e + "".join(c for c in _ALPHABET if c not in e)).index, _ALPHABET)] for e in _ENCODINGS]
_MAX_Z = 3.3


def _spans(text: Column, kind: str) -> Column:
    """Matches of a kind with their places in code points, from the lengths of what lies between them."""
    pattern = F.lit(_PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(1)) if kind == "assign" else found
    steps = F.arrays_zip(F.split(text, _PATTERNS[kind], -1).alias("gap"), found.alias("match"), value.alias("value"))
    start = lambda all_, step: all_["at"] + F.length(step["gap"])

    def add(all_: Column, step: Column) -> Column:
        end = start(all_, step) + F.length(step["match"])
        word = step["match"] if kind == "random" else F.lit("")
        span = F.struct(start(all_, step).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), word.alias("word"))
        counts = F.length(step["value"]) >= 6
        return F.struct(
            F.coalesce(end, all_["at"]).alias("at"),
            F.when(counts, F.concat(all_["spans"], F.array(span).cast(_SPAN))).otherwise(all_["spans"]).alias("spans"),
        )

    none = F.array().cast(_SPAN)
    listed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda all_: all_["spans"])
    return F.when(text.rlike(_PATTERNS[kind]), listed).otherwise(none)


def _tested(run: Column) -> Column:
    """A run's place, character codes (places in _ALPHABET) and encoding, counted from 1."""
    codes = F.transform(F.split(run["word"], ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    encoding = F.lit(len(_ENCODINGS))
    for i in range(len(_ENCODINGS) - 1, 0, -1):
        encoding = F.when(run["word"].rlike(f"^[{_ENCODINGS[i - 1]}]+$"), i).otherwise(encoding)
    return F.struct(
        run["start"].alias("start"), run["end"].alias("end"), F.filter(codes, lambda c: c > 0).alias("codes"),
        encoding.alias("encoding"), F.size(codes).cast("double").alias("n"),
    )


def _battery(run: Column) -> Column:
    """Whether none of the three tests tells the run from random text."""
    codes, n, none = run["codes"], run["n"], F.lit(0.0)
    size = F.element_at(F.lit([len(e) for e in _ENCODINGS]), run["encoding"])
    places = F.transform(codes, lambda c: F.element_at(F.element_at(F.lit(_PLACES), run["encoding"]), c))
    squares = F.aggregate(
        F.array_distinct(codes), none, lambda s, c: s + F.pow(F.size(F.filter(codes, lambda d: d == c)).cast("double"), F.lit(2.0))
    )
    uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2.0 * (size - 1) * (n - 1) / n)
    middle = 1 + size / 2
    pairs = F.arrays_zip(F.slice(places, 1, F.size(codes) - 1).alias("a"), F.slice(places, 2, F.size(codes) - 1).alias("b"))
    crossings = F.aggregate(pairs, none, lambda s, p: s + F.when((p["a"] < middle) != (p["b"] < middle), 1.0).otherwise(0.0))
    runs = (crossings - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    centre, variance = (size + 1) / 2, (size * size - 1) / 12
    products = F.aggregate(pairs, none, lambda s, p: s + (p["a"] - centre) * (p["b"] - centre))
    serial = products / (variance * F.sqrt(n - 1))
    return (uniform < _MAX_Z) & (F.abs(runs) < _MAX_Z) & (F.abs(serial) < _MAX_Z)


def _surprise(run: Column, shares: Column, evens: Column) -> Column:
    """Tenths of -log10 of the most that the run's chance as ordinary text can be; 0 if the tests fail.

    `shares` has the log10 share of each character in all runs, and `evens` that of each encoding's mean
    character, so that ordinary text is seen in the run's own alphabet.
    """
    even = F.element_at(evens, run["encoding"])
    ratio = F.aggregate(run["codes"], F.lit(0.0), lambda s, c: s + even - F.element_at(shares, c))
    return F.when(_battery(run), F.greatest(F.floor(ratio * 10), F.lit(0))).otherwise(0).cast("int")


def _length_class(length: Column) -> Column:
    return F.floor(F.log2(length) * 2).cast("int")


def secret_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fdr: float = 0.01
) -> DataFrame:
    """One row per row of `docs`: its id and `spans`, structs of start, kind, end (exclusive) in code points.

    `kind` is a place in KINDS. A null text counts as empty and has no spans; repeated rows are each searched;
    other columns are not read. Spans of the patterns always stay; random runs that overlap one are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.concat(*(_spans(text, kind) for kind in KINDS[:3])).alias("base"),
            F.transform(_spans(text, "random"), _tested).alias("runs"),
        ),
        "secret-candidates",
    )
    codes = found.select(F.explode(F.flatten("runs.codes")).alias("code")).groupBy("code").count().collect()
    counts = {r["code"]: r["count"] for r in codes}
    total = sum(counts.values()) + len(_ALPHABET)
    share = [(counts.get(i + 1, 0) + 1) / total for i in range(len(_ALPHABET))]
    shares = F.lit([math.log10(x) for x in share])
    evens = F.lit([math.log10(sum(share[_ALPHABET.index(c)] for c in e) / len(e)) for e in _ENCODINGS])
    scored = written(
        found.select(
            "id",
            "base",
            F.transform(
                "runs",
                lambda r: F.struct(
                    r["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), r["end"].alias("end"),
                    _surprise(r, shares, evens).alias("surprise"), _length_class(r["n"]).alias("length"),
                ),
            ).alias("runs"),
        ),
        "secret-scores",
    )
    least = discovery_levels(scored.select(F.explode("runs").alias("run")).groupBy("run.length", "run.surprise").count(), fdr)
    levels = F.array(*(F.lit(least.get(i, 1 << 30)) for i in range(max([0, *least]) + 1)))
    apart = lambda run, base: ~F.exists(base, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
    bare = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    random = F.filter("runs", lambda r: (r["surprise"] >= F.get(levels, r["length"])) & apart(r, F.col("base")))
    return scored.select(
        F.col("id").alias(id_col), F.array_sort(F.concat(F.transform("base", bare), F.transform(random, bare))).alias("spans")
    )


def discovery_levels(histogram: DataFrame, fdr: float) -> dict[int, int]:
    """For each length class, the least surprise that keeps false discoveries at `fdr` (Benjamini-Hochberg).

    `histogram` counts runs by length class and surprise, so it has some thousand rows whatever the corpus.
    """
    by_length: dict[int, dict[int, int]] = {}
    for r in histogram.collect():
        by_length.setdefault(r["length"], {})[r["surprise"]] = r["count"]
    levels = {}
    for length, counts in by_length.items():
        everything, above = sum(counts.values()), 0
        for surprise in sorted(counts, reverse=True):
            above += counts[surprise]
            if surprise > 0 and 10 ** (-surprise / 10) <= fdr * above / everything:
                levels[length] = surprise
    return levels


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of secrets by pattern in every document, a digest of their places, and the places of all spans."""
    spans = F.col("spans")
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda some: F.array_join(
        F.transform(some, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )
    n = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return secret_spans(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        *(n(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] < KINDS.index("random"))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
