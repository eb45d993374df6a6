"""Text operators against plain Python versions. All texts are made up for the tests."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

pytest.importorskip("tripflow.llm.words")

from pyspark.sql import functions as F

from tripflow.llm import bpe_codec, exact_dedup, html_text, mixing, repeats, secrets, shingle_join, token_counts, toxicity
from tripflow.llm.byte_bpe import default_path, load

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, name string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    out = [None, "", "  \n", "one", "One", "ONE  two", "É É", "é É", "x" * 5000, " ".join(base), " ".join(base).upper()]
    for changes in (1, 2, 4, 8, 12):  # near copies, some of them beyond the threshold
        near = list(base)
        for _ in range(changes):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        out.append(" ".join(near))
    out += [" ".join([rng.choice(vocabulary) for _ in range(60)] + base[:50]) for _ in range(6)]
    return out + [" ".join(["again"] * 90), "token = abcdef123456 secret:ab <|endoftext|> it's 'll\n\n 12"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "x", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, no_docs):
    groups = {}
    for i, text in enumerate(texts()):
        groups.setdefault(lowered(text), []).append(i)
    for r in exact_dedup.exact_duplicates(docs, bucket_rows=2).collect():
        text = lowered(texts()[r.doc_id])
        own = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_directory_splits_only_full_buckets():
    assert exact_dedup.directory({0: 5, 1: 5, 2: 1}, bucket_rows=6, max_depth=2) == [0, 1, 2, 2]


def near_duplicate_groups(texts):
    """Size of each text's set of 5-word shingles and smallest index that links lead to, by comparing all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall(lowered(text))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    component = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in sets:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_near_duplicates(docs, no_docs):
    expected = near_duplicate_groups(texts())
    for share in (0.001, 0.3):  # the second makes many n-grams frequent, so pairs of them are keys
        found = shingle_join.ShingleJoin(docs, frequent_share=share).groups().collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert shingle_join.ShingleJoin(no_docs).groups().count() == 0


def test_large_group_of_near_copies(spark):
    """Most copies are too far from one another and only linked through others."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    copies = []
    for k in range(120):
        copy = list(base)
        for _ in range(k % 6):
            copy[rng.randrange(len(copy))] = f"v{rng.randrange(500)}"
        copies.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    for block in (1 << 14, 7):
        found = shingle_join.ShingleJoin(docs, block=block).groups().collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_duplicate_groups(copies)


def test_sets_of_one_passage_meet_once(spark):
    """Keys of near copies each lack another copy; their sets are not listed again under every key."""
    rows = [(key, name, 0, 9, 9) for key in range(1, 9) for name in range(10) if name != key]
    shared = spark.createDataFrame(rows + [(20, name, 0, 5, 4) for name in (0, 2, 3, 5)], "key long, name long, low long, high long, n long")
    lists = {}
    for r in shingle_join.ShingleJoin.long_lists(shared).collect():
        lists.setdefault(r.key, []).append(r.name)
    assert sorted(map(sorted, lists.values())) == [list(range(10)), [0, 2, 3, 5]]


def test_sizes_are_compared_before_bitmaps_are_sent(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(n))) for i, n in enumerate((24, 25, 44, 90))], "doc_id long, text string")
    join = shingle_join.ShingleJoin(docs)
    names = [r.name for r in join.sets.orderBy("size").collect()]
    pairs = spark.createDataFrame([(names[0], names[1]), (names[0], names[3])], "a long, b long")
    likely = join.likely(pairs)
    assert [tuple(r) for r in likely.collect()] == [(names[0], names[1])]
    # From the last join down: its other side has only pairs that are near in size.
    last, earlier, *_ = (line for line in likely._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line)
    assert "size" not in last and "least(size_a" in earlier
    # The same holds for the sets of one key: the third and fourth have no other near in size.
    listed = spark.createDataFrame([(1, name) for name in names], "key long, name long")
    groups = spark.createDataFrame([], "node long, component long")
    assert [r.name for r in join._by_key(listed, groups, join.sets.select("name", "bits")).collect()] == names[:2]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    words = [f"w{k}" for k in range(60)]
    one, other, third = " ".join(words), " ".join([*words, "x"]), " ".join(["y", *words, "x"])
    rows = [(5, one), (5, one), (5, other), (7, other), (7, third), (8, None), (8, "")]
    found = shingle_join.ShingleJoin(spark.createDataFrame(rows, "doc_id long, text string")).groups()
    assert sorted(map(tuple, found.collect())) == [(5, 56, 5), (5, 56, 5), (5, 57, 5), (7, 57, 5), (7, 58, 5), (8, 0, 8), (8, 0, 8)]
    # A text that only rows without an id have cannot be looked up, so it links with no other.
    found = shingle_join.ShingleJoin(spark.createDataFrame([(1, one), (None, other), (2, third)], "doc_id long, text string")).groups()
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, None: None, 2: 1}


def test_repeated_passages(docs, no_docs):
    lists = [WORD.findall(t or "") for t in texts()]
    runs = Counter(tuple(w[i : i + 35]) for w in lists for i in range(len(w) - 34))
    for rows in (1 << 16, 1):  # the second lengthens every prefix
        found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
        for i, words in enumerate(lists):
            gone = {k for a in range(len(words) - 34) if runs[tuple(words[a : a + 35])] > 1 for k in range(a, a + 35)}
            assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
            assert found[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert repeats.without_repeats(no_docs).count() == 0


def test_mix_meets_targets(docs, no_docs):
    rows = mixing.Mix(docs, block_words=4).taken().collect()
    assert len(rows) == len(texts())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
    assert all(r.taken <= 3 * r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.Mix(no_docs).taken().count() == 0


def test_mixed_texts_have_no_gaps(docs):
    mix = mixing.Mix(docs, block_words=4)
    taken = {r.id: r.taken for r in mix.taken().collect()}
    found = Counter()
    for r in mix.texts(docs).collect():
        assert r.text in texts()[r.doc_id]
        found[r.doc_id] += len(WORD.findall(r.text))
    assert found == Counter(taken)


def test_codec_gives_the_librarys_ids(docs, no_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_path())
    for r in bpe_codec.coded(docs, words=50).collect():
        text = texts()[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == text
    assert bpe_codec.coded(no_docs).count() == 0


def test_codec_holds_few_texts_at_a_time():
    texts = ["", *(f"{i} " * 2000 for i in range(2000)), "long " * 500_000, "é", ""]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    found = hashlib.sha256()
    tracemalloc.start()
    try:
        for part in bpe_codec._texts(iter([batch])):
            found.update("|".join([*part, ""]).encode())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.digest() == hashlib.sha256("|".join([*texts, ""]).encode()).digest()
    assert peak < 12e6 < batch.nbytes


def test_chunked_counts_are_those_of_whole_texts():
    bpe = load(default_path())
    for text in texts():
        whole = token_counts.count_tokens(text or "", bpe)
        assert token_counts.count_tokens(text or "", bpe, chunk=50, overlap=4) == whole


def test_secret_patterns(docs, no_docs):
    found = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in secrets.secret_spans(docs).collect()}
    assert found[len(texts()) - 1] == [("assign", 0, 20)]
    assert found[0] == []
    assert secrets.secret_spans(no_docs).count() == 0


def test_random_keys_of_all_encodings(spark):
    """The keys are random strings made up for the test."""
    rng = random.Random(7)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = ["0123456789ABCDEF", upper + "234567", "0123456789" + upper, "0123456789" + upper + upper.lower() + "+/"]
    ordinary = ["/".join(rng.choice(["data", "Report", "notes", "2024", "Index", "PAGES", "of-the"]) for _ in range(9)) for _ in range(400)]
    keys = ["".join(rng.choice(a) for _ in range(64)) for a in alphabets for _ in range(25)]
    rows = list(enumerate(f"see {run} there" for run in keys + ordinary))
    spans = {r.doc_id: r.spans for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k in range(len(alphabets)):
        assert sum([(s.start, s.end) for s in spans[i]] == [(4, 68)] for i in range(25 * k, 25 * k + 25)) >= 23
    assert not any(spans[i] for i in range(len(keys), len(rows)))


def test_toxicity_learns_words():
    rng = random.Random(1)
    plain = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(40)) for _ in range(300)]
    labels = [i % 3 == 0 for i in range(300)]
    rows = [t + (" vile words" if bad else "") for t, bad in zip(plain, labels)]
    network = toxicity.fitted(rows[:200], [int(x) for x in labels[:200]])
    scores = network.scores([*rows[200:], None, ""])
    assert [s >= 0.5 for s in scores[:-2]] == labels[200:]
    assert ((scores >= 0) & (scores <= 1)).all()


def test_main_text(spark):
    page = """<html><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp;
    B</h1><p>First <b>bo</b>ld<p>Second</article><div class="comments"><p>Nice!</p></div><footer>end</footer>"""
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.main_texts(pages).collect()} == {1: "A & B First bold Second", 2: "", 3: ""}


def test_main_text_is_the_whole_article(spark):
    body = "<p>" + "Long text. " * 30
    usual = f"<body><div class=top>Site</div><article><h1>Title</h1><p>Lead</p><div class=body>{body}</div></article>"
    table = f"<body><article><h1>Title</h1><p>Lead</p><table><tr><td>{body}</table><p>End</article>"
    elsewhere = f"<body><article><div class=body>Little</div></article><section><h1>Title</h1>{body}</section>"
    untagged = f"<body><div class=post><div class=title>Title</div><div class=body>{body}</div></div>"
    pages = [usual, usual, usual, usual, usual, table, elsewhere, untagged]
    rows = [(i, "http://a.example/", page) for i, page in enumerate(pages)] + [(8, "http://b.example/", table)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    long = ("Long text. " * 30).strip()
    whole = [f"Title Lead {long}"] * 5 + [f"Title Lead {long} End", f"Little Title {long}", f"Title {long}", f"Title Lead {long} End"]
    assert [r.text for r in found.orderBy("page_id").collect()] == whole


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>x</title><meta charset=utf-8><body><article><p>Whole text</article>",
        "<body><button>Go<article><p>Whole text</article><button>x</button>",
        "<body><select><article><p>Whole text</article>",
        "<body><svg/><article><p>Whole text</article><svg><text>x</text></svg>",
        '<body><div class="content has-sidebar"><p>Whole text</div><div class=sidebar>x</div>',
        '<body><div class="sidebar-layout"><p>Whole text</div>',
        '<body><article class="post no-comments"><p>Whole text</article><div class=comments><p>A much longer comment</div>',
        '<body><div class="ads-on"><article><p>Whole text</article></div><div class=related><article>x</article></div>',
        "<body><form id=page><div><p>Whole text</div></form>",
        "<body><nav><a href=/>x</a><article><p>Whole text</article>",
    ],
)
def test_odd_pages_keep_their_text(page):
    """The pages are made up, some of them with elements left open on purpose."""
    text = html_text.main_text(page, None)
    assert text.removeprefix("Go ").removeprefix("x ") == "Whole text"
