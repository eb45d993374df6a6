"""Readers' comments are never taken for the article, and odd markup costs little; the pages are made up."""

import tracemalloc

from tripflow.llm.html_text import main_text

STORY = "The ferry was late again on Monday, and the harbour master blamed the fog. " * 4
REMARK = "I have been saying this for years, and nobody at the harbour ever listens to me. " * 12


def test_long_comments_are_left_out():
    page = "<body><article><h1>Ferry</h1><p>{}</p></article>{}</body>"
    wanted = f"Ferry {STORY}".strip()
    for comments in (
        f'<article class="comment"><p>{REMARK}</p></article>',
        f'<section id="comments"><article><p>{REMARK}</p></article></section>',
        f'<ol class="commentlist"><li>{REMARK}</li><li>{REMARK}</li></ol>',
    ):
        assert main_text(page.format(STORY, comments), None) == wanted


def test_an_article_in_an_oddly_named_container_stays():
    assert main_text(f'<div class="comments enabled"><h1>Ferry</h1><p>{STORY}</p></div>', None) == f"Ferry {STORY}".strip()


def test_an_image_within_a_word():
    assert main_text(f"<p>{STORY}foo<img src=x>bar</p>", None).endswith("foobar")


def test_deep_unclosed_elements():
    tracemalloc.start()
    text = main_text("<div>word " * 20_000, None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text == " ".join(["word"] * 20_000) and peak < 200 << 20
