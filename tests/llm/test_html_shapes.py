"""Main texts of pages with unusual structure; all pages are made up."""

import time

import pytest

from slicewise.llm.html_text import main_text

STORY = "The story goes on for a good while and says what happened."


@pytest.mark.parametrize("name", ["comment-list", "commentlist", "cookie-banner", "sidebar-left", "related-posts"])
def test_named_blocks_in_the_article_go(name):
    assert main_text(f"<main><p>{STORY}</p><div class='{name}'><p>Other</p></div></main>") == STORY
    assert main_text(f"<main><div class='has-sidebar'><p>{STORY}</p></div></main>") == STORY


def test_a_teaser_does_not_replace_the_text():
    assert STORY in main_text(f"<div><p>{STORY}</p></div><article>Read more</article>")
    assert main_text(f"<div>Home</div><article>{STORY}</article>") == STORY


def test_formulas_stay_in_their_sentence():
    assert main_text("<p>Let <math><mi>x</mi></math> be odd.</p>") == "Let x be odd."


def test_broken_pages_take_little_time():
    start = time.monotonic()
    main_text("<p>a</p>" + "<a " * 350_000)
    assert time.monotonic() - start < 5
    assert main_text("<p>a</p><!-- open <b>c</b> d") == main_text("<p>a</p><!-- open") == "a"
