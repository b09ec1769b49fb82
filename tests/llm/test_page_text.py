"""Main text of pages that are unusual or broken. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from moodflow.llm.maintext import main_text

STORY = "The old bridge over the river was closed in the spring, and it is not known when the town will open it again."
RUSSIAN = "Старый мост через реку закрыли весной, и никто не знает, когда город снова откроет его для всех жителей и гостей."
CHINESE = "这座古老的桥在春天关闭了，没有人知道这座城市什么时候会再次开放它。" * 4
MENU = "<nav><a href='/'>Home</a></nav><div class='sidebar'>Popular now</div>"


@pytest.mark.parametrize("page", [
    "<div style=\"overflow:hidden\"><p>{}</p></div>", "<div class=\"content no-sidebar\"><p>{}</p></div>",
    "<img alt='Bob's house'><p>{}</p>", "<p data-role=navigation title=hidden>{}</p>",
    "<article class='post social'><p>{}</p></article>", "<img alt='a > b'><p>{}</p>"])
@pytest.mark.parametrize("story", [STORY, RUSSIAN, CHINESE])
def test_articles_are_kept(page, story):
    assert main_text(f"<body>{MENU}{page.format(story)}{MENU}</body>") == story


@pytest.mark.parametrize("around", ["<div hidden>{}</div>", "<div class='site comments'>{}</div>", "<div role=navigation>{}</div>",
                                    "<article class=comment>{}</article>"])
def test_what_surrounds_an_article_goes(around):
    assert main_text(f"<main><p>{STORY}</p>{around.format(STORY)}</main>") == STORY


@pytest.mark.parametrize("piece", ["<a ", "<a b=\"", "<a b='", "<p x=' y=\"", "<!--", "<div class=", "< ", "&", "<p", "<a b= "])
def test_a_megabyte_of_broken_tags_is_read_quickly(piece):
    begin = time.perf_counter()
    main_text(f"<p>{STORY}</p>" + piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - begin < 5
