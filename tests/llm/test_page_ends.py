"""Pages whose optional end tags are left out read like those that have them. The pages are made up."""

import random
import time

import pytest

from tripaudit.llm.html import Page


@pytest.mark.parametrize("page, text", [
    ("<head><title>T</title><p>One text", "One text"), ('<p class="ad">Buy now<p>Real text.', "Real text."),
    ('<ul><li class="share">Share<li>b</ul><p>After', "b After"), ("<svg/><p>After", "After"),
    ("<svg><path/><g/></svg>After", "After"), ("<div><nav>Menu</div><p>After", "After"),
    ("<head><noscript><img src=x></noscript><title>T</title></head><body>After", "After")])
def test_muted_parts_end_where_html_says(page, text):
    assert Page(page).main_text() == text


def test_random_pages_with_and_without_optional_end_tags():
    draw = random.Random(7)

    def part(depth, shown, out):
        """Append full and short markup of one random part to ``out`` and its words to ``shown``."""
        word = f"word{draw.randrange(10 ** 6)}, and more."
        kind = draw.choice(["p", "p", "ul", "table", "div"] if depth < 4 else ["p"])
        muted = draw.random() < 0.2
        mark = ' class="advert"' if muted else ""
        shown = [] if muted else shown
        if kind == "p":
            shown.append(word)
            out.append((f"<p{mark}>{word}</p>", f"<p{mark}>{word}"))
            return
        opening, closing, end = {"ul": ("<li>", "</li>", ""), "table": ("<tr><td>", "</td></tr>", ""),
                                 "div": ("<section>", "</section>", "</section>")}[kind]
        out.append((f"<{kind}{mark}>",) * 2)
        for _ in range(draw.randrange(1, 4)):
            out.append((opening,) * 2)
            part(depth + 1, shown, out)
            out.append((closing, end))
        out.append((f"</{kind}>",) * 2)

    for _ in range(300):
        shown, out = [], []
        for _ in range(4):
            part(0, shown, out)
        for side in (0, 1):
            page = "<html><body><article>" + "".join(o[side] for o in out) + "</article><footer>Foot</footer>"
            assert Page(page).main_text() == " ".join(shown), page


def test_deep_pages_take_linear_time():
    start = time.process_time()
    for tags in ("<div>", "<b><i>", "<ul><li>", "<div><p>", "<table><tr><td>"):
        Page(tags * 20_000 + "text" + "</b></div>" * 20_000).main_text()
    assert time.process_time() - start < 30
