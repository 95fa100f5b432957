"""Pages whose article is spread over uneven sections."""

from tripaudit.llm.html import Page


def test_short_sections_stay_without_article_element():
    long = "".join(f"<p>Part {i}, {'some more words, ' * 20}</p>" for i in range(10))
    for body in (f"<div>{long}</div>", f"<div><div>{long}</div></div>"):
        page = (f"<body><div><div><p>An opening.</p></div>{body}<div><p>A short closing.</p></div>"
                "<div><a href=x>Elsewhere</a></div><div class=sidebar>Aside</div></div></body>")
        text = Page(page).main_text()
        assert text.startswith("An opening. Part 0,") and text.endswith("A short closing.")
