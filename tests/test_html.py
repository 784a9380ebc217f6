"""Title, paragraph and link extraction from pages written here."""

import pytest

from sitelens.functions.html import extract_page


@pytest.mark.parametrize("html,title", [
    ("<html><head><title>  Home  </title></head><body></body></html>", "Home"),
    ("<html><head><title></title></head></html>", ""),
    ("<html><body><p>text</p></body></html>", None),
    ("<title>A &amp; B</title><title>second</title>", "A & B"),
    (None, None),
])
def test_title(html, title):
    assert extract_page(html)[0] == title


@pytest.mark.parametrize("html,text", [
    ("<p>one</p><p>two</p>", "one two"),
    ("<p><b>bold only</b></p>", "bold only"),
    ("<p>a <b>mixed</b></p><p>kept</p>", "kept"),
    ("<p>   </p><p>x</p><p></p>", "x"),
    ("<p>a&nbsp;b c</p>", "a b c"),
    ("<p>&quot;q&quot; &amp; r</p>", '"q" & r'),
    ("<p>unclosed<div>block</div><p>next</p>", "unclosed next"),
    ("<div><p>inside</div><p>after</p>", "inside after"),
    ("<script>var t = '<p>not a paragraph</p>';</script><p>real</p>", "real"),
    ("<p><b><i>deep</i></b></p>", "deep"),
    ("<p>5 < 6 apples</p><p>a<!-- c -->b</p>", "5 < 6 apples"),
    ("<p><script>var a=1;</script></p><p><style>p {}</style></p><p>seen</p>", "seen"),
    ("<p> first </p><p>\xa0</p><p>  second </p>", "first   second"),
    ("<p>Größe Москва</p>", "Größe Москва"),
    ("<body>no paragraphs</body>", ""),
])
def test_text(html, text):
    assert extract_page(html)[1] == text


def test_hrefs_kept_as_written():
    html = '<a href="/team">t</a><a href=" /x ">x</a><a>no href</a><a href="">e</a><a href="/a?b=1&amp;c=2">q</a><a href="/team">again</a>'
    assert extract_page(html)[2] == ["/team", " /x ", "", "/a?b=1&c=2", "/team"]


def test_links_of_a_page_without_text_still_count():
    title, text, hrefs = extract_page('<html><body><a href="/only">link</a></body></html>')
    assert (title, text, hrefs) == (None, "", ["/only"])
