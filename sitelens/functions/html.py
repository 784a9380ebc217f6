"""Title, paragraph text and link extraction from one HTML page.

This is the per-row helper behind :func:`sitelens.operators.extract.extract_pages`.
It uses the standard library's ``html.parser`` and keeps a small element
stack, enough to know which ``<p>`` elements hold exactly one string.

Rules:

* title: text of the first ``<title>`` element, entities decoded and white
  space trimmed; '' when empty; None when the page has no title element.
* text: the paragraphs that hold exactly one string, directly or through a
  chain of single children (``<p><b>x</b></p>`` counts, ``<p>a <b>x</b></p>``
  does not), joined in document order with one space. NBSP becomes a space
  and the running text is trimmed after each paragraph, so blank paragraphs
  vanish. A new ``<p>``, a block element or the parent's end tag closes an
  open ``<p>``; ``<script>`` and ``<style>`` content is never a paragraph.
* hrefs: the href of every ``<a>`` that has one, entities decoded and
  otherwise unchanged; ``<a href>`` gives ''.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that close an open <p> when they start.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote details dialog dd div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main "
    "menu nav ol p pre section table ul".split()
)
# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose start or end ends the search for an open <p> below them.
SCOPE_ELEMENTS = frozenset("applet button caption html marquee object table td th template".split())

_NO_STRING = object()


class _Element:
    __slots__ = ("tag", "children", "only", "in_string")

    def __init__(self, tag: str):
        self.tag = tag
        self.children = 0
        # The single string this element holds, or _NO_STRING.
        self.only = _NO_STRING
        self.in_string = False

    def add_string(self, text: str) -> None:
        """Adds text; the parser may report one string in several parts."""
        if self.in_string:
            if self.children == 1:
                self.only += text
            return
        self.children += 1
        self.only = text if self.children == 1 else _NO_STRING
        self.in_string = True

    def add_element(self, child: "_Element") -> None:
        self.children += 1
        self.only = child.only if self.children == 1 else _NO_STRING
        self.in_string = False


class PageParser(HTMLParser):
    """Collects title, paragraph strings and hrefs of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = [_Element("#document")]
        self.title: str | None = None
        self._title_parts: list[str] | None = None
        self._title_done = False
        self.paragraphs: list[str] = []
        self.hrefs: list[str] = []

    # -- tree bookkeeping -------------------------------------------------
    def _close_top(self) -> None:
        element = self.stack.pop()
        if element.tag == "p" and element.only is not _NO_STRING:
            self.paragraphs.append(element.only)
        self.stack[-1].add_element(element)

    def _close_through(self, index: int) -> None:
        while len(self.stack) > index:
            self._close_top()

    def _open_p_index(self) -> int | None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                return i
            if tag in SCOPE_ELEMENTS:
                return None
        return None

    # -- parser callbacks -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value if value is not None else "")
                    break
        if tag in BLOCK_ELEMENTS:
            index = self._open_p_index()
            if index is not None:
                self._close_through(index)
        if tag == "title" and not self._title_done and self._title_parts is None:
            self._title_parts = []
        element = _Element(tag)
        if tag in VOID_ELEMENTS:
            self.stack[-1].add_element(element)
        else:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack[-1].tag == tag:
            self._close_top()
            self._end_title(tag)

    def handle_endtag(self, tag):
        self._end_title(tag)
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_through(i)
                return

    def handle_data(self, data):
        if self._title_parts is not None:
            self._title_parts.append(data)
        if self.stack[-1].tag not in ("script", "style"):
            self.stack[-1].add_string(data)

    def handle_comment(self, data):
        self.stack[-1].in_string = False

    def _end_title(self, tag):
        if tag == "title" and self._title_parts is not None:
            self.title = "".join(self._title_parts).strip()
            self._title_parts = None
            self._title_done = True

    def finish(self):
        self.close()
        if self._title_parts is not None:
            self._end_title("title")
        self._close_through(1)

    def text(self) -> str:
        """The paragraphs that aren't blank, without white space at either end of the whole."""
        plain = (p.replace("\xa0", " ").rstrip() for p in self.paragraphs)
        return " ".join(p for p in plain if p).lstrip()


def _parsed(html: str | None) -> PageParser:
    parser = PageParser()
    if html:
        parser.feed(html)
    parser.finish()
    return parser


def extract_page(html: str | None) -> tuple[str | None, str, list[str]]:
    """(title, text, hrefs) of one HTML page; see the module rules."""
    parser = _parsed(html)
    return parser.title, parser.text(), parser.hrefs


def page_paragraphs(html: str | None) -> tuple[str | None, list[str]]:
    """The title of one HTML page and the paragraphs that make up its text, each trimmed."""
    parser = _parsed(html)
    plain = (p.replace("\xa0", " ").strip() for p in parser.paragraphs)
    return parser.title, [p for p in plain if p]
