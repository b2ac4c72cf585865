"""A forgiving HTML tree, read the way browsers read downloaded pages.

Index pages are often not well-formed: `li`, `td` and `p` elements are left unclosed, `tbody` is
implied, tag names come in upper case, and pages can be cut short. Spark's XPath functions need
well-formed XML, so pages are parsed with the standard library's tokenizer and these tree rules:

* tag and attribute names ignore case;
* void elements (`br`, `img`, ...) never have children;
* an unclosed `li`, `dt`/`dd`, `td`/`th`, `tr`, `option` or `p` ends where the next sibling of its
  kind (or an element that cannot sit inside it) starts, or where its parent ends;
* a `tr` placed directly in a `table` gets an implied `tbody`;
* a missing `html` or `body` is implied, and a page cut short keeps everything read so far.
"""

from __future__ import annotations

from html.parser import HTMLParser

TABLE_TAGS = {"table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption", "html", "body"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Start tags that close an open `p` (block-level elements).
CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p",
    "pre", "section", "table", "ul",
}

# For a start tag: which open elements it implicitly ends, and which open elements bound that search.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"tbody", "thead", "tfoot", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element] = []
        self.parent = parent

    def child(self, tag: str, position: int = 1) -> "Element | None":
        """The `position`-th (1-based) child element named `tag`, or None."""
        seen = 0
        for c in self.children:
            if c.tag == tag:
                seen += 1
                if seen == position:
                    return c
        return None

    def find_id(self, element_id: str) -> "Element | None":
        """The first element in document order whose id attribute equals `element_id`."""
        stack = [self]
        while stack:
            node = stack.pop()
            if node.attrs.get("id") == element_id:
                return node
            stack.extend(reversed(node.children))
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]

    def _open_names(self) -> list[str]:
        return [e.tag for e in self.stack]

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _implied_close(self, tag: str) -> None:
        if tag in IMPLIED_END:
            # Close the outermost open element this tag ends, below the nearest bounding element:
            # a new `tr` ends the open `tr` together with the `td` still open inside it.
            ends, bounds = IMPLIED_END[tag]
            outermost = None
            for i in range(len(self.stack) - 1, 0, -1):
                name = self.stack[i].tag
                if name in bounds:
                    break
                if name in ends:
                    outermost = i
            if outermost is not None:
                self._close_to(outermost)
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                name = self.stack[i].tag
                if name == "p":
                    self._close_to(i)
                    break
                if name in {"td", "th", "li", "div", "table", "body", "button"}:
                    break

    def _ensure_body(self, tag: str) -> None:
        if tag == "html":
            return
        names = self._open_names()
        if "html" not in names:
            self._push("html", {})
        if tag in {"head", "body", "title", "meta", "link", "style", "script", "base"}:
            return
        if "body" not in self._open_names():
            if self.stack[-1].tag == "head":
                self.stack.pop()
            self._push("body", {})

    def _push(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self.stack[-1]
        element = Element(tag, attrs, parent)
        parent.children.append(element)
        if tag not in VOID:
            self.stack.append(element)
        return element

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        attributes: dict[str, str | None] = {}
        for name, value in attrs:
            attributes.setdefault(name.lower(), value)
        if tag == "html" and any(e.tag == "html" for e in self.stack):
            return
        if tag == "body" and any(e.tag == "body" for e in self.stack):
            return
        self._ensure_body(tag)
        self._implied_close(tag)
        if tag == "tr" and self.stack[-1].tag == "table":
            self._push("tbody", {})
        if tag in {"td", "th"} and self.stack[-1].tag in {"table", "tbody", "thead", "tfoot"}:
            if self.stack[-1].tag == "table":
                self._push("tbody", {})
            self._push("tr", {})
        self._push(tag, attributes)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag.lower() not in VOID and self.stack[-1].tag == tag.lower():
            self.stack.pop()

    def handle_endtag(self, tag):
        tag = tag.lower()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return
            if tag in {"li", "td", "th", "tr", "p"} and self.stack[i].tag in {"table", "ul", "ol"}:
                return
            if tag not in TABLE_TAGS and self.stack[i].tag in {"td", "th", "table"}:
                return  # a stray end tag inside a cell closes nothing outside it


def parse_html(text: str | None) -> Element:
    """Parse HTML text into a tree rooted at a document node; never raises on bad markup."""
    builder = _TreeBuilder()
    if text:
        try:
            builder.feed(text)
            builder.close()
        except Exception:
            pass
    return builder.root


def follow(node: Element | None, steps: list[tuple[str, int]]) -> Element | None:
    """Walk child steps (name, 1-based position among same-name siblings); None if any is missing."""
    for tag, position in steps:
        if node is None:
            return None
        node = node.child(tag, position)
    return node


def href_at(node: Element | None, steps: list[tuple[str, int]]) -> str | None:
    """The href attribute of the element reached by `steps`, exactly as written, or None."""
    target = follow(node, steps)
    return None if target is None else target.attrs.get("href")
