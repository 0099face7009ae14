"""HTML extraction as one Arrow-batched pass per page.

Stored pages are tokenised with the standard library's ``html.parser`` and
placed into a tree by the HTML5 tree-construction rules that matter for
these selectors: implicit ends of ``p``, ``li``, table cells and rows,
implied ``tbody``/``tr``, a new ``a`` closing an open one, void elements,
scope boundaries for end tags, CR LF normalised to LF in text.  The builder
keeps only an open-element stack, so memory per page stays small, and one
pass yields every requested part:

* ``headings``: every text node under any ``h1``, in document order;
* ``links``: ``a`` elements with an ``href`` in three scopes -- ``list``
  (children of the first ``td`` of class ``text`` in each row), ``article``
  (children of a ``td`` inside a ``tbody`` inside an ``article``) and ``all``
  -- each with its target resolved against the page URL;
* ``terms``: distinct text nodes under links whose class has a given token;
* ``texts``: every text node under an ``h1`` or under that container, once each;
* ``markup``: the source text of the child elements of the first container
  element (a ``div`` by default) whose class has a given token, concatenated.

The parse runs inside a ``pandas_udf`` over Arrow batches; everything
after it (exploding links, filtering, joining) is ordinary Spark work.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from html import unescape
from html.entities import html5 as NAMED_REFERENCES
from html.parser import HTMLParser, attrfind_tolerant, tagfind_tolerant
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
# Start tags that close an open p element (HTML5 "in body" rules; table only
# in no-quirks documents).
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
    "header hgroup main menu nav ol p search section summary ul pre listing form hr plaintext xmp "
    "h1 h2 h3 h4 h5 h6 li dd dt".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that bound the default scope for end tags.
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
TABLE_SCOPE_BOUNDARY = frozenset("html table template".split())
BUTTON_SCOPE_BOUNDARY = SCOPE_BOUNDARY | {"button"}
LIST_SCOPE_BOUNDARY = SCOPE_BOUNDARY | {"ol", "ul"}
SECTIONS = frozenset("tbody thead tfoot".split())
TABLE_PARTS = {"caption", "col", "colgroup", "td", "th", "tr", *SECTIONS}
SCOPES = ("list", "article", "all")


class _El:
    __slots__ = ("tag", "classes", "start", "first_text_td", "seen_text_td", "article_cell",
                 "spell", "container_child", "is_container")

    def __init__(self, tag: str, classes: frozenset, start: int | None):
        self.tag = tag
        self.classes = classes
        self.start = start
        self.first_text_td = False
        self.seen_text_td = False
        self.article_cell = False
        self.spell = False
        self.container_child = False
        self.is_container = False


def _classes(attrs) -> frozenset:
    for k, v in attrs:
        if k == "class":
            return frozenset((v or "").split())
    return frozenset()


def _attr(attrs, name):
    for k, v in attrs:
        if k == name:
            return v if v is not None else ""
    return None


_CHAR_REF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)")


def _attribute_reference(match: re.Match) -> str:
    ref = match.group(1)
    if ref[0] == "#" or ref in NAMED_REFERENCES:
        return unescape(match.group(0))
    for end in range(len(ref) - 1, 0, -1):
        name = ref[:end]
        if name in NAMED_REFERENCES:
            following = ref[end]
            # In attribute values a reference without ';' followed by '=' or
            # an alphanumeric is left as written.
            if following == "=" or following.isalnum():
                return match.group(0)
            return NAMED_REFERENCES[name] + ref[end:]
    return match.group(0)


def unescape_attribute(value: str) -> str:
    """Decode character references in an attribute value as HTML5 does."""
    if "&" not in value:
        return value
    return _CHAR_REF.sub(_attribute_reference, value)


def raw_attributes(start_tag: str) -> list[tuple[str, str | None]]:
    """Attributes of a start tag's source text, decoded by the attribute rules."""
    match = tagfind_tolerant.match(start_tag, 1)
    if match is None:
        return []
    out = []
    pos = match.end()
    while pos < len(start_tag):
        m = attrfind_tolerant.match(start_tag, pos)
        if not m or m.end() == pos:
            break
        name, rest, value = m.group(1, 2, 3)
        if not rest:
            value = None
        elif value[:1] in ("'", '"') and value[:1] == value[-1:]:
            value = value[1:-1]
        if value:
            value = unescape_attribute(value)
        out.append((name.lower(), value))
        pos = m.end()
    return out


def _norm(text: str) -> str:
    return text.replace("\r\n", "\n").replace("\r", "\n")


class PageParser(HTMLParser):
    """Builds the open-element stack of one page and collects the requested parts."""

    def __init__(self, html: str, term_class: str = "spell", container_class: str = "article-content",
                 container_tag: str = "div"):
        super().__init__(convert_charrefs=True)
        self.html = html
        self.term_class = term_class
        self.container_class = container_class
        self.container_tag = container_tag
        self.stack: list[_El] = []
        self.quirks = True
        self.headings: list[str] = []
        self.texts: list[str] = []
        self.links: list[tuple[str, str]] = []       # (scope, href) in document order per scope
        self.terms: set[str] = set()
        self.container_found = False
        self.container_done = False
        self.pieces: list[str] = []
        self.h1_depth = 0
        self.spell_depth = 0
        self._text: list[str] = []
        self._text_under_h1 = False
        self._text_under_spell = False
        self._text_in_container = False
        starts = [0]
        pos = html.find("\n")
        while pos >= 0:
            starts.append(pos + 1)
            pos = html.find("\n", pos + 1)
        self._line_starts = starts

    # -- positions ---------------------------------------------------------
    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    # -- text --------------------------------------------------------------
    def _flush_text(self) -> None:
        if not self._text:
            return
        text = _norm("".join(self._text))
        if self._text_under_h1:
            self.headings.append(text)
        if self._text_under_h1 or self._text_in_container:
            self.texts.append(text)
        if self._text_under_spell:
            self.terms.add(text)
        self._text = []

    def handle_data(self, data: str) -> None:
        if not data:
            return
        if not self._text:
            self._text_under_h1 = self.h1_depth > 0
            self._text_under_spell = self.spell_depth > 0
            self._text_in_container = self.container_found and not self.container_done
        self._text.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush_text()

    def handle_decl(self, decl: str) -> None:
        if decl.lower().startswith("doctype html"):
            self.quirks = False

    # -- stack -------------------------------------------------------------
    def _push(self, el: _El) -> None:
        self._flush_text()
        parent = self.stack[-1] if self.stack else None
        if parent is not None and parent.is_container and not self.container_done:
            el.container_child = True
        if el.tag == "h1":
            self.h1_depth += 1
        if el.spell:
            self.spell_depth += 1
        self.stack.append(el)

    def _pop(self, end: int) -> _El:
        self._flush_text()
        el = self.stack.pop()
        if el.tag == "h1":
            self.h1_depth -= 1
        if el.spell:
            self.spell_depth -= 1
        if el.container_child and el.start is not None:
            self.pieces.append(self.html[el.start:end])
        if el.is_container:
            self.container_done = True
        return el

    def _pop_until(self, tags: Iterable[str] | str, end: int) -> None:
        tags = {tags} if isinstance(tags, str) else set(tags)
        while self.stack:
            if self._pop(end).tag in tags:
                return

    def _in_scope(self, tags, boundary) -> bool:
        tags = {tags} if isinstance(tags, str) else set(tags)
        for el in reversed(self.stack):
            if el.tag in tags:
                return True
            if el.tag in boundary:
                return False
        return False

    def _current(self) -> str | None:
        return self.stack[-1].tag if self.stack else None

    # -- start tags --------------------------------------------------------
    def handle_starttag(self, tag: str, attrs) -> None:
        self._start(tag, attrs, self_closing=False)

    def handle_startendtag(self, tag: str, attrs) -> None:
        self._start(tag, attrs, self_closing=True)

    def _start(self, tag: str, attrs, self_closing: bool) -> None:
        """Open an element.  A tag that opens none is ignored and leaves the text around it in one node."""
        if tag in TABLE_PARTS and not self._in_scope("table", TABLE_SCOPE_BOUNDARY):
            return
        here = self._offset()
        if tag in CLOSES_P or (tag == "table" and not self.quirks):
            if self._in_scope("p", BUTTON_SCOPE_BOUNDARY):
                self._pop_until("p", here)
        if tag in HEADINGS and self._current() in HEADINGS:
            self._pop(here)
        if tag == "li" and self._in_scope("li", LIST_SCOPE_BOUNDARY):
            self._pop_until("li", here)
        if tag in ("dd", "dt") and self._in_scope(("dd", "dt"), SCOPE_BOUNDARY):
            self._pop_until(("dd", "dt"), here)
        if tag == "a" and self._in_scope("a", SCOPE_BOUNDARY):
            self._pop_until("a", here)
        if tag in ("td", "th"):
            if self._in_scope(("td", "th"), TABLE_SCOPE_BOUNDARY):
                self._pop_until(("td", "th"), here)
            self._ensure_row(here)
        elif tag == "tr":
            if self._in_scope("tr", TABLE_SCOPE_BOUNDARY):
                self._pop_until("tr", here)
            if self._current() == "table":
                self._push(_El("tbody", frozenset(), None))
        elif tag in SECTIONS:
            if self._in_scope(SECTIONS, TABLE_SCOPE_BOUNDARY):
                self._pop_until(SECTIONS, here)
        el = _El(tag, _classes(attrs), here)
        if tag == "a":
            href = _attr(raw_attributes(self.get_starttag_text() or ""), "href")
            if href is not None:
                href = _norm(href)
                parent = self.stack[-1] if self.stack else None
                self.links.append(("all", href))
                if parent is not None and parent.tag == "td":
                    if parent.first_text_td:
                        self.links.append(("list", href))
                    if parent.article_cell:
                        self.links.append(("article", href))
            el.spell = self.term_class in el.classes
        elif tag == "td" or tag == "th":
            row = self.stack[-1]
            if tag == "td" and "text" in el.classes and not row.seen_text_td:
                row.seen_text_td = True
                el.first_text_td = True
            if tag == "td":
                seen_article = False
                for anc in self.stack:
                    if anc.tag == "article":
                        seen_article = True
                    elif anc.tag == "tbody" and seen_article:
                        el.article_cell = True
                        break
        if tag == self.container_tag and not self.container_found and self.container_class in el.classes:
            el.is_container = True
            self.container_found = True
        if tag in VOID:
            self._flush_text()
            parent = self.stack[-1] if self.stack else None
            if parent is not None and parent.is_container and not self.container_done:
                raw = self.get_starttag_text() or ""
                self.pieces.append(self.html[here:here + len(raw)])
            return
        # A self-closing flag on a non-void element ("<div/>") is ignored in
        # HTML: the element stays open.
        self._push(el)

    def _ensure_row(self, here: int) -> None:
        cur = self._current()
        if cur == "table":
            self._push(_El("tbody", frozenset(), None))
            cur = "tbody"
        if cur in SECTIONS:
            self._push(_El("tr", frozenset(), None))

    # -- end tags ----------------------------------------------------------
    def handle_endtag(self, tag: str) -> None:
        here = self._offset()
        close = self.html.find(">", here)
        end = len(self.html) if close < 0 else close + 1
        if tag in ("html", "body", "head"):
            return
        if tag in HEADINGS:
            if self._in_scope(HEADINGS, SCOPE_BOUNDARY):
                self._close_to(HEADINGS, here, end)
            return
        if tag in ("td", "th", "tr", "table") or tag in SECTIONS:
            if self._in_scope(tag, TABLE_SCOPE_BOUNDARY):
                self._close_to({tag}, here, end)
            return
        boundary = BUTTON_SCOPE_BOUNDARY if tag == "p" else (
            LIST_SCOPE_BOUNDARY if tag == "li" else SCOPE_BOUNDARY)
        if self._in_scope(tag, boundary):
            self._close_to({tag}, here, end)

    def _close_to(self, tags: set[str], here: int, end: int) -> None:
        """Pop implicitly closed elements at ``here``, then the matched one at ``end``."""
        while self.stack:
            if self.stack[-1].tag in tags:
                self._pop(end)
                return
            self._pop(here)

    def finish(self) -> None:
        self.close()
        self._flush_text()
        end = len(self.html)
        while self.stack:
            self._pop(end)


def resolve(base: str | None, href: str) -> str | None:
    """RFC 3986 reference resolution of ``href`` against ``base``; None when impossible."""
    try:
        before, hash_mark, fragment = href.partition("#")
        path, query_mark, query = before.partition("?")
        base = (base or "").partition("#")[0]
        # A reference without a path keeps the base's path, and its query unless it brings its own, even an empty one.
        target = urljoin(base, path) if path else base.partition("?")[0] if query_mark else base
        return target + query_mark + query + hash_mark + fragment
    except ValueError:
        return None


def parse_page(html: str | None, url: str | None = None, term_class: str = "spell",
               container_class: str = "article-content", container_tag: str = "div") -> dict | None:
    """All extraction parts of one page as plain Python values."""
    if html is None:
        return None
    parser = PageParser(html, term_class, container_class, container_tag)
    parser.feed(html)
    parser.finish()
    counters = {s: 0 for s in SCOPES}
    links = []
    for scope, href in parser.links:
        counters[scope] += 1
        links.append({"scope": scope, "pos": counters[scope], "href": href, "target": resolve(url, href)})
    return {
        "headings": parser.headings,
        "links": links,
        "terms": sorted(parser.terms, key=lambda s: s.encode("utf-8")),
        "texts": parser.texts,
        "markup": "".join(parser.pieces) if parser.container_found else None,
    }


LINK_TYPE = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("target", T.StringType()),
])
PART_TYPES = {
    "headings": T.ArrayType(T.StringType()),
    "links": T.ArrayType(LINK_TYPE),
    "terms": T.ArrayType(T.StringType()),
    "texts": T.ArrayType(T.StringType()),
    "markup": T.StringType(),
}
ALL_PARTS = tuple(PART_TYPES)


def parsed_type(parts: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(p, PART_TYPES[p]) for p in parts] + [T.StructField("error", T.StringType())])


def parse_pages(html: Column, url: Column, parts: Iterable[str] = ALL_PARTS, term_class: str = "spell",
                container_class: str = "article-content", container_tag: str = "div") -> Column:
    """A struct column with the requested parts of each page, one parse per row.

    Null html gives null parts.  So does a body the parser cannot handle, whose
    ``error`` then says why; it is null for all other rows.  Only the requested parts cross back from
    the Python worker.
    """
    parts = tuple(parts)
    out_type = parsed_type(parts)

    @F.pandas_udf(out_type)
    def _parse(htmls: pd.Series, urls: pd.Series) -> pd.DataFrame:
        cols = {p: [] for p in (*parts, "error")}
        for h, u in zip(htmls, urls):
            error = None
            try:
                page = (parse_page(h, u, term_class, container_class, container_tag)
                        if isinstance(h, str) else None)
            except Exception as exc:  # one unparseable body must not fail the whole job
                page, error = None, f"{type(exc).__name__}: {exc}"
            cols["error"].append(error)
            for p in parts:
                cols[p].append(None if page is None else page[p])
        return pd.DataFrame(cols)

    # Marked non-deterministic so the optimizer never copies the call into a
    # filter and a projection: each page is parsed exactly once.
    return _parse.asNondeterministic()(html, url)


# The parser travels with the UDF, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
