"""Per-page extraction of links and text, the only step that runs Python on the executors.

A page must be well-formed XML to yield links, and Spark's built-in XPath functions
fail the whole task on the first malformed page, so each page is checked with the
standard library's ``expat`` parser inside an Arrow-batched ``mapInArrow`` stage.
External DTDs and entities are never fetched.
"""

from __future__ import annotations

from html.parser import HTMLParser
from xml.parsers import expat


def page_content(
    html: str | None, container_id: str | None = "bodyContent", with_text: bool = False
) -> tuple[bool, list[dict[str, str]] | None, str | None]:
    """``(ok, anchors, text)`` for one page.

    ``ok`` is whether ``html`` is well-formed XML.  ``anchors`` are the attributes (names as
    written, entities in values resolved) of the ``a`` elements inside the first ``div`` whose
    ``id`` equals ``container_id`` ignoring case, up to its matching end tag, in document
    order; ``None`` when the page is not well-formed.  With ``container_id=None`` the whole
    page is the container.  ``text`` is all character data in there, with a space for every tag
    (``None`` unless ``with_text``).
    """
    if html is None:
        return False, None, None
    parser = expat.ParserCreate()
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    wanted = container_id.lower() if container_id is not None else None
    anchors: list[dict[str, str]] = []
    text: list[str] = []
    state = {"depth": 1 if wanted is None else 0, "closed": False}

    def start(name: str, attrs: dict[str, str]) -> None:
        if state["depth"] == 0:
            if not state["closed"] and name.lower() == "div" and (attrs.get("id") or "").lower() == wanted:
                state["depth"] = 1
            return
        state["depth"] += 1
        text.append(" ")
        if name.lower() == "a":
            anchors.append(attrs)

    def end(name: str) -> None:
        text.append(" ")
        if state["depth"] > 0 and wanted is not None:
            state["depth"] -= 1
            if state["depth"] == 0:
                state["closed"] = True

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    if with_text:
        parser.CharacterDataHandler = lambda data: text.append(data) if state["depth"] > 0 else None
    try:
        parser.Parse(html, True)
    except expat.ExpatError:
        return False, None, None
    return True, anchors, "".join(text) if with_text else None


def content_anchors(html: str | None, container_id: str | None = "bodyContent") -> tuple[bool, list[dict[str, str]] | None]:
    """``(ok, anchors)`` of ``page_content``."""
    return page_content(html, container_id)[:2]


def anchor_hrefs(anchors: list[dict[str, str]] | None) -> list[str] | None:
    """The values of ``href`` (exactly so named) in order; anchors without one are skipped."""
    return None if anchors is None else [a["href"] for a in anchors if "href" in a]


def content_hrefs(html: str | None, container_id: str | None = "bodyContent") -> tuple[bool, list[str] | None]:
    """``(ok, hrefs)``: as ``content_anchors``, with only the values of ``href`` (exactly so named)."""
    ok, anchors = content_anchors(html, container_id)
    return ok, anchor_hrefs(anchors)


class _LenientCollector(HTMLParser):
    """Forgiving variant: HTML tokenizer that tolerates unclosed tags, bare ``&`` and bad nesting.

    Only the nesting of ``div`` elements decides where the container ends, so other tags
    that are unclosed or stray change nothing.
    """

    # As in XML, no element's content is plain text; an unclosed one cannot swallow the rest.
    CDATA_CONTENT_ELEMENTS = RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, container_id: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.wanted = container_id.lower() if container_id is not None else None
        self.depth = 1 if self.wanted is None else 0
        self.closed = False
        self.hrefs: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = dict(attrs)
        if tag == "div":
            if self.depth > 0:
                self.depth += 1
            elif not self.closed and (values.get("id") or "").lower() == self.wanted:
                self.depth = 1
        elif tag == "a" and self.depth > 0 and values.get("href") is not None:
            self.hrefs.append(values["href"])

    def handle_endtag(self, tag: str) -> None:
        if tag == "div" and self.depth > 0 and self.wanted is not None:
            self.depth -= 1
            self.closed = self.depth == 0


def lenient_content_hrefs(html: str | None, container_id: str | None = "bodyContent") -> list[str]:
    """Hrefs of anchors inside the content div, read with a forgiving HTML tokenizer."""
    if html is None:
        return []
    collector = _LenientCollector(container_id)
    collector.feed(html)
    collector.close()
    return collector.hrefs
