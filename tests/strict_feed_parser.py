"""A strict, row-at-a-time feed parser on the standard library's XML parser.

The Spark parse is checked against it: same entries, same fields, same
outcome for malformed documents.
"""

import xml.etree.ElementTree as ET

ATOM_NS = "{http://www.w3.org/2005/Atom}"
DC_NS = "{http://purl.org/dc/elements/1.1/}"

RSS, ATOM = "rss", "atom"
NOT_WELL_FORMED, NOT_A_FEED, EMPTY_BODY = "not_well_formed", "not_a_feed", "empty_body"


def _text(el):
    """Element text with entities and CDATA decoded; None if absent, '' if empty."""
    return None if el is None else "".join(el.itertext())


def _stripped(value):
    return None if value is None else value.strip()


def _rss_entry(item) -> dict:
    author = item.find(DC_NS + "creator")
    if author is None:
        author = item.find("author")
    categories = item.findall("category")
    return {
        "guid": _stripped(_text(item.find("guid"))),
        "updated": _stripped(_text(item.find("pubDate"))),
        "link": _stripped(_text(item.find("link"))),
        "title": _stripped(_text(item.find("title"))),
        "description": _text(item.find("description")),
        "author": _stripped(_text(author)),
        "terms": [_stripped(_text(c)) for c in categories] if categories else None,
    }


def _atom_entry(entry) -> dict:
    updated = entry.find(ATOM_NS + "updated")
    if updated is None:
        updated = entry.find(ATOM_NS + "published")
    link = None
    for candidate in entry.findall(ATOM_NS + "link"):
        if candidate.get("rel") in (None, "alternate"):
            link = _stripped(candidate.get("href"))
            break
    summary = entry.find(ATOM_NS + "summary")
    if summary is None:
        summary = entry.find(ATOM_NS + "content")
    author = entry.find(ATOM_NS + "author")
    name = None if author is None else author.find(ATOM_NS + "name")
    categories = entry.findall(ATOM_NS + "category")
    terms = [c.get("term").strip() for c in categories if c.get("term") is not None]
    return {
        "guid": _stripped(_text(entry.find(ATOM_NS + "id"))),
        "updated": _stripped(_text(updated)),
        "link": link,
        "title": _stripped(_text(entry.find(ATOM_NS + "title"))),
        "description": _text(summary),
        "author": _stripped(_text(name)),
        "terms": terms if categories else None,
    }


def parse_document(body):
    """``(kind, entries)`` of one feed body, entries as dicts in document order."""
    if body is None:
        return EMPTY_BODY, []
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return NOT_WELL_FORMED, []
    if root.tag == "rss":
        channel = root.find("channel")
        items = [] if channel is None else channel.findall("item")
        return RSS, [_rss_entry(i) for i in items]
    if root.tag == ATOM_NS + "feed":
        return ATOM, [_atom_entry(e) for e in root.findall(ATOM_NS + "entry")]
    return NOT_A_FEED, []
