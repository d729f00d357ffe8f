"""Feed documents (RSS 2.0 and Atom) to one row per entry, inside the JVM.

Each 200 poll is parsed with ``from_xml`` against an explicit schema
for its root element: ``rss`` (items under ``channel``) or an Atom ``feed``
(``entry`` elements). Well-formedness decides whether a document counts at
all: a cut-off body or a stray undefined entity such as ``&nbsp;`` fills the
parser's corrupt-record column, and the whole document becomes a reject.

A poll gives one document row (``entry_pos`` null, with ``kind`` and
``n_entries``) followed by its entry rows; both come from a single parse of
the body, exploded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import strip_unicode_space

# Document kinds of a parsed 200 poll.
RSS, ATOM = "rss", "atom"
NOT_WELL_FORMED, NOT_A_FEED, EMPTY_BODY = "not_well_formed", "not_a_feed", "empty_body"

ATOM_NAMESPACE = "http://www.w3.org/2005/Atom"

# The elements read from an RSS item and an Atom entry. Attributes are read
# with the ``_`` prefix; text keeps its surrounding spaces (trimmed later,
# except in descriptions).
RSS_SCHEMA = (
    "struct<channel: struct<item: array<struct<guid: string, pubDate: string, link: string, title: string, "
    "description: string, `dc:creator`: array<string>, author: array<string>, category: array<string>>>>, "
    "_corrupt_record: string>"
)
ATOM_SCHEMA = (
    "struct<entry: array<struct<id: string, updated: string, published: string, "
    "link: array<struct<_href: string, _rel: string>>, title: string, summary: string, content: string, "
    "author: array<struct<name: string>>, category: array<struct<_term: string>>>>, _corrupt_record: string>"
)
ANY_SCHEMA = "struct<_corrupt_record: string>"

XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "attributePrefix": "_"}

ENTRY_FIELDS = ["guid", "updated", "link", "title", "description", "author", "terms"]
ENTRY_TYPE = (
    "struct<guid: string, updated: string, link: string, title: string, description: string, "
    "author: string, terms: array<string>>"
)

# The root start tag, after an optional XML declaration, comments and doctype.
# Feeds are foreign text: groups repeat possessively, since the regular
# expression engine would otherwise need stack for every repeat.
_ROOT_TAG = r"^\s*+(?:(?:<!--(?s:.*?)-->|<!DOCTYPE[^>]*>|<\?[^>]*\?>)\s*+)*+(<([A-Za-z_][\w.:-]*)[^>]*>)"

# What may follow the root element, and a root that ends a second time.
_ENDS_WELL = r"(?s)(?:</[\w.:-]+\s*+>|/>)(?:\s++|<!--.*?-->|<\?.*?\?>)*+\z"
_HIDDEN = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->"
_ROOT_END = r"</(?:rss|feed)\s*>"
_CREATOR_NAMESPACE = "http://purl.org/dc/elements/1.1/"

# A doctype with declarations, and one declared entity. Longer values are not
# read, so that a document can't grow out of bounds; it is then malformed.
_DECLARATIONS = r"(?s)<!DOCTYPE[^\[>]*\[.*?\]\s*>"
_ENTITY = r"""<!ENTITY\s+([\w.:-]+)\s+["']((?:[^"'&<%]|&(?:amp|lt|gt|quot|apos|#\w+);){0,100})["']\s*>"""

# Element names as feeds write them; the parser also takes them in other case.
_NAMES = "|".join(["rss", "channel", "item", "guid", "pubDate", "link", "title", "description", "dc:creator", "author", "category",
                   "feed", "entry", "id", "updated", "published", "summary", "content", "name"])
_OTHER_CASE = rf"<(/?)(?!(?:{_NAMES})[\s/>])((?i:{_NAMES})[\s/>])"


def _outside_cdata(text: Column, change) -> Column:
    """The text with everything but its CDATA sections changed."""
    parts = F.split(text, r"(?=<!\[CDATA\[)|(?<=\]\]>)")
    return F.array_join(F.transform(parts, lambda part: F.when(part.startswith("<![CDATA["), part).otherwise(change(part))), "")


def _with_entities(text: Column) -> Column:
    """The text with its declared entities replaced by their values."""
    declared = F.regexp_extract_all(F.regexp_extract(text, _DECLARATIONS, 0), F.lit(_ENTITY), 0)

    def replaced(part):
        # One pass over the names: a value is never searched for further entities.
        return F.aggregate(declared, part, lambda done, entity: F.replace(
            done, F.concat(F.lit("&"), F.regexp_extract(entity, _ENTITY, 1), F.lit(";")), F.regexp_extract(entity, _ENTITY, 2)))

    plain = _outside_cdata(F.regexp_replace(text, _DECLARATIONS, ""), replaced)
    return F.when(text.contains("<!ENTITY"), plain).otherwise(text)


def _case_kept(text: Column) -> Column:
    """The text with elements renamed that differ from a known name by case only."""
    renamed = _outside_cdata(text, lambda part: F.regexp_replace(part, _OTHER_CASE, "<$1other-$2"))
    return F.when(text.rlike(_OTHER_CASE), renamed).otherwise(text)


def _plain_names(body: Column) -> Column:
    """The body without a byte-order mark and with the usual element names, in an array of one.

    An Atom root may give all elements a prefix, and the Dublin Core elements
    may have another prefix than ``dc``. Each step reads the body before it
    several times; as an array element it is computed once.
    """
    def unprefixed(text):
        prefix = F.regexp_extract(_root(text)[0], r"^([\w.-]+):feed$", 1)
        return F.when(prefix != "", F.regexp_replace(text, F.concat(F.lit("<(/?)"), prefix, F.lit(":")), F.lit("<$1"))).otherwise(text)

    def with_creator(text):
        prefix = F.regexp_extract(_root(text)[1], rf"""xmlns:([\w.-]+)\s*=\s*["']{_CREATOR_NAMESPACE}""", 1)
        renamed = F.regexp_replace(text, F.concat(F.lit("<(/?)"), prefix, F.lit(r":creator\b")), F.lit("<$1dc:creator"))
        return F.when((prefix != "") & (prefix != "dc"), renamed).otherwise(text)

    texts = F.array(F.regexp_replace(body, "^\\x{FEFF}", ""))
    for step in (_with_entities, unprefixed, with_creator, _case_kept):
        texts = F.transform(texts, step)
    return texts


def _one_root(body: Column) -> Column:
    """Nothing but space, comments and instructions follows the root element."""
    twice = (F.regexp_count(body, F.lit(_ROOT_END)) > 1) & (F.regexp_count(F.regexp_replace(body, _HIDDEN, ""), F.lit(_ROOT_END)) > 1)
    return body.rlike(_ENDS_WELL) & ~twice


def _root(body: Column) -> tuple[Column, Column]:
    return F.regexp_extract(body, _ROOT_TAG, 2), F.regexp_extract(body, _ROOT_TAG, 1)


def _trimmed(c: Column) -> Column:
    return strip_unicode_space(c)


def _rss_entries(doc: Column) -> Column:
    def entry(item):
        # The first creator, else the first author element.
        first = F.lit(1)
        author = F.coalesce(F.try_element_at(item.getField("dc:creator"), first), F.try_element_at(item["author"], first))
        return F.struct(
            _trimmed(item["guid"]).alias("guid"), _trimmed(item["pubDate"]).alias("updated"),
            _trimmed(item["link"]).alias("link"), _trimmed(item["title"]).alias("title"),
            item["description"].alias("description"), _trimmed(author).alias("author"),
            F.transform(item["category"], _trimmed).alias("terms"),
        )

    return F.transform(doc["channel"]["item"], entry)


def _atom_entries(doc: Column) -> Column:
    def entry(e):
        article = F.filter(e["link"], lambda link: link["_rel"].isNull() | (link["_rel"] == "alternate"))
        terms = F.transform(F.filter(e["category"], lambda c: c["_term"].isNotNull()), lambda c: _trimmed(c["_term"]))
        return F.struct(
            _trimmed(e["id"]).alias("guid"), _trimmed(F.coalesce(e["updated"], e["published"])).alias("updated"),
            _trimmed(F.try_element_at(article, F.lit(1))["_href"]).alias("link"), _trimmed(e["title"]).alias("title"),
            F.coalesce(e["summary"], e["content"]).alias("description"),
            _trimmed(F.try_element_at(e["author"], F.lit(1))["name"]).alias("author"),
            terms.alias("terms"),
        )

    return F.transform(doc["entry"], entry)


def parse_polls(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parse every 200 poll, repeated deliveries once, into one document row plus its entry rows.

    The document row has a null ``entry_pos`` and carries ``kind`` and
    ``n_entries``; entry rows carry the raw entry fields. Other polls give none.
    ``dedupe=False`` leaves repeated deliveries to the caller. Columns
    ``_file`` and ``_row``, when present, are carried along.
    """
    ok = polls.where(F.col("http_status") == 200)
    extra = [c for c in ("_file", "_row") if c in polls.columns]
    ok = ok.withColumn("body", F.explode(_plain_names(F.col("body"))))
    body = F.col("body")
    name, start_tag = _root(body)
    is_rss = name == "rss"
    is_atom = (name == "feed") & start_tag.contains(ATOM_NAMESPACE)
    rss = F.when(is_rss, F.from_xml(body, RSS_SCHEMA, XML_OPTIONS))
    atom = F.when(is_atom, F.from_xml(body, ATOM_SCHEMA, XML_OPTIONS))
    other = F.when(~is_rss & ~is_atom, F.from_xml(body, ANY_SCHEMA, XML_OPTIONS))
    parsed = ok.select(
        "poll_id", "blogsource", "url", "polled_at", *extra, body.isNull().alias("_empty"), _one_root(body).alias("_one_root"),
        is_rss.alias("_is_rss"), is_atom.alias("_is_atom"), rss.alias("_rss"), atom.alias("_atom"), other.alias("_other"),
    )
    corrupt = F.coalesce(F.col("_rss._corrupt_record"), F.col("_atom._corrupt_record"), F.col("_other._corrupt_record"))
    kind = (
        F.when(F.col("_empty"), F.lit(EMPTY_BODY))
        .when(corrupt.isNotNull() | ((F.col("_is_rss") | F.col("_is_atom")) & ~F.col("_one_root")) | (F.col("_is_rss") & F.col("_rss").isNull()) | (F.col("_is_atom") & F.col("_atom").isNull()),
              F.lit(NOT_WELL_FORMED))
        .when(F.col("_is_rss"), F.lit(RSS))
        .when(F.col("_is_atom"), F.lit(ATOM))
        .otherwise(F.lit(NOT_A_FEED))
    )
    empty = F.array().cast(f"array<{ENTRY_TYPE}>")
    items = (
        F.when(kind == RSS, F.coalesce(_rss_entries(F.col("_rss")), empty))
        .when(kind == ATOM, F.coalesce(_atom_entries(F.col("_atom")), empty))
        .otherwise(empty)
    )
    with_items = parsed.select("poll_id", "blogsource", "url", "polled_at", *extra, kind.alias("kind"), items.alias("_items"))
    numbered = F.transform("_items", lambda e, i: F.struct(i.alias("entry_pos"), e.alias("e")))
    document = F.struct(F.lit(None).cast("int").alias("entry_pos"), F.lit(None).cast(ENTRY_TYPE).alias("e"))
    rows = F.concat(F.array(document), numbered)
    parsed_rows = with_items.select(
        "poll_id", "blogsource", "url", "polled_at", *extra, "kind",
        F.size("_items").cast("int").alias("n_entries"), F.explode(rows).alias("_r"),
    ).select(
        "poll_id", "blogsource", "url", "polled_at", "kind", "n_entries", F.col("_r.entry_pos").alias("entry_pos"),
        *[F.col(f"_r.e.{f}").alias(f) for f in ENTRY_FIELDS], *extra,
    )
    # Repeats go after the parse: what moves then is the columns that a query
    # uses, never the documents.
    return parsed_rows.dropDuplicates(["poll_id", "entry_pos"]) if dedupe else parsed_rows


def documents(parsed: DataFrame) -> DataFrame:
    """One row per parsed poll: ``poll_id, blogsource, url, polled_at, kind, n_entries``."""
    return parsed.where(F.col("entry_pos").isNull()).select(
        "poll_id", "blogsource", "url", "polled_at", "kind", "n_entries"
    )


ENTRY_COLUMNS = [
    "poll_id", "entry_pos", "blogsource", "url", "polled_at", "guid", "updated",
    "link", "title", "description", "author", "terms",
]


def entries(parsed: DataFrame, kinds=(RSS, ATOM)) -> DataFrame:
    """Entry rows of well-formed feeds of the given kinds."""
    return parsed.where(F.col("entry_pos").isNotNull() & F.col("kind").isin(*kinds)).select(*ENTRY_COLUMNS)


def entries_and_rejects(parsed: DataFrame) -> DataFrame:
    """Entry rows, and with a ``reason`` one row per 200 poll whose body is no well-formed feed."""
    is_feed = F.col("kind").isin(RSS, ATOM)
    return parsed.where(F.col("entry_pos").isNotNull() == is_feed).select(*ENTRY_COLUMNS, F.when(~is_feed, F.col("kind")).alias("reason"))


def bad_documents(parsed: DataFrame) -> DataFrame:
    """200 polls whose body is not a well-formed feed, with the cause."""
    return documents(parsed).where(~F.col("kind").isin(RSS, ATOM)).select(
        "poll_id", "blogsource", F.col("kind").alias("cause")
    )
