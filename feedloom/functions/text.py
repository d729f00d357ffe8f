"""String columns that normalise entry fields into the stored record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tagging service accepts at most this many UTF-8 bytes of text.
TAGGING_BYTE_BUDGET = 5000

_MARKUP = r"<[^>]*>"


def strip_markup(c: Column) -> Column:
    """Remove every span from '<' to the next '>'."""
    return F.regexp_replace(c, _MARKUP, "")


def clean_title(title: Column) -> Column:
    """Every double quote becomes a single quote; nothing else changes."""
    return F.translate(title, '"', "'")


def clean_description(description: Column, legacy: bool = False) -> Column:
    """Feed summary as plain text: markup removed, edge ``&nbsp;`` tokens and
    newlines trimmed, double quotes turned into single quotes, ``...`` if empty.

    ``legacy=True`` trims the characters of ``&nbsp;`` as a set from both edges,
    which also eats leading and trailing letters n, b, s and p.
    """
    text = strip_markup(description)
    if legacy:
        text = F.regexp_replace(text, r"\A[&nbsp;]+|[&nbsp;]+\z", "")
    else:
        text = F.regexp_replace(text, r"\A(?:&nbsp;)+|(?:&nbsp;)+\z", "")
    text = F.translate(text, '"', "'")
    text = F.regexp_replace(text, r"\A\n+|\n+\z", "")
    return F.when(text == "", F.lit("...")).otherwise(text)


def default_author(author: Column) -> Column:
    """``blank`` when the entry has no author element; an empty author stays."""
    return F.coalesce(author, F.lit("blank"))


def join_categories(terms: Column) -> Column:
    """Terms joined by ``, `` in feed order; ``none`` without any category."""
    return F.when(terms.isNull(), F.lit("none")).otherwise(F.array_join(terms, ", "))


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def _is_continuation(b: Column, position: int) -> Column:
    byte = F.conv(F.hex(F.substring(b, position, 1)), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.lit(0xC0)) == 0x80, F.lit(False))


def utf8_prefix(text: Column, budget: int = TAGGING_BYTE_BUDGET) -> Column:
    """The longest prefix of whole characters whose UTF-8 form fits the budget."""
    raw = F.encode(text, "UTF-8")
    c1, c2, c3 = (_is_continuation(raw, budget + 1 - k) for k in range(3))
    back = F.when(~c1, 0).when(~c2, 1).when(~c3, 2).otherwise(3)
    cut = F.lit(budget) - back
    return F.when(F.octet_length(text) <= budget, text).otherwise(
        F.decode(raw.substr(F.lit(1), cut), "UTF-8")
    )


def tagging_text(title: Column, fulltxt: Column, budget: int = TAGGING_BYTE_BUDGET) -> Column:
    """Title, one space, then the text, cut to ``budget`` UTF-8 bytes."""
    s = F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(fulltxt, F.lit("")))
    return utf8_prefix(s, budget)


# A printed bytes literal as a whole: printable ASCII without the backslash and
# the closing quote, or an escape. And its parts: plain runs, runs of
# hexadecimal escapes, single escapes.
_LITERAL = r"""\Ab(?:'(?:[ -&(-\[\]-~]++|\\[nrt\\'"]|\\x[0-9a-fA-F]{2})*+'|"(?:[ !#-\[\]-~]++|\\[nrt\\'"]|\\x[0-9a-fA-F]{2})*+")\z"""
_LITERAL_PART = r"""[^\\]++|(?:\\x[0-9a-fA-F]{2})++|\\."""


def printed_bytes(c: Column) -> Column:
    """The text whose UTF-8 bytes a printed literal such as ``b'caf\\xc3\\xa9'`` shows.

    Any other value stays as it is, also a literal whose bytes are not valid
    UTF-8. Decoding happens once.
    """
    def as_hex(part: Column) -> Column:
        return (
            F.when(part.startswith("\\x"), F.replace(part, F.lit("\\x"), F.lit("")))
            .when(part == "\\n", "0A").when(part == "\\r", "0D").when(part == "\\t", "09")
            .when(part.startswith("\\"), F.hex(F.substring(part, 2, 1)))
            .otherwise(F.hex(part))
        )

    content = F.substring(c, F.lit(3), F.length(c) - 3)
    digits = F.array_join(F.transform(F.regexp_extract_all(content, F.lit(_LITERAL_PART), F.lit(0)), as_hex), "")
    decoded = F.try_validate_utf8(F.unhex(digits).cast("string"))
    return F.when(c.rlike(_LITERAL), F.coalesce(decoded, c)).otherwise(c)
