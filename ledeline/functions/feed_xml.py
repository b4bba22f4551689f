"""Expressions for parsing entries from RSS and Atom documents, including truncated ones.

Spark's XML parser returns no data for a truncated document. Each complete entry is therefore
extracted first and parsed separately, so malformed XML only affects the entry containing it.
"""

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    create_map,
    from_xml,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    str_to_map,
    transform,
    try_element_at,
    when,
)

from ledeline.functions.text import strip_to_null

# Fields match literal tag names, including prefixes. Any element may repeat; the first is used.
ENTRY_SCHEMA = """
    title array<string>,
    link array<struct<_VALUE: string, _href: string, _rel: string>>,
    pubDate array<string>, `dc:date` array<string>,
    published array<string>, updated array<string>
"""

_XML_MISC = r"\s++|<\?.*?\?>|<!--.*?-->"
_ROOT_START_TAG = (
    rf"(?s)\A\uFEFF?(?:{_XML_MISC}|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>)*+<([\w:]++)[\s>]"
)
_ROOT_END_TAG = rf"(?s)</(?:rss|feed|rdf:RDF)\s*>(?:{_XML_MISC})*+\z"

# An ampersand that does not start a predefined XML entity or a numeric character reference.
_UNESCAPED_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#\d++|#x\p{XDigit}++);)"
_XML_TOKEN = r"(?s)<!\[CDATA\[.*?\]\]>|&#?\w++;|[^&<]++|."
_HTML_ENTITIES = ",".join(
    f"&{name};:&#{code};" for name, code in name2codepoint.items()
)


def _element_pattern(tag: str) -> str:
    """Build a regex that skips comments and CDATA, and captures a complete element as group 1."""
    cdata_or_comment = r"<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)"
    content = rf"(?:[^<]++|{cdata_or_comment}|<(?!/?{tag}[\s/>]))*+"
    return rf"(?s){cdata_or_comment}|(<{tag}(?=[\s/>])[^<>]*+>(?:(?<=/>)|{content}</{tag}\s*>))"


def detect_feed_format(document: Column) -> Column:
    """Detect ``rss`` or ``atom`` from the root element; null if the document is not a feed."""
    formats = create_map(*map(lit, ["rss", "rss", "rdf:RDF", "rss", "feed", "atom"]))
    return try_element_at(formats, regexp_extract(document, _ROOT_START_TAG, 1))


def extract_entry_elements(document: Column) -> Column:
    """Extract the XML of each complete RSS item or Atom entry, in document order."""

    def extract_by_tag(tag: str) -> Column:
        return array_remove(
            regexp_extract_all(document, lit(_element_pattern(tag)), 1), ""
        )

    return (
        when(detect_feed_format(document) == "rss", extract_by_tag("item"))
        .when(detect_feed_format(document) == "atom", extract_by_tag("entry"))
        .otherwise(array())
    )


def _repair_entities(element: Column) -> Column:
    """Outside CDATA, convert HTML entities to numeric references and escape bare ampersands."""
    entity_map = str_to_map(lit(_HTML_ENTITIES))

    def repair_token(token: Column) -> Column:
        repaired = coalesce(entity_map[token], replace(token, lit("&"), lit("&amp;")))
        return when(token.rlike(rf"\A{_UNESCAPED_AMPERSAND}"), repaired).otherwise(
            token
        )

    tokens = transform(regexp_extract_all(element, lit(_XML_TOKEN), 0), repair_token)
    return when(element.rlike(_UNESCAPED_AMPERSAND), array_join(tokens, "")).otherwise(
        element
    )


def parse_entry(element: Column) -> Column:
    """Parse an entry with ``ENTRY_SCHEMA``; null, never a partial record, if it is unparseable."""
    schema = f"{ENTRY_SCHEMA}, _corrupt_record string"
    parsed = from_xml(
        _repair_entities(element), schema, {"ignoreSurroundingSpaces": "false"}
    )
    return get(
        F.filter(array(parsed), lambda entry: entry["_corrupt_record"].isNull()), 0
    )


def is_readable(element: Column) -> Column:
    """Return whether an element from ``extract_entry_elements`` can be parsed."""
    return parse_entry(element).isNotNull()


def entry_fields(entry: Column, is_rss: Column) -> list[Column]:
    """Return a parsed entry's stripped ``title``, ``link``, ``published`` and ``updated``."""

    def get_first(field: str) -> Column:
        return get(entry[field], 0)

    alternate_links = F.filter(
        entry["link"],
        lambda link: link["_rel"].isNull() | (link["_rel"] == "alternate"),
    )
    fields = {
        "title": get_first("title"),
        "link": when(is_rss, get_first("link")["_VALUE"]).otherwise(
            get(alternate_links, 0)["_href"]
        ),
        "published": when(is_rss, get_first("pubDate")).otherwise(
            get_first("published")
        ),
        "updated": when(is_rss, get_first("dc:date")).otherwise(get_first("updated")),
    }
    return [strip_to_null(text).alias(name) for name, text in fields.items()]


def is_well_formed(document: Column) -> Column:
    """Return whether the entire feed document is well-formed XML."""
    parsed = from_xml(
        ltrim(document, lit("\ufeff")), "title string, _corrupt_record string"
    )
    return parsed["_corrupt_record"].isNull() & document.rlike(_ROOT_END_TAG)
