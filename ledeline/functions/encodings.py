"""Encoding detection for XML documents, and decoding that never fails on invalid bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    make_valid_utf8,
    regexp_replace,
    substring,
    translate,
    when,
)

# Latin-1 maps each byte to one character, which lets regexes match raw bytes.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"

# Latin-1 to windows-1252 character mapping for the bytes where the two encodings differ.
WINDOWS_1252 = {
    chr(byte): meaning
    for byte in range(0x80, 0xA0)
    if (meaning := bytes([byte]).decode("cp1252", "ignore"))
}

# As in browsers, a document declared as Latin-1 is decoded as windows-1252.
_WINDOWS_1252_DECLARATION = r"""(?i)\A\s*<\?xml[^>]*encoding\s*=\s*["'](?:windows-1252|cp1252|iso-8859-1|latin-?1)["']"""

# UTF-16 charset -> (document prefix pattern, byte pattern for one valid character).
_UTF_16 = {
    "UTF-16BE": (r"\A(?:\xFE\xFF|\x00<)", r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF]."),
    "UTF-16LE": (r"\A(?:\xFF\xFE|<\x00)", r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]"),
}


def _prefix_matches(content: Column, pattern: str) -> Column:
    return decode(substring(content, 1, 256), _SINGLE_BYTE_CHARSET).rlike(pattern)


def detect_encoding(content: Column) -> Column:
    """Detect ``utf-16`` or ``windows-1252`` from the leading bytes or the XML declaration.

    Defaults to ``utf-8``.
    """
    return (
        when(
            _prefix_matches(
                content, "|".join(prefix for prefix, _ in _UTF_16.values())
            ),
            "utf-16",
        )
        .when(_prefix_matches(content, _WINDOWS_1252_DECLARATION), "windows-1252")
        .otherwise("utf-8")
    )


def decode_document(content: Column) -> Column:
    """Decode a document, dropping or replacing invalid byte sequences."""
    latin1 = decode(content, _SINGLE_BYTE_CHARSET)
    utf8 = make_valid_utf8(content.cast("string"))
    cp1252 = translate(latin1, "".join(WINDOWS_1252), "".join(WINDOWS_1252.values()))
    text = when(_prefix_matches(content, _WINDOWS_1252_DECLARATION), cp1252).otherwise(
        utf8
    )
    for charset, (prefix, char_pattern) in _UTF_16.items():
        sanitised = regexp_replace(
            latin1, rf"(?s)\G((?:{char_pattern})*+).{{0,2}}", "$1"
        )
        decoded = decode(encode(sanitised, _SINGLE_BYTE_CHARSET), charset)
        text = when(_prefix_matches(content, prefix), decoded).otherwise(text)
    return text
