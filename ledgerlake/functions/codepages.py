"""Single-byte Windows code pages on Spark's built-in charsets.

Spark only accepts the standard Java charsets for ``decode``/``encode`` and the CSV
source. Windows-1251 and Windows-1252 are handled by decoding bytes as ISO-8859-1,
which maps every byte to the code point of the same value, and then translating the
128 high code points to the characters of the code page. The translation table is
derived from Python's own codec, so it matches it byte for byte.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "utf-8"

_ALIASES = {
    "utf-8": UTF8, "utf8": UTF8,
    "cp1251": "cp1251", "windows-1251": "cp1251", "1251": "cp1251",
    "cp1252": "cp1252", "windows-1252": "cp1252", "1252": "cp1252",
}


def canonical_encoding(encoding: str) -> str:
    key = encoding.strip().lower()
    if key not in _ALIASES:
        raise ValueError(f"unsupported encoding {encoding!r}: use utf-8, cp1251 or cp1252")
    return _ALIASES[key]


@lru_cache(maxsize=None)
def high_table(encoding: str) -> tuple[str, str, str]:
    """(latin1_chars, codepage_chars, undefined_latin1_chars) for bytes 0x80-0xFF."""
    enc = canonical_encoding(encoding)
    latin1, target, undefined = [], [], []
    for byte in range(0x80, 0x100):
        raw = bytes([byte])
        try:
            ch = raw.decode(enc)
        except UnicodeDecodeError:
            undefined.append(chr(byte))
            continue
        latin1.append(chr(byte))
        target.append(ch)
    return "".join(latin1), "".join(target), "".join(undefined)


def _char_class(chars: str) -> str:
    return "[" + "".join("\\x{%04X}" % ord(c) for c in chars) + "]"


def decode_bytes(col: Column, encoding: str) -> tuple[Column, Column]:
    """Decode a binary column; returns (text, bad) where ``bad`` marks byte
    sequences that are invalid or undefined in ``encoding``."""
    enc = canonical_encoding(encoding)
    if enc == UTF8:
        raw = col.cast("string")
        bad = ~F.call_function("is_valid_utf8", raw)
        return F.call_function("make_valid_utf8", raw), bad
    latin1, target, undefined = high_table(enc)
    text = F.decode(col, "ISO-8859-1")
    bad = text.rlike(_char_class(undefined)) if undefined else F.lit(False)
    return F.translate(text, latin1, target), bad


def encodable_in(col: Column, encoding: str) -> Column:
    """True where every character of ``col`` has a byte in ``encoding``."""
    enc = canonical_encoding(encoding)
    if enc == UTF8:
        return F.lit(True)
    _, target, _ = high_table(enc)
    # A pattern with all characters of the page would try them one after the other.
    return ~F.translate(col, target, "").rlike("[^\\x00-\\x7F]")


def to_latin1_stand_in(col: Column, encoding: str) -> Column:
    """Map code-page characters to the ISO-8859-1 characters of the same byte, so a
    writer using ISO-8859-1 emits the code page's bytes."""
    latin1, target, _ = high_table(canonical_encoding(encoding))
    return F.translate(col, target, latin1)
