"""Text column expressions: trimming, marker removal, field splitting, charset repair.

All of them are native Spark expressions, so they run inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the registry appends to prudential bank names.
PRUDENTIAL_MARKER = " - PRUDENCIAL"
# Marker the complaint files append to conglomerate institution names.
CONGLOMERATE_MARKER = " (conglomerado)"

# Every character that Unicode calls white space. A plain trim by them is many times faster than a pattern.
_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, NBSP, ...)."""
    return F.btrim(col_of(c), F.lit(_SPACE))


def clean_text(c: str | Column) -> Column:
    """Trim white space; an empty result becomes null."""
    t = trim_space(c)
    return F.when(t != "", t)


def remove_literal(c: str | Column, marker: str) -> Column:
    """Remove every occurrence of a literal text, with no trimming; null stays null."""
    return F.replace(col_of(c), F.lit(marker), F.lit(""))


def strip_marker(c: str | Column, marker: str) -> Column:
    """Remove every occurrence of a literal marker, then trim white space."""
    return trim_space(remove_literal(c, marker))


def split_fields(c: str | Column, sep: str = ";") -> Column:
    """Split on every literal separator; quotes are data, empty fields kept."""
    import re
    return F.split(col_of(c), re.escape(sep), -1)


def field(c: str | Column, index: int, sep: str = ";") -> Column:
    """Field ``index`` (from 0) of a delimited line, null when absent."""
    return F.get(split_fields(c, sep), index)


def encode_line(cols: list[str | Column], sep: str = ";") -> Column:
    """Join fields into one delimited line; a null field is empty text."""
    return F.concat_ws(sep, *[F.coalesce(col_of(c), F.lit("")) for c in cols])


def _cp1252_repairs() -> tuple[str, str]:
    """Characters U+0080..U+009F and the Windows-1252 characters of the same bytes.

    Built from Python's own cp1252 codec; the five bytes the code page leaves
    undefined are not listed, so they stay as they are.
    """
    src, dst = [], []
    for byte in range(0x80, 0xA0):
        try:
            ch = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(byte))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_FROM, _CP1252_TO = _cp1252_repairs()


def repair_cp1252(c: str | Column) -> Column:
    """Undo an ISO-8859-1 reading of Windows-1252 bytes (U+0096 back to an en dash)."""
    return F.translate(col_of(c), _CP1252_FROM, _CP1252_TO)


def _accent_table() -> tuple[str, str]:
    """Latin-1 letters with accents and their base letters, built from Unicode data."""
    src, dst = [], []
    for code in range(0xC0, 0x100):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()
# Dash spellings that one header shows depending on the charset it was read with:
# en dash, the C1 control of byte 0x96, the replacement character.
DASH_VARIANTS = "–\u0096�"


def _accented_latin() -> tuple[str, str]:
    """Every precomposed letter with an ASCII base, the bases, then the combining marks, which stand for nothing."""
    bases = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
    made = {c: b for c, b in bases.items() if b != c and b.isascii()}
    return "".join(made) + "".join(map(chr, range(0x300, 0x370))), "".join(made.values())


_LATIN, _LATIN_BASES = _accented_latin()


def without_accents(c: str | Column) -> Column:
    """Latin letters without their accents, written as one character or with combining marks."""
    return F.translate(col_of(c), _LATIN, _LATIN_BASES)


def fold_header(c: str | Column) -> Column:
    """Comparable form of a header: no case or accents, '_' as space, one dash, single spaces."""
    x = F.lower(F.translate(col_of(c), _ACCENTED, _UNACCENTED))
    x = F.translate(x, "_" + DASH_VARIANTS, " " + "-" * len(DASH_VARIANTS))
    x = F.regexp_replace(x, " +", " ")
    return F.trim(x)


def fold_header_py(text: str) -> str:
    """The same folding as ``fold_header``, for constant header names."""
    table = str.maketrans(_ACCENTED, _UNACCENTED)
    x = text.translate(table).lower()
    x = x.translate(str.maketrans("_" + DASH_VARIANTS, " " + "-" * len(DASH_VARIANTS)))
    while "  " in x:
        x = x.replace("  ", " ")
    return x.strip(" ")
