"""Text normalization and the join key for matching place names."""

import unicodedata
from functools import cache

from pumpwatch.functions.sql import quote

# Unicode has no space separator above U+3000 and no canonical decomposition above plane 2.
_SPACE_SEPARATORS = "".join(
    char for char in map(chr, range(0x3001)) if unicodedata.category(char) == "Zs"
)
_DECOMPOSABLE_RANGE = range(0xC0, 0x30000)

# The Hangul jamo ranges that compose into syllables, and the first code point of each range.
_INITIAL = r"[\x{1100}-\x{1112}]"
_VOWEL = r"[\x{1161}-\x{1175}]"
_FINAL = r"[\x{11A8}-\x{11C2}]"
_HANGUL_SYLLABLE_PATTERN = r"[\x{AC00}-\x{D7A3}]"
_FIRST_INITIAL = 0x1100
_FIRST_VOWEL = 0x1161
_FIRST_FINAL = 0x11A8
_FIRST_SYLLABLE = 0xAC00


def trim(text: str) -> str:
    """Remove Unicode space separators, such as the no-break space, from both ends. Tabs are preserved."""
    return f"IF(octet_length({text}) = length({text}), trim({text}), {_trim_separators(text)})"


def normalize_label(text: str) -> str:
    """Trim and uppercase, preserving accents and inner spaces."""
    return f"upper({trim(text)})"


def strip_accents(text: str) -> str:
    """Strip precomposed and combining accents, then recompose. Non-decomposable letters, such as º and ł, are kept."""
    accented, unaccented = _build_accent_table()
    stripped = rf"regexp_replace({text}, r'\p{{M}}', '')"
    composed = f"IF({text} RLIKE r'{_VOWEL}|{_FINAL}', {_compose_hangul_syllables(stripped)}, {stripped})"
    return f"translate({composed}, {quote(accented)}, {quote(unaccented)})"


def match_key(text: str) -> str:
    """Build the join key for a name: strip accents, lowercase, collapse whitespace and trim.

    Most names are already clean ASCII and take a fast path that skips the expensive steps.
    """
    is_clean_ascii = rf"{text} RLIKE r'\A[ -~]*+\z' AND NOT contains({text}, '  ')"
    normalized = rf"regexp_replace(lower({strip_accents(text)}), r'[ \t\n\f\r]+', ' ')"
    return f"IF({is_clean_ascii}, lower(trim({text})), {_trim_separators(normalized)})"


def base_name(path: str) -> str:
    """Return the part of a path after its last slash."""
    return f"substring_index({path}, '/', -1)"


def _trim_separators(text: str) -> str:
    return f"btrim({text}, '{_SPACE_SEPARATORS}')"


def _compose_hangul_syllables(text: str) -> str:
    """Apply the Unicode Hangul composition algorithm. No other characters compose once combining marks are removed."""
    parts = f"regexp_extract_all({text}, r'(?s){_INITIAL}{_VOWEL}{_FINAL}?|{_HANGUL_SYLLABLE_PATTERN}{_FINAL}|.', 0)"
    final_index = f"greatest(ascii(right(part, 1)) - {_FIRST_FINAL} + 1, 0)"
    initial_vowel_index = f"(ascii(part) - {_FIRST_INITIAL}) * 21 + ascii(substr(part, 2)) - {_FIRST_VOWEL}"
    to_char = "decode(unhex(hex({})), 'UTF-16BE')".format
    composed = f"""CASE WHEN length(part) = 1 THEN part
        WHEN ascii(part) < {_FIRST_SYLLABLE} THEN {to_char(f"{_FIRST_SYLLABLE} + ({initial_vowel_index}) * 28 + {final_index}")}
        WHEN (ascii(part) - {_FIRST_SYLLABLE}) % 28 = 0 THEN {to_char(f"ascii(part) + {final_index}")}
        ELSE part END"""
    return f"array_join(transform({parts}, part -> {composed}), '')"


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the canonically decomposable characters and their base characters as parallel strings."""
    table = {}
    for char in filter(unicodedata.decomposition, map(chr, _DECOMPOSABLE_RANGE)):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char:
            table[char] = base
    return "".join(table), "".join(table.values())
