"""Identifier quoting and normalization of column names and place names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    decode,
    encode,
    floor,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
)

# The same characters that str.strip() removes.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# Unicode planes that contain combining marks or decomposable characters.
_ACCENTED_PLANES = (0, 1, 2, 14)
# Hangul syllable code points are ordered by initial consonant, vowel and optional final consonant.
_HANGUL_SYLLABLE_PATTERN = r"[\uAC00-\uD7A3]"
_FIRST_SYLLABLE = 0xAC00
_FIRST_INITIAL = 0x1100
_FIRST_VOWEL = 0x1161
_NO_FINAL = 0x11A7
_N_VOWELS, _N_FINALS = 21, 28


def quote(name: str) -> str:
    """Quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quote(name))


def normalize_name(name: str) -> str:
    """Trim a column name, replace spaces with underscores and convert it to uppercase."""
    return name.strip().replace(" ", "_").upper()


def normalized_name(name: Column) -> Column:
    """Apply :func:`normalize_name` to column values, such as the fields of a CSV header."""
    return upper(
        translate(regexp_replace(name, _OUTER_WHITESPACE_PATTERN, ""), " ", "_")
    )


def fold_name(name: Column) -> Column:
    """Normalize a name to a match key that ignores case, accents, Unicode form and extra spaces."""
    decomposed = concat_ws("", transform(split(name, ""), _decompose_hangul))
    normalized = when(name.rlike(_HANGUL_SYLLABLE_PATTERN), decomposed).otherwise(name)
    unaccented = translate(normalized, *_build_accent_translation())
    return trim(regexp_replace(upper(unaccented), " {2,}", " "))


def _decompose_hangul(character: Column) -> Column:
    """Decompose a Hangul syllable into jamo, leaving other characters unchanged."""
    index = (
        conv(F.hex(encode(character, "UTF-16BE")), 16, 10).cast("long")
        - _FIRST_SYLLABLE
    )
    jamo = [
        _FIRST_INITIAL + floor(index / (_N_VOWELS * _N_FINALS)),
        _FIRST_VOWEL + floor(index / _N_FINALS) % _N_VOWELS,
        when(index % _N_FINALS > 0, _NO_FINAL + index % _N_FINALS),
    ]
    decomposed = decode(unhex(concat_ws("", *map(F.hex, jamo))), "UTF-16BE")
    return when(character.rlike(_HANGUL_SYLLABLE_PATTERN), decomposed).otherwise(
        character
    )


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments for stripping accents, using the Unicode database.

    Spark has no function for canonical decomposition. Precomposed letters map to their base
    letter; combining marks come last and have no replacement, so they are removed.
    """
    characters = [
        chr(plane << 16 | code) for plane in _ACCENTED_PLANES for code in range(2**16)
    ]
    marks = dict.fromkeys(
        c for c in characters if unicodedata.category(c).startswith("M")
    )
    base_by_char = {}
    for character in filter(unicodedata.decomposition, characters):
        base = [
            part
            for part in unicodedata.normalize("NFD", character)
            if part not in marks
        ]
        if len(base) == 1 and base != [character]:
            base_by_char[character] = base[0]
    return "".join([*base_by_char, *marks]), "".join(base_by_char.values())
