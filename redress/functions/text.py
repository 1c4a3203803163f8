"""Unicode-aware text splitting and cleaning.

Combining marks count as word characters, so Hindi words are not split at their vowel signs.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\p{IsWhite_Space}"
WORD_CHAR = r"[\p{L}\p{M}\p{Nd}_]"
_DEVANAGARI = r"\p{InDevanagari}"

# Java lookbehind steps by whole code points only if the pattern contains one above U+FFFF.
# U+10400 is a letter, so adding it leaves the character class unchanged.
_PRECEDING_WORD_CHAR = WORD_CHAR.replace("_", "_\U00010400")
WORD_BOUNDARY = f"(?:(?<!{_PRECEDING_WORD_CHAR})(?={WORD_CHAR})|(?<={_PRECEDING_WORD_CHAR})(?!{WORD_CHAR}))"

# ASCII punctuation, except $ < > { }, which appear in amounts and placeholders.
_PUNCTUATION = r"""[!"#%&'()*+,\-./:;=?@\[\\\]^_`|~]"""
# Cleaning deletes these characters without inserting a space, joining the adjacent text.
_JOINER = r"[/\\\n\t]"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return ~text.rlike(f"[^{WHITESPACE}]")


def is_missing(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | is_blank(text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE}++|{WHITESPACE}(?<!{WHITESPACE}{WHITESPACE}){WHITESPACE}*+\z",
        "",
    )


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, a grouping key that avoids shuffling the full text."""
    return F.unhex(F.sha2(text, 256))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of the pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_on_space(text: Column) -> Column:
    """Split on each space, keeping empty tokens."""
    return F.split(text, " ")


def piece_count(text: Column) -> Column:
    """Count the tokens that ``split_on_space`` would return, without building the array."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def extract_letter_words(text: Column) -> Column:
    """Extract lowercased runs of letters and combining marks."""
    return extract_matches(F.lower(text), r"[\p{L}\p{M}]+")


def truncate_words(text: Column, max_words: int) -> Column:
    """Return the first ``max_words`` whitespace-delimited words, joined by single spaces."""
    return F.array_join(
        F.slice(extract_matches(text, f"[^{WHITESPACE}]+"), 1, max_words), " "
    )


def normalize_ascii(text: Column, keep_tags: Collection[str] = ()) -> Column:
    """Lowercase, then keep only ASCII letters and digits, whitespace and the given ``<tag>``s."""
    disallowed = _outside_tags(
        f"[^a-z0-9 {WHITESPACE}]", [tag.lower() for tag in keep_tags]
    )
    return F.regexp_replace(F.lower(text), disallowed, "")


def normalize_digits(text: Column) -> Column:
    """Convert Devanagari digits to ASCII."""
    for value, digit in enumerate("०१२३४५६७८९"):
        text = F.replace(text, F.lit(digit), F.lit(str(value)))
    return text


def is_mostly_devanagari(text: Column) -> Column:
    """Check whether Devanagari characters outnumber ASCII letters."""

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    # Two cheap checks short-circuit the counting for most English text.
    has_devanagari = (F.octet_length(text) > F.length(text)) & text.rlike(_DEVANAGARI)
    return has_devanagari & (count_chars(_DEVANAGARI) > count_chars("A-Za-z"))


def clean_redactions(text: Column, keep_tags: Collection[str] = ()) -> Column:
    """Remove ``XXXX`` redaction markers, most punctuation and extra whitespace.

    Slashes, backslashes, line feeds and tabs are deleted, joining the adjacent text. A word that
    starts with a marker is removed entirely; a marker inside a word becomes a space. ``<tag>``
    placeholders listed in ``keep_tags`` are preserved.
    """
    can_fuse = all(
        re.fullmatch(r"\w+", tag) and "xx" not in tag.lower() for tag in keep_tags
    )
    for pattern, replacement in (
        _fused_cleaning_steps if can_fuse else _sequential_cleaning_steps
    )(keep_tags):
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def _sequential_cleaning_steps(tags: Collection[str]) -> list[tuple[str, str]]:
    """Return the (pattern, replacement) cleaning steps. Each step rechecks for placeholders."""
    return [
        (_outside_tags(_JOINER, tags), ""),
        (_outside_tags(f"[xX][xX](?<!{_PRECEDING_WORD_CHAR}..){WORD_CHAR}*", tags), ""),
        (_outside_tags(f"{_PUNCTUATION}|[xX][xX]+", tags), " "),
        (_outside_tags(f"{WHITESPACE}(?:{WHITESPACE}+|(?<! ))", tags), " "),
    ]


def _fused_cleaning_steps(tags: Collection[str]) -> list[tuple[str, str]]:
    """Return a two-pass equivalent of ``_sequential_cleaning_steps``.

    Tags must not contain whitespace or anything that cleaning deletes.

    Each pass decodes and copies the whole text. Both patterns start with one character class,
    which lets Java skip all other characters quickly, then use lookbehind to check what matched.
    """
    joiner = _JOINER[1:-1]
    word_char = _PRECEDING_WORD_CHAR[1:-1]
    word_start = f"(?<![{word_char}{joiner}][xX{joiner}])"
    double_x = f"(?:(?<=[xX])|(?<![xX]){_JOINER}*+[xX]){_JOINER}*+[xX]"
    delete_pattern = (
        f"[xX{joiner}](?:{word_start}{double_x}[{word_char}{joiner}]*+|(?<![xX]))"
    )

    separators = _PUNCTUATION[1:-1] + WHITESPACE
    separator_run = f"(?:[{separators}]++|[xX][xX]++)"
    not_single_space = f"(?:(?<! )|(?={separator_run}))"
    not_single_x = "(?:(?<![xX])|[xX]++)"
    separator_pattern = f"[xX{separators}]{not_single_space}" + _outside_tags(
        f"{not_single_x}{separator_run}*+", tags
    )
    return [(delete_pattern, ""), (separator_pattern, " ")]


def _outside_tags(pattern: str, tags: Collection[str]) -> str:
    """Wrap the pattern to reject matches that end inside a ``<tag>`` placeholder."""
    if not tags:
        return pattern
    tag_pattern = "|".join(map(re.escape, tags))
    return (
        f"(?>{pattern})(?<!<(?=(?:{tag_pattern})>)[^<>]{{0,{max(map(len, tags))}}}>?)"
    )
