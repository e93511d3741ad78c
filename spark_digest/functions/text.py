"""Expressions that clean text and split it into lines, sentences and words."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag, which may span lines.
TAG_PATTERN = "<[^>]*>"

# Words whose period does not end a sentence. Initials such as U.S. or i.e. are matched by regex.
ABBREVIATIONS = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Jr", "vs")

# Characters allowed in a word, for use inside a regex character class. The ASCII ones are listed
# explicitly because Java matches listed characters by table lookup, which is far faster than ranges.
ASCII_WORD_CHARACTERS = string.ascii_letters + string.digits + "_"
UNICODE_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"

LINE_BREAK = r"\r\n|\n|\r"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into one space and trim the result."""
    # A single space is not matched, which saves a replacement for nearly every word.
    return F.trim(F.regexp_replace(text, r"\s(?:\s++|(?<! ))", " "))


def strip_markup(text: Column, patterns: Sequence[str] = (TAG_PATTERN,)) -> Column:
    """Replace every match of each pattern with a space."""
    for pattern in patterns:
        text = (
            _strip_tags(text)
            if pattern == TAG_PATTERN
            else F.regexp_replace(text, pattern, " ")
        )
    return text


def _strip_tags(text: Column) -> Column:
    # Anchoring each match to the end of the previous one keeps the search linear. TAG_PATTERN alone
    # would rescan to the end of the text for every unclosed "<".
    stripped = F.regexp_replace(text, r"\G([^<]*)<[^>]*>", "$1 ")
    return F.when(text.contains("<"), stripped).otherwise(text)


def clean(text: Column, patterns: Sequence[str] = (TAG_PATTERN,)) -> Column:
    """Strip markup, then normalize whitespace. HTML entities and script bodies are kept as text."""
    return normalize_whitespace(strip_markup(text, patterns))


def abbreviation_pattern(abbreviations: Sequence[str], openers: str = '("') -> str:
    """Build a regex that matches from the first period of an abbreviation through its last.

    An abbreviation must be at the start of the text, or follow a space or one of ``openers``.
    """
    start = f"(?<![^ {openers}])"
    initials = rf"(?<={start}[A-Za-z]\.)(?:[A-Za-z]\.)++"
    if not abbreviations:
        return rf"\.{initials}"
    alternatives = "|".join(re.escape(word) for word in abbreviations)
    return rf"\.(?:{initials}|(?<={start}(?:{alternatives})\.))"


def sentence_array(
    cleaned: Column, abbreviations: Sequence[str] = ABBREVIATIONS
) -> Column:
    """Split cleaned text into sentences in a single pass.

    A sentence ends at a space that follows one of ``.!?;`` and any closing quotes or brackets.
    The final period of an abbreviation does not end a sentence. Empty text yields an empty array.
    """
    inner_punctuation = r"""[.!?;](?!["')\]]*+ )"""
    body = f"(?:[^.!?;]+|{abbreviation_pattern(abbreviations)}|{inner_punctuation})*+"
    return F.regexp_extract_all(cleaned, F.lit(rf"(?!\z)({body}[^ ]*) ?"), 1)


def token_array(cleaned: Column) -> Column:
    """Split cleaned text into tokens on spaces."""
    return F.split(cleaned, " ")


def normalize(
    cleaned: Column,
    word_characters: str = ASCII_WORD_CHARACTERS,
    lowercase: bool = True,
) -> Column:
    """Remove everything except word characters and spaces. Some tokens may become empty."""
    stripped = F.regexp_replace(cleaned, f"[^{word_characters} ]", "")
    return F.lower(stripped) if lowercase else stripped


def join_lines(text: Column) -> Column:
    """Drop one trailing line break and replace each remaining one with a space."""
    return F.regexp_replace(
        F.regexp_replace(text, rf"(?:{LINE_BREAK})\z", ""), LINE_BREAK, " "
    )
