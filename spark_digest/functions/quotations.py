"""Sentence segmentation expressions for text that contains quotations and lists.

Whitespace is first normalized to single characters: a carriage return between paragraphs, a line
feed before a list item, and otherwise a space. A single regex then extracts the sentences.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_digest.functions import text

# List item markers: a bullet, or a number or letter with a period or in parentheses.
_DOTTED_NUMBER = r"(?:\d{1,3}\.){1,3}"
LIST_MARKER = rf"(?:[-*•]|{_DOTTED_NUMBER}|\(?(?:[a-z]|\d{{1,3}})\))"

# Verbs that attribute a quoted question or exclamation to its speaker.
SPEECH_VERBS = (
    "added",
    "answered",
    "asked",
    "asks",
    "cried",
    "replied",
    "said",
    "says",
    "shouted",
)

# Maximum continuation paragraphs per quotation. The limit keeps the search for its end linear.
_MAX_QUOTE_PARAGRAPHS = 64

# A straight quote opens a quotation only before a word and closes it only after one.
_BEFORE_WORD = r"(?<![^\s(\[—].)(?!\s)"
_AFTER_WORD = r"(?<!\s.)(?![\p{L}\d])"


def _quotation_pattern(opener: str, body: str, closer: str) -> str:
    return rf"{opener}(?:{body})*+(?:\r{opener}(?:{body})*+){{0,{_MAX_QUOTE_PARAGRAPHS}}}+{closer}"


_INCH_MARK = r'(?<=\d)"(?= \p{Ll})'
_APOSTROPHE = r"(?<=[\p{L}\d])['’]|(?<=\.)['’](?=\p{L})"
_QUOTE_PATTERNS = {
    "straight": _quotation_pattern(
        f'"{_BEFORE_WORD}', rf'[^"\r]+|{_INCH_MARK}', f'"{_AFTER_WORD}'
    ),
    "curly": _quotation_pattern("“", r"[^“”\r]+", "”"),
    "angle": _quotation_pattern("«", r"[^«»\r]+", "»"),
    "mismatched": _quotation_pattern(
        f'["“«]{_BEFORE_WORD}', r'[^"“”«»\r]+', f'["”»]{_AFTER_WORD}'
    ),
    "single": _quotation_pattern(
        f"['‘]{_BEFORE_WORD}", rf"[^'‘’\r]+|{_APOSTROPHE}", f"['’]{_AFTER_WORD}"
    ),
}
QUOTATION = f"(?:{'|'.join(_QUOTE_PATTERNS.values())})"


def quoted_sentence_array(
    raw: Column,
    markup_patterns: Sequence[str] = (text.TAG_PATTERN,),
    abbreviations: Sequence[str] = text.ABBREVIATIONS,
) -> Column:
    """Split raw text into sentences that can each stand alone in a summary.

    These rules apply in addition to those of :func:`spark_digest.functions.text.sentence_array`:

    * A quotation is never split, whether its quotes are straight, curly, angled, single or
      mismatched, even if it contains a list or is reopened in the next paragraph. An unclosed
      quotation is treated as plain text.
    * A quotation with terminal punctuation ends the sentence, unless a speaker attribution follows,
      as in ``"Is it so?" she asked.``
    * A list item starts a new sentence, which includes the item's number.
    * A blank line ends a sentence and any unclosed quotation.

    Joining the sentences with spaces reproduces the cleaned text.
    """
    if text.TAG_PATTERN in markup_patterns:
        raw = F.regexp_replace(raw, "</?(?i:li|ol|ul)(?: [^<>]*+)?>", "\n\n$0")
    normalized = _split_inline_list_items(
        _normalize_line_breaks(text.strip_markup(raw, markup_patterns))
    )
    sentences = F.regexp_extract_all(
        normalized, F.lit(_sentence_pattern(abbreviations))
    )
    return F.transform(
        sentences, lambda sentence: F.regexp_replace(sentence, r"[\n\r]", " ")
    )


def _normalize_line_breaks(raw: Column) -> Column:
    """Keep only paragraph and list item breaks. A capitalized next line ends a list item."""
    lines = F.regexp_replace(raw, r"\r\n?", "\n")
    item_start = rf"[ \t]*+{LIST_MARKER}[ \t]"
    with_item_breaks = F.regexp_replace(
        lines, rf"(?md)^({item_start}.*+\n)(?=\p{{Lu}})", "$1\n"
    )

    def normalize_paragraph(paragraph: Column) -> Column:
        return _clean_segments(
            paragraph, rf"\n(?={item_start})", text.normalize_whitespace, "\n"
        )

    return _clean_segments(with_item_breaks, r"\n[ \t]*+\n", normalize_paragraph, "\r")


def _clean_segments(
    column: Column, pattern: str, clean_fn: Callable[[Column], Column], separator: str
) -> Column:
    return F.array_join(
        F.array_remove(F.transform(F.split(column, pattern), clean_fn), ""), separator
    )


def _split_inline_list_items(normalized: Column) -> Column:
    """Insert a line break between an inline item lacking final punctuation and the next number."""

    def number_pattern(last_digit: int) -> str:
        return rf"\(?(?:\d{{1,3}}\.)?\d{{0,2}}{last_digit % 10}[.)] "

    item_patterns = (
        rf"{number_pattern(n)}[^.!?;)\n\r]*?(?= {number_pattern(n + 1)})"
        for n in range(10)
    )
    return F.regexp_replace(
        normalized, rf"(?=[\d(])(?<!\S)({'|'.join(item_patterns)}) ", "$1\n"
    )


def _sentence_pattern(abbreviations: Sequence[str]) -> str:
    """Build the sentence regex: optional list number, body, and final quotation or punctuation."""
    body_patterns = {
        "plain text": r"""[^.!?;…"“«'‘\n\r]+""",
        "quotation within the sentence": f"{QUOTATION}{{1}}+(?!{_quotation_end_pattern()})",
        "apostrophe, or quote that is left open": f"""(?!{QUOTATION})["“«'‘]""",
        "abbreviation": text.abbreviation_pattern(
            abbreviations, openers=r"""(\["“«'‘\n\r"""
        ),
        "first number of a list in the line": r"\.(?<=: \d{1,2}\.|: \d{1,2}\.\d{1,2}\.)",
        "pause": r"(?:…|\.{3})(?= \p{Ll})",
        "mark that no space follows": r"""[.!?;…](?!["'”’»)\]]*+ )""",
    }
    return rf"(?!\z)((?:{_DOTTED_NUMBER} )?(?:{'|'.join(body_patterns.values())})*+{QUOTATION}?\S*)\s?"


def _quotation_end_pattern() -> str:
    """Build a regex for a sentence end after a quotation, excluding attributions and initials."""
    closer = """["”»'’]"""
    named_speaker = rf"(?:\p{{Lu}}[\p{{L}}.]*+ ){{1,3}}(?:{'|'.join(SPEECH_VERBS)})\b"
    attribution = rf"(?<=[!?…]{closer} )(?:\p{{Ll}}|{named_speaker})"
    initials = rf"(?<=\.[A-Za-z]\.{closer} )\p{{Ll}}"
    return rf"""(?<=[.!?…]["”'’)\]]?{closer})[)\]]*+ (?!{attribution}|{initials})"""
