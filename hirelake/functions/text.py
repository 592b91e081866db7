"""Column expressions that read job-posting text.

Every function takes and returns a :class:`pyspark.sql.Column` and is built only
from Spark's built-in functions, so the whole enrichment stays inside the JVM
(no Python worker round trips) and is planned as plain projections.

Word characters are Unicode letters, Unicode digits and the underscore
throughout; boundaries are written as look-arounds on that class.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schema import LEVEL_LABELS, NUMBER_WORDS

WORD_CHAR = r"[\p{L}\p{N}_]"
NOT_AFTER_WORD = rf"(?<!{WORD_CHAR})"
NOT_BEFORE_WORD = rf"(?!{WORD_CHAR})"

# White space as a text trimmer sees it: ASCII space and controls plus Unicode separators.
WHITE_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"

# A years-of-experience phrase: a number, an optional "-number", an optional
# "to" or "+", an optional number, then year / years / yr / yrs ending a word.
# Quantifiers are possessive: no alternative split of a space run can change
# the match, and runs of spaces cannot make the engine backtrack.
EXPERIENCE_PATTERN = (
    NOT_AFTER_WORD
    + r"([0-9]++)(?:\s*+-\s*+[0-9]++)?\s*+(?:to|\+)?\s*+[0-9]*+\s*+(?:years?|yrs?)"
    + NOT_BEFORE_WORD
)

# One salary side after "$" and "K" are removed: optional "+", then digits only.
AMOUNT_PATTERN = rf"^{WHITE_SPACE}*+\+?([0-9]+){WHITE_SPACE}*+$"

# The first seniority word, any case, as a whole word.
LEVEL_PATTERN = (
    "(?iu)"
    + NOT_AFTER_WORD
    + "("
    + "|".join(re.escape(k) for k in LEVEL_LABELS)
    + ")"
    + NOT_BEFORE_WORD
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def replace_words(c: Column | str, words: Mapping[str, str] = NUMBER_WORDS) -> Column:
    """Replace every whole word that is a key of ``words`` by its value.

    The text is cut at the listed words only; their values are put between the
    pieces, so everything else is kept byte for byte. Matching is
    case-sensitive. Null stays null.
    """
    lookup = _literal_map(words)
    # The first letter is tested first: it rules out most places in a text.
    initials = "".join(sorted({re.escape(w[0]) for w in words}))
    listed = f"(?=[{initials}]){word_pattern(words)}"
    pieces = F.split(_as_col(c), listed, -1)
    found = F.regexp_extract_all(_as_col(c), F.lit(listed), F.lit(0))
    # There is one piece more than words.
    return F.array_join(
        F.zip_with(pieces, found, lambda p, w: F.concat(p, F.coalesce(F.try_element_at(lookup, w), F.lit("")))), ""
    )


def number_words(c: Column | str) -> Column:
    """Rewrite the whole lower-case words one .. twenty as digits."""
    return replace_words(c, NUMBER_WORDS)


def first_line(c: Column | str) -> Column:
    """Text before the first line feed (a carriage return before it is kept)."""
    return F.substring_index(_as_col(c), "\n", 1)


def experience_phrase(c: Column | str) -> Column:
    """The whole first experience phrase, '' when there is none."""
    return F.regexp_extract(_as_col(c), EXPERIENCE_PATTERN, 0)


def experience_text(phrase: Column | str) -> Column:
    """Leading number of an experience phrase, as written ('' for no phrase)."""
    return F.regexp_extract(_as_col(phrase), "^[0-9]+", 0)


def min_years(phrase: Column | str, cap: int = 20) -> Column:
    """Smallest number of the phrase that is at most ``cap``, else null."""
    numbers = F.transform(
        F.regexp_extract_all(_as_col(phrase), F.lit("[0-9]+"), 0),
        lambda x: x.try_cast("int"),
    )
    return F.array_min(F.filter(numbers, lambda x: x <= F.lit(cap)))


def _salary_side(part: Column, cut_at_paren: bool, scale: int) -> Column:
    text = F.substring_index(part, "(", 1) if cut_at_paren else part
    digits = F.nullif(F.regexp_extract(text, AMOUNT_PATTERN, 1), F.lit(""))
    return F.try_multiply(digits.try_cast("int"), F.lit(scale))


def salary_bounds(
    c: Column | str, strict_min: bool = False, scale: int = 1000
) -> tuple[Column, Column]:
    """Lower and upper salary bounds of an estimate such as ``$80K-$150K (est.)``.

    ``$`` and upper-case ``K`` are deleted, the rest is split on ``-`` and each
    side, cut at its first ``(``, must be an optional ``+`` and digits; it is
    then multiplied by ``scale``. With ``strict_min`` the lower side is not cut
    at ``(``. A side that does not parse, or overflows an int, is null.
    """
    cleaned = F.translate(_as_col(c), "$K", "")
    low = F.split_part(cleaned, F.lit("-"), F.lit(1))
    high = F.split_part(cleaned, F.lit("-"), F.lit(2))
    return _salary_side(low, not strict_min, scale), _salary_side(high, True, scale)


def midpoint(low: Column | str, high: Column | str) -> Column:
    """Mean of two bounds as double; null when either is null."""
    return (_as_col(low).cast("double") + _as_col(high).cast("double")) / F.lit(2.0)


def level_keyword(c: Column | str, labels: Mapping[str, str] = LEVEL_LABELS) -> Column:
    """Label of the leftmost seniority word, any case; null without one."""
    lookup = _literal_map(labels)
    word = F.lower(F.regexp_extract(_as_col(c), LEVEL_PATTERN, 1))
    return F.try_element_at(lookup, word)


def fill_level(level: Column | str, years: Column | str, threshold: int = 3) -> Column:
    """Keyword level, else Regular for at most ``threshold`` years, else Senior."""
    return F.coalesce(
        _as_col(level),
        F.when(_as_col(years) <= F.lit(threshold), F.lit("Regular")).otherwise(F.lit("Senior")),
    )


def contains_any(c: Column | str, phrases: Iterable[str]) -> Column:
    """True when the text contains any phrase as a substring; null for null text."""
    text = _as_col(c)
    out = None
    for p in phrases:
        hit = text.contains(p)
        out = hit if out is None else (out | hit)
    return out


def word_pattern(phrases: Iterable[str]) -> str:
    """Regex matching any phrase with no word character right before or after."""
    alternatives = "|".join(re.escape(p) for p in phrases)
    return f"{NOT_AFTER_WORD}(?:{alternatives}){NOT_BEFORE_WORD}"


def contains_word(c: Column | str, phrases: Iterable[str]) -> Column:
    """True when any phrase occurs as a whole word or phrase; null for null text.

    A whole-word match is also a substring match, so the plain substring test
    runs first and the regular expression (whose leading look-behind rules
    out a fast literal search) only runs on texts that contain a phrase.
    """
    phrases = list(phrases)
    text = _as_col(c)
    return contains_any(text, phrases) & text.rlike(word_pattern(phrases))


def tokens(c: Column | str) -> Column:
    """Maximal runs of Unicode letters, then lower-cased; an empty array for null text.

    Lower-casing first would split words: a capital dotted I becomes a letter and a mark.
    """
    return F.coalesce(
        F.transform(F.regexp_extract_all(_as_col(c), F.lit(r"\p{L}+"), 0), F.lower),
        F.array().cast("array<string>"),
    )
