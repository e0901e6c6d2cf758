"""Title, tag, channel and description features as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcast.functions.parse import is_missing_text

# Words counted in descriptions (each word counts once when present as a
# substring of the lower-case description).
DESCRIPTION_KEYWORDS = [
    "tutorial", "review", "vlog", "recipe", "guide", "tips",
    "how to", "best", "top", "learn", "make", "easy",
]

# Video links in descriptions; a parameter of the jobs.
LINK_PATTERN = r"vidhub\.example|vh\.example"

# Chapter times such as 1:23 or 12:05.
CHAPTER_TIME_PATTERN = r"\d{1,2}:\d{2}"

# Question and exclamation marks, ASCII and full-width.
PUNCT_PATTERN = "[?!？！]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_length(title: str | Column) -> Column:
    """Code points of the title; a missing title has length 0."""
    return F.coalesce(F.length(_col(title)), F.lit(0)).cast("int")


def question_exclamation_count(title: str | Column) -> Column:
    """ASCII '?' and '!' in the title."""
    t = F.coalesce(_col(title), F.lit(""))
    return (F.length(t) - F.length(F.translate(t, "?!", ""))).cast("int")


def has_punct(title: str | Column) -> Column:
    """1 when the title has '?', '!', '？' or '！'."""
    return F.coalesce(_col(title).rlike(PUNCT_PATTERN), F.lit(False)).cast("int")


def upper_count(title: str | Column) -> Column:
    """Characters with the Unicode uppercase property (letters such as 'Ⅳ' included)."""
    return F.coalesce(F.regexp_count(_col(title), F.lit(r"\p{IsUppercase}")), F.lit(0)).cast("int")


def upper_ratio(title: str | Column) -> Column:
    n = title_length(title)
    return F.when(n > 0, upper_count(title) / n).otherwise(F.lit(0.0))


def title_words(title: str | Column) -> Column:
    """The distinct words (runs of letters and digits) of the lower-case title, sorted; null gives none."""
    words = F.regexp_extract_all(F.lower(F.coalesce(_col(title), F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(words))


def trimmed_tags(tags: str | Column, delimiter_regex: str = ",", nan_is_missing: bool = True) -> Column:
    """Array of trimmed, non-empty pieces; missing tag text gives an empty array.

    With ``nan_is_missing`` the text 'nan' (any case, left by CSV exports for
    empty cells) counts as missing; otherwise it is an ordinary tag.
    """
    t = _col(tags)
    pieces = F.filter(F.transform(F.split(t, delimiter_regex, -1), lambda x: F.trim(x)), lambda x: x != "")
    missing = is_missing_text(t) if nan_is_missing else t.isNull()
    return F.when(missing, F.array().cast("array<string>")).otherwise(pieces)


def raw_tags(tags: str | Column) -> Column:
    """Array of untrimmed '|'-pieces, empty pieces kept; missing tag text gives an empty array."""
    t = _col(tags)
    return F.when(is_missing_text(t), F.array().cast("array<string>")).otherwise(F.split(t, r"\|", -1))


def tags_in_title(tag_array: Column, title: str | Column) -> Column:
    """1 when some lower-cased tag is a substring of the lower-case title."""
    low = F.lower(F.coalesce(_col(title), F.lit("")))
    return F.coalesce(
        F.exists(tag_array, lambda x: F.contains(low, F.lower(x))), F.lit(False)
    ).cast("int")


def desc_length(desc: str | Column, blank_is_missing: bool = False) -> Column:
    """Code points of the description; null and 'nan' (and blanks when asked) give 0."""
    d = _col(desc)
    missing = is_missing_text(d) if blank_is_missing else (d.isNull() | (F.lower(d) == "nan"))
    return F.when(missing, F.lit(0)).otherwise(F.length(d)).cast("int")


def desc_has_link(desc: str | Column, pattern: str = LINK_PATTERN) -> Column:
    return F.coalesce(_col(desc).rlike(pattern), F.lit(False)).cast("int")


def desc_has_timestamp(desc: str | Column) -> Column:
    return F.coalesce(_col(desc).rlike(CHAPTER_TIME_PATTERN), F.lit(False)).cast("int")


def desc_keyword_count(desc: str | Column, keywords: list[str] | None = None) -> Column:
    """How many of the listed words occur in the lower-case description, each once."""
    keywords = keywords or DESCRIPTION_KEYWORDS
    low = F.lower(F.coalesce(_col(desc), F.lit("")))
    total = F.lit(0)
    for w in keywords:
        total = total + F.contains(low, F.lit(w)).cast("int")
    return total.cast("int")


def channel_name_len(name: str | Column) -> Column:
    return F.length(_col(name)).cast("int")


def channel_has_digit(name: str | Column) -> Column:
    return _col(name).rlike(r"\d").cast("int")


def channel_has_special(name: str | Column) -> Column:
    return _col(name).rlike(r"[&@#$%\-_]").cast("int")


def strip_feature_prefix(name: str | Column) -> Column:
    """Display name of a model feature: drops 'num_', 'cat_', 'category_', 'time_period_'."""
    out = _col(name)
    for prefix in ["num_", "cat_", "category_", "time_period_"]:
        out = F.regexp_replace(out, "^" + prefix, "")
    return out
