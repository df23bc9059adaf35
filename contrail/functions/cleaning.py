"""Typing and cleaning expressions for landing-feed text.

Every function maps text columns to typed columns with the `try_` family of
casts, so junk becomes NULL (or a documented default) instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.config import FALSE_WORDS, NULL_TOKENS, TRUE_WORDS

# Leading or trailing Unicode white space (Java's (?U)\s covers NBSP, ideographic space, ...).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# 24-hour clock: H:mm or H:mm:ss; 12-hour clock: h:mm AM or h:mm PM.
_CLOCK = r"^(?:(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?|(?:0?[1-9]|1[0-2]):[0-5]\d ?[AaPp][Mm])$"
_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def _one_of(col: Column, words: Sequence[str]) -> Column:
    """Whether the text is exactly one of `words`, of which none may hold a comma.

    One search over bytes is faster than a pattern, and takes far less compiled code than a comparison with every word.  The
    cleaning of a whole feed line, a single method, runs many times slower once it is too long for the JVM to compile.
    """
    return F.find_in_set(col, F.lit(",".join(words))) > 0


def null_tokens(col: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of the null tokens."""
    if not tokens:
        return col
    return F.when(~(col.isin(*tokens) if any("," in token for token in tokens) else _one_of(col, tokens)), col)


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; case and inner text are kept."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def parse_iso_date(col: Column) -> Column:
    """A strict ISO yyyy-MM-dd text naming a real calendar date, else NULL.

    The pattern fixes the form, so the plain cast is as strict as a parser with a format, and several times faster.
    """
    return F.when(col.rlike(_ISO_DATE), col.try_cast("date"))


def _second_of_day(text: Column) -> Column:
    """Seconds from midnight to a time-of-day text, NULL when unreadable.

    One pattern tells whether the text is a time; the parts of one that is are cut out by position, so that no
    cast fails: for every text that is no number, try_cast builds an error first, which costs more than all the rest.
    """
    colon = F.instr(text, ":")
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring(text, colon + 1, F.lit(2)).try_cast("int")
    second = F.when(F.substring(text, colon + 3, F.lit(1)) == ":", F.substring(text, colon + 4, F.lit(2)).try_cast("int")).otherwise(0)
    letters = F.upper(text)
    hour = hour % F.when(letters.contains("M"), 12).otherwise(24) + F.when(letters.contains("P"), 12).otherwise(0)
    return F.when(text.rlike(_CLOCK), hour * 3600 + minute * 60 + second)


def combine_date_time(date: Column, time_text: Column) -> Column:
    """The flight date at a time of day read as H:mm, H:mm:ss or h:mm AM/PM.

    A NULL time means midnight; unreadable text or a NULL date gives NULL.
    The result is a TIMESTAMP_NTZ, so no session time zone is involved.
    """
    seconds = F.when(time_text.isNull(), F.lit(0)).otherwise(_second_of_day(time_text))
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def number(col: Column) -> Column:
    """Numeric text as a double; NULL for anything else, also for numbers with a type suffix such as `15d`."""
    return F.when(col.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), F.trim(col).try_cast("double"))


def whole_minutes(col: Column) -> Column:
    """Numeric text truncated toward zero to an int; NULL or non-numeric text gives 0."""
    return F.coalesce(number(col).try_cast("int"), F.lit(0))


def cancel_flag(col: Column) -> Column:
    """Boolean reading of a cancel flag.

    NULL is false; trimmed, case-insensitive true/false words are read as such;
    other numbers are true unless zero; any other text is true.
    """
    word = F.lower(F.trim(col))
    return (F.when(col.isNull(), F.lit(False))
            .when(_one_of(word, TRUE_WORDS), F.lit(True))
            .when(_one_of(word, FALSE_WORDS), F.lit(False))
            .otherwise(F.coalesce(number(col) != 0, F.lit(True))))


def decimal_2dp(col: Column, precision: int) -> Column:
    """Numeric text rounded half away from zero to 2 places, as DECIMAL(precision, 2).

    The text is read exactly as a decimal, so rounding works on the written value;
    non-numeric text, or a value too large for the type, gives NULL.
    """
    exact = col.try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast(f"decimal({precision},2)")
