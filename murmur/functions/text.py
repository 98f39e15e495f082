"""Text rules of the enrichment: retweets, full text, URLs, tokens.

All rules are Java regular expressions evaluated by Spark, so they run inside
the JVM with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() understands it: ASCII blanks, the
# information separators, NEL, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
WHITE_SPACE_RUN = f"[{WHITE_SPACE_CLASS}]+"

# A URL: a run of non-white-space starting at a word boundary with a scheme or www.
URL_PATTERN = rf"(?iU)\b(?:https?://|www\.)[^{WHITE_SPACE_CLASS}]+"

# A token for topic matching: a maximal run of letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# The retweet marker searched, case-sensitively, in the short text.
RETWEET_MARKER = "RT @"


def full_text(text: Column, extended: Column) -> Column:
    """The extended text when there is one, else the short text."""
    return F.coalesce(extended.getField("full_text"), text)


def is_retweet(retweeted: Column, short_text: Column) -> Column:
    """Flagged as retweeted, or 'RT @' anywhere in the short text."""
    return F.coalesce(retweeted, F.lit(False)) | F.coalesce(
        short_text.contains(RETWEET_MARKER), F.lit(False)
    )


def has_url(text: Column) -> Column:
    return text.rlike(URL_PATTERN)


def strip_urls(text: Column) -> Column:
    """Delete URLs, collapse white-space runs to one space and trim."""
    no_urls = F.regexp_replace(text, URL_PATTERN, "")
    collapsed = F.regexp_replace(no_urls, WHITE_SPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def words(text: Column) -> Column:
    """Lower-cased word tokens of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags of a text (the word after each '#')."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1), F.lower))


def white_space_tokens(text: Column) -> Column:
    """Tokens of a text split on white space, empty pieces dropped."""
    return F.filter(F.split(text, WHITE_SPACE_RUN), lambda t: t != F.lit(""))
