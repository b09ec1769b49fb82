"""Hashtag extraction and text cleaning as Spark column expressions.

Rules (all run JVM-side through Spark's regex functions):

* A hashtag is ``#`` followed by one or more Unicode letters, Unicode digits or
  ``_``, taken greedily from the raw text; no word boundary is needed before
  the ``#``, so link fragments and ``&#39;`` yield tags. Case and repeats stay.
* Cleaning is one left-to-right pass that removes, at each position, first a
  mention (``@`` plus ASCII letters and digits), else one character that is
  not an ASCII letter or digit, else a link (a run of letters, digits or ``_``,
  then ``://``, then everything up to the next white space).
* Words are the runs of ASCII letters and digits that remain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag: '#' plus Unicode letters, digits and underscore.
TAG_PATTERN = r"#[\p{L}\p{N}_]+"

# White space as a link terminator: ASCII controls 9-13, 28-31, NEL and every
# Unicode separator (which includes the no-break spaces).
_WHITE = r"\x09-\x0d\x1c-\x1f\x85\p{Z}"

# The cleaning pass as written in the rules above.
NOISE_PATTERN = rf"@[A-Za-z0-9]+|[^A-Za-z0-9]|[\p{{L}}\p{{N}}_]+://[^{_WHITE}]+"

# Cleaning and splitting in one scan: mentions and links are matched and
# dropped, other characters that are not ASCII letters or digits are skipped,
# and group 1 captures each ASCII letter/digit run. In the cleaning pass a link
# can only win at an ASCII letter or digit, and a run preceded by one was
# already tried from its start, so links are only tried at the start of a run.
# The captured runs are exactly the words left by the cleaning pass.
WORD_TOKEN_PATTERN = (
    r"@[A-Za-z0-9]+"
    rf"|(?<![A-Za-z0-9])[A-Za-z0-9][\p{{L}}\p{{N}}_]*+://[^{_WHITE}]++"
    r"|([A-Za-z0-9]+)"
)


def hashtags(text: Column) -> Column:
    """Every hashtag in ``text``, in order, case and repeats kept."""
    return F.regexp_extract_all(text, F.lit(TAG_PATTERN), 0)


def words(text: Column) -> Column:
    """The words of ``text`` after cleaning: ASCII letter and digit runs."""
    runs = F.regexp_extract_all(text, F.lit(WORD_TOKEN_PATTERN), 1)
    return F.filter(runs, lambda w: F.length(w) > 0)


def clean_text(word_array: Column) -> Column:
    """Cleaned text: the words joined by single spaces ('' when none)."""
    return F.array_join(word_array, " ")


def squash_space(text: Column) -> Column:
    """Trim surrounding white space and collapse inner runs to one space."""
    trimmed = F.regexp_replace(text, "^[" + _WHITE + "]+|[" + _WHITE + "]+$", "")
    return F.regexp_replace(trimmed, "[" + _WHITE + "]+", " ")


def trim_space(text: Column) -> Column:
    """Trim surrounding white space (Unicode separators included)."""
    return F.regexp_replace(text, "^[" + _WHITE + "]+|[" + _WHITE + "]+$", "")
