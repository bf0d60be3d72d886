"""Text expressions over post rows.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mention is '@' followed by handle characters: ASCII letters, digits and
# the four symbols _ . + -  (so trailing dots and e-mail hosts are captured).
MENTION_PATTERN = r"@([a-zA-Z0-9_.+-]+)"

# The two literal, case-sensitive substrings that mark a live-stream post.
LIVE_STREAM_TERMS = ("going live", "www.twitch")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_mention(text: str | Column) -> Column:
    """Handle named by the first mention in ``text``.

    Only the first match counts, a bare '@' before it is skipped, case is
    kept, and a text without any match gives NULL (``regexp_extract`` yields
    an empty string there, which ``nullif`` turns into NULL).
    """
    return F.nullif(F.regexp_extract(_col(text), MENTION_PATTERN, 1), F.lit(""))


def contains_all(text: str | Column, terms) -> Column:
    """True when ``text`` contains every term as a literal substring.

    ``contains`` keeps '%', '_' and '.' literal; NULL text gives NULL, which a
    filter treats as false.
    """
    col = _col(text)
    terms = list(terms)
    if not terms:
        return col.isNotNull()
    return reduce(lambda a, b: a & b, [col.contains(t) for t in terms])


def weekday_prefix(create_time: str | Column) -> Column:
    """First three characters of the post time as text, unparsed."""
    return F.substring(_col(create_time), 1, 3)


def all_mentions(text: str | Column, skip_addresses: bool = False) -> Column:
    """Handles named by every mention in ``text``, without '.', '+' and '-' at their ends.

    ``skip_addresses`` leaves out mentions that follow a handle character, as
    the hosts of e-mail addresses do.  Mentions of such marks alone are left out.
    """
    pattern = ("(?<![a-zA-Z0-9_.+-])" if skip_addresses else "") + MENTION_PATTERN
    names = F.transform(F.regexp_extract_all(_col(text), F.lit(pattern), F.lit(1)), lambda x: F.rtrim(x, F.lit(".+-")))
    return F.filter(names, lambda x: x != "")


def ascii_lower(name: str | Column) -> Column:
    """``name`` with A-Z in lower case and every other character as it is."""
    return F.translate(_col(name), ascii_uppercase, ascii_lowercase)
