"""Text column expressions: tokenising, trimming, JSON records and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.time import col_of

# Control characters and the space, U+0000 to U+0020: what a JVM String.trim() removes.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def jvm_trim(c: str | Column) -> Column:
    """Strip characters up to U+0020 from both ends (tabs too, unlike ``F.trim``)."""
    return F.regexp_replace(col_of(c), _EDGE_BLANKS, "")


def space_tokens(line: str | Column) -> Column:
    """Split on the space character only, dropping trailing empty tokens.

    An empty line gives one empty token, a line of spaces none, and
    ``" a  b "`` gives ``["", "a", "", "b"]``; other white space stays inside
    tokens.  A null line gives null, which ``explode`` turns into no rows.
    """
    c = col_of(line)
    body = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def visit_json(ts_ms: str | Column = "ts_ms", url: str | Column = "url",
               user: str | Column = "user") -> Column:
    """A click as a JSON object with keys ts, url, user; null values are left out."""
    return F.to_json(F.struct(col_of(ts_ms).alias("ts"), col_of(url).alias("url"),
                              col_of(user).alias("user")),
                     {"ignoreNullFields": "true"})


# Labels of the per-field lines, each followed by a full-width colon (U+FF1A).
FIELD_LABELS = ("user：", "url：", "ts：")
