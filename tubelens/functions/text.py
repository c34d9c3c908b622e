"""Text expressions: whitespace stripping, handle slugs and source names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space block (U+2000 to U+200A), line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACE_CODES = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
                       *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
UNICODE_SPACES = "".join(chr(c) for c in UNICODE_SPACE_CODES)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text stays."""
    return F.btrim(_c(col), F.lit(UNICODE_SPACES))


def handle_slug(handle: Column | str) -> Column:
    """A handle without its leading '@' characters, lower-cased."""
    return F.lower(F.regexp_replace(_c(handle), r"\A@+", ""))


def source_name(client_name: Column | str, handle: Column | str) -> Column:
    """Name of the landed file of a client and handle: client__slug.parquet.

    The landed history is ordered by (ingested_at, source name); rules that
    keep the first or the last row of a key follow that order.
    """
    return F.concat(_c(client_name), F.lit("__"), handle_slug(handle), F.lit(".parquet"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
