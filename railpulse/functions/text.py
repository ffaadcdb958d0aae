"""Text normalisation of identifiers and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters and digits, or a maximal run of anything else.
WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
WORD_START = r"^[\p{L}\p{Nd}]"
_REST = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends, then lower-case.

    Other white space (tabs, no-break spaces) is kept, so ``'ABC\\u00a0'`` and
    ``'abc'`` stay different keys.
    """
    return F.lower(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """Capitalise each run of letters and digits and lower-case its rest.

    Characters outside such runs are kept as they are and nothing is trimmed:
    ``hammersmith-city`` becomes ``Hammersmith-City`` and ``king's cross``
    becomes ``King'S Cross``. Spark's ``initcap`` splits on spaces only, hence
    the explicit tokenising.
    """
    parts = F.regexp_extract_all(_col(c), F.lit(WORD_OR_GAP), 0)
    cased = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(WORD_START),
            F.concat(F.upper(p.substr(1, 1)), F.lower(p.substr(2, _REST))),
        ).otherwise(p),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def fill_default(c: Column | str, default: str) -> Column:
    """Replace a null by ``default``; empty strings are kept."""
    return F.coalesce(_col(c), F.lit(default))
