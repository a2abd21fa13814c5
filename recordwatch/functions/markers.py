"""Record markers: the label vocabulary and the comparisons the audit makes on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical record markers, narrowest first: national, world, then the six continental ones.
CANONICAL_MARKERS = ["NR", "WR", "AfR", "AsR", "ER", "NAR", "OcR", "SAR"]

# Continental record code of each continent id; any other continent has no code (NULL).
CONTINENT_RECORD_CODES = {
    "_Africa": "AfR",
    "_Asia": "AsR",
    "_Europe": "ER",
    "_Oceania": "OcR",
    "_North America": "NAR",
    "_South America": "SAR",
}

# Markers are compared ignoring case, accents and trailing spaces.
MARKER_COLLATION = "UNICODE_CI_AI_RTRIM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collated(marker: Column | str) -> Column:
    """The marker under the comparison collation."""
    return F.collate(_col(marker), MARKER_COLLATION)


def is_marked(marker: Column | str) -> Column:
    """True when a stored marker is non-empty after removing trailing spaces (NULL counts as empty)."""
    return F.coalesce(F.rtrim(_col(marker)) != F.lit(""), F.lit(False))


def markers_differ(stored: Column | str, calculated: Column | str) -> Column:
    """Collation-aware inequality. NULL when either side is NULL, so NULL never differs."""
    return collated(stored) != collated(calculated)


def same_marker(stored: Column | str, calculated: Column | str) -> Column:
    """Collation-aware equality (NULL when either side is NULL)."""
    return collated(stored) == collated(calculated)


def record_code(continent_id: Column | str) -> Column:
    """Continental record code of a continent id; NULL for unlisted continents."""
    c = _col(continent_id)
    expr = None
    for continent, code in CONTINENT_RECORD_CODES.items():
        expr = F.when(c == continent, code) if expr is None else expr.when(c == continent, code)
    return expr


def canonical_marker(marker: Column | str, vocabulary: list[str] | None = None) -> Column:
    """The first label of ``vocabulary`` equal to the marker under the collation, else NULL."""
    m = _col(marker)
    labels = vocabulary if vocabulary is not None else ["", *CANONICAL_MARKERS]
    expr = None
    for label in labels:
        cond = collated(m) == F.lit(label)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def canonical_case(marker: Column | str) -> Column:
    """Trimmed marker in canonical case when it is a known marker ignoring case, else upper case."""
    t = F.trim(_col(marker))
    expr = None
    for label in CANONICAL_MARKERS:
        cond = F.upper(t) == F.lit(label.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.upper(t))
