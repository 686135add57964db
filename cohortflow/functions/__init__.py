"""Column-level helpers: normalisation, blank tests, text arithmetic, labels."""

from cohortflow.functions.text import (
    case_classify,
    code,
    decode_labels,
    int_or_zero,
    is_blank,
    is_nonblank,
    sid,
    slot,
    year_of,
)

__all__ = [
    "case_classify",
    "code",
    "decode_labels",
    "int_or_zero",
    "is_blank",
    "is_nonblank",
    "sid",
    "slot",
    "year_of",
]
