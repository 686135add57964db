"""The outcomes report without student IDs and without small groups, for readers outside the college."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 10
BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_digest(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text in lower-case hex: the same under one key, unrelated under another."""
    if not key:
        raise ValueError("an empty key protects nothing")
    if len(key) > BLOCK:
        raise ValueError(f"the key may have {BLOCK} bytes at most")
    padded = key.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def with_group_size(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``_size``, the number of rows equal in ``columns``; NULL equals NULL."""
    sizes = df.groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(F.count(F.lit(1)).alias("_size"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return df.join(sizes, same).drop(*[f"_{c}" for c in columns])


def deidentified_outcomes_release(report: DataFrame, key: bytes, least: int = LEAST) -> DataFrame:
    """One row per released graduate of the report, with a keyed ``release_id`` in place of the student ID.

    A graduate whose year, school, gender and ethnicity fewer than ``least`` share loses the
    school.  Of those, one whose year, gender and ethnicity fewer than ``least`` of them share
    loses these too, and of those again, one with fewer than ``least`` in the year is left out.
    """
    rows = report.select(
        keyed_digest(F.col("student_id"), key).alias("release_id"), F.substring("grad_dt", 1, 4).cast("int").alias("grad_year"),
        "school_code", "gender", "ethnicity", "dev_ed_exempted", (F.col("last_dual_term") != "Never").alias("was_dual"),
        "highest_award", "award_count", "attendance_status", "latest_gpa",
    ).checkpoint()  # sizes are counted at each step
    steps = [
        (["grad_year", "school_code", "gender", "ethnicity"], ["school_code"]),
        (["grad_year", "gender", "ethnicity"], ["gender", "ethnicity"]),
        (["grad_year"], None),
    ]
    released = []
    for shared, hidden in steps:
        sized = with_group_size(rows, shared)
        released.append(sized.where(F.col("_size") >= least).drop("_size"))
        rows = sized.where(F.col("_size") < least).drop("_size")
        if hidden:
            rows = rows.withColumns({c: F.lit(None).cast("string") for c in hidden})
    return released[0].unionByName(released[1]).unionByName(released[2])
