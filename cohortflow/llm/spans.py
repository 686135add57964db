"""Regular-expression matches with their positions, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.llm.columns import let, sha256

CONTEXT = 40  # characters kept from before a match
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def find_spans(
    text: Column, kind: str, pattern: str, group: int = 0, keep: Callable[[Column], Column] | None = None
) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``, as an array of spans.

    A span has its kind, start and exclusive end in code points, the matched value
    (or the given group of it), and up to ``CONTEXT`` characters since the previous
    match.  ``keep`` drops spans by their value once matching is over.
    """
    p = F.lit(pattern)

    def place(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        parts = F.transform(matches, lambda m, i: F.struct(F.char_length(m).alias("n"), i.alias("i")))
        values = F.regexp_extract_all(text, p, F.lit(group))

        def starts(gaps: Column) -> Column:
            """Start of each match; only whole numbers are carried along, so long lists stay cheap."""
            return F.aggregate(
                parts,
                F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out")),
                lambda done, x: F.struct(
                    (done["at"] + F.char_length(F.get(gaps, x["i"])) + x["n"]).alias("at"),
                    F.concat(done["out"], F.array(done["at"] + F.char_length(F.get(gaps, x["i"])))).alias("out"),
                ),
                lambda done: done["out"],
            )

        def build(gaps: Column) -> Column:
            rows = F.arrays_zip(
                parts.alias("part"), values.alias("value"), F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"),
                starts(gaps).alias("start"),
            )
            return F.transform(rows, lambda x: F.struct(
                F.lit(kind).alias("kind"), x["start"].alias("start"), (x["start"] + x["part"]["n"]).alias("end"),
                x["value"].alias("value"), F.substring(x["gap"], -CONTEXT, CONTEXT).alias("before"),
            ))

        return let(gaps, build)

    spans = F.when(F.rlike(text, p), let(F.regexp_extract_all(text, p, F.lit(0)), place)).otherwise(
        F.array().cast(SPANS)
    )
    return spans if keep is None else F.filter(spans, lambda s: keep(s["value"]))


def joined(spans: Column, order: Callable[[Column], list[Column]]) -> Column:
    """``kind:start:end`` of every span, sorted by ``order`` and joined by commas."""
    keyed = F.transform(spans, lambda s: F.struct(
        *[k.alias(f"k{i}") for i, k in enumerate(order(s))],
        F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")).alias("text"),
    ))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: s["text"]), ",")


def digest(spans: Column, order: Callable[[Column], list[Column]]) -> Column:
    """SHA-256 of the joined spans."""
    return sha256(joined(spans, order))


def of_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
