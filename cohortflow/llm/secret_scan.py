"""Secrets in texts, judged by how many owners and repositories share them.

A credential that many owners hold in many places is a copied example from
documentation; one that a single owner or a few repositories hold may be live.
Every candidate's hash is therefore counted over the whole corpus by distinct
repository and owner.  Copies of a whole text count once, so copying a document to
another owner hides nothing in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import documents, sha256, stored, whole_text
from cohortflow.llm.spans import digest, find_spans, joined, of_kind
from cohortflow.sources.store import kept

ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]++)"
)
# Kind to (pattern, group holding the secret, least length): reported wherever they are found.
BASE = {
    "assign": (ASSIGN, 2, 8),
    "access": ("AKIA[A-Z0-9]{12,}+", 0, 16),
    "hex": ("[0-9a-f]{32,}+", 0, 32),
}
# Looser shapes, common in documentation: reported only where ownership says that they may be live.
BY_OWNERSHIP = {
    "vendor": (r"\b(?:ghp|gho|ghs|glpat|xoxb|xoxp|sk_live|rk_live)[_-][A-Za-z0-9_-]{16,}+", 0, 20),
    "bearer": (r"(?i:bearer)\x20{1,4}([A-Za-z0-9._~+/-]{20,}+)", 1, 20),
    "login_url": (r"[a-z][a-z0-9+]{1,15}://[^\s:/@]{1,64}:([^\s:/@]{6,128})@", 1, 6),
}
KINDS = [*BASE, *BY_OWNERSHIP]


def _order(s: Column) -> list[Column]:
    return [s["start"], F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"])]


def scan_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 1, max_repositories: int = 4
) -> DataFrame:
    """Secrets of each row of ``docs``, each span with the number of its owners and repositories.

    A secret may be live when at most ``max_owners`` distinct owners or at most
    ``max_repositories`` distinct repositories hold it; copies of a text count as one.
    A NULL owner or repository counts as one more value of its own, NULL and empty
    texts have no spans, and repeated rows each get their result but add no owner.

    Returns ``doc_id, spans``; a span has ``kind, start, end, value`` (hashed), its
    counts ``n_owners`` and ``n_repositories``, and ``live``.
    """
    text = whole_text()
    found = F.concat(*[
        find_spans(text, kind, pattern, group, lambda v, n=least: F.char_length(v) >= n)
        for kind, (pattern, group, least) in (BASE | BY_OWNERSHIP).items()
    ])
    hashed = F.transform(found, lambda s: F.struct(s["kind"], s["start"], s["end"], sha256(s["value"]).alias("value")))
    # One pass over the texts; what follows reads this narrow table.
    scanned = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.col(owner).alias("owner"),
        F.col(repository).alias("repository"), F.xxhash64(text).alias("content"), hashed.alias("found"),
    ))
    each = scanned.where(F.size("found") > 0).select("row", "owner", "repository", "content", F.inline("found"))
    # Step by step, so that a secret found in a third of all rows is counted before it is shuffled.
    # Stored with its size known: it is broadcast while small, and else Spark can split the frequent secrets.
    owners = kept(
        each.groupBy("value", "content").agg(F.min(F.struct("owner", "repository")).alias("at"))
        .select("value", "at.*").distinct()
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))
    )
    judged = each.join(owners, "value").groupBy("row").agg(F.collect_list(F.struct(
        "kind", "start", "end", "value", "n_owners", "n_repositories",
        ((F.col("n_owners") <= max_owners) | (F.col("n_repositories") <= max_repositories)).alias("live"),
    )).alias("spans"))
    kind = judged.schema["spans"].dataType
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(kind)).alias("spans")
    )


def secret_report(spans: DataFrame) -> DataFrame:
    """One row per document: counts by kind, positions and their digest, and how many look live."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    reported = F.filter("spans", lambda s: s["kind"].isin(*BASE) | s["live"])
    return spans.select(
        "doc_id", *[of_kind(F.col("spans"), k).alias(f"n_{k}") for k in BASE],
        digest(base, _order).alias("base_sha256"), joined(reported, _order).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return secret_report(scan_secrets(documents(spark, data_dir)))
