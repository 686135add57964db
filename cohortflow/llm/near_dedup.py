"""Near duplicates: ProbMinHash sketches, banding, and exact verification.

A document is its five-word shingles, weighted by how often they occur.  Each
shingle emits arrivals of a Poisson process whose rate is its weight, and every
arrival falls into a random slot of the sketch.  A slot keeps the shingle that
arrives first; a shingle stops once its next arrival is later than everything
the sketch holds.  Two documents agree in a slot with the probability Jaccard
similarity of their weights.  A second sketch, in which every distinct shingle
weighs 1, agrees with the Jaccard similarity of the shingle sets, however often
each text repeats a line.  Both are equal where all shingles occur equally often.

Slots are grouped into bands, and documents with an equal band are candidates.
A band shared by many documents links each of them to one hub, the document that
shares most bands with others, never all pairs.  Pairs of bands part such large
groups further and link them within.  Links are verified by the exact Jaccard
similarity of the shingle sets, and connected documents form a class.  Where a
shared band still holds several classes, its members are compared across classes
by an exact join on their rarest shingles.  Documents with the same shingles are
one document in all of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import documents, stored, whole_text
from cohortflow.llm.shingles import BASE, mix, shingles
from cohortflow.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 4  # a pair of similarity 0.8 shares no band with a chance of 3 in a million
PAIRINGS = (1, 2, 3, 5, 7)  # a band is paired with those so many further on
CHUNK = 200  # texts hashed at a time
SHARE = 1000  # holders of a shingle that one task compares with others


def sketch(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    """For each document and slot the shingle that arrives first; 0 where there are no shingles."""
    first = np.full(n_docs * slots, np.inf)
    holder = np.zeros(n_docs * slots, np.uint64)
    time, going, state = np.zeros(len(doc)), np.arange(len(doc)), shingle.copy()
    while len(going):
        state[going] += BASE
        random = mix(state[going])
        time[going] -= np.log((random >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weight[going]
        slot = doc[going] * slots + (mix(random) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time[going])
        won = first[slot] == time[going]
        holder[slot[won]] = shingle[going][won]
        latest = first.reshape(n_docs, slots).max(axis=1)
        going = going[time[going] < latest[doc[going]]]
    return holder.reshape(n_docs, slots)


def _per_chunk(batches: Iterator[pa.RecordBatch], row) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), CHUNK):
            part = batch.slice(i, CHUNK)
            yield row(part[0], part[1])


def band_keys(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """For each document the hash of each band of its sketch."""
    parts = sketch(doc, shingle, weight, n_docs, BANDS * ROWS).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(ROWS):
        keys = mix(keys * BASE + parts[:, :, k])
    return keys


def bands(docs: DataFrame) -> DataFrame:
    """``doc_id, same, bands``: a digest of the distinct shingles, and the hash of each band.

    The bands of the sketch by distinct shingles come first; those of the sketch by
    counts follow where a shingle occurs more than once.
    """
    def row(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        doc, value, count = shingles(texts, WORDS)
        repeating = np.bincount(doc, count > 1, len(texts)) > 0
        some, number = repeating[doc], np.cumsum(repeating) - 1
        keys = np.zeros((len(texts), 2 * BANDS), np.uint64)
        keys[:, :BANDS] = band_keys(doc, value, np.ones(len(doc)), len(texts))
        keys[repeating, BANDS:] = band_keys(
            number[doc[some]], value[some], count[some].astype(float), np.count_nonzero(repeating)
        )
        used = np.repeat(np.column_stack((np.ones(len(texts), bool), repeating)), BANDS, axis=1)
        ends = np.concatenate(([0], np.cumsum(used.sum(axis=1))))
        same = []
        for seed in (1, 2):  # 128 bits; sums do not depend on order
            sums = np.zeros(len(texts), np.uint64)
            np.add.at(sums, doc, mix(value + np.uint64(seed)))
            same.append(sums)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[used].view(np.int64)))
        digests = pa.array([b.tobytes() for b in np.column_stack(same)], pa.binary())
        return pa.RecordBatch.from_arrays([ids, digests, lists], ["doc_id", "same", "bands"])

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(lambda b: _per_chunk(b, row), "doc_id bigint, same binary, bands array<bigint>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the distinct shingle hashes of each document."""
    def row(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        doc, value, _ = shingles(texts, WORDS)
        ends = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=len(texts)))))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.view(np.int64)))
        return pa.RecordBatch.from_arrays([ids, lists], ["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(lambda b: _per_chunk(b, row), "doc_id bigint, shingles array<bigint>")


def shared_keys(members: DataFrame) -> DataFrame:
    """The rows ``key, doc_id`` whose key has several members, with their number ``n``."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(members.join(sizes, "key"))


def hub_links(crowded: DataFrame) -> DataFrame:
    """``src, dst, shared``: each member of a shared key linked to the key's hub, and by how many keys."""
    weights = crowded.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    hubs = crowded.join(weights, "doc_id").groupBy("key").agg(
        F.max(F.struct("weight", "doc_id"))["doc_id"].alias("dst")
    )
    return crowded.join(hubs, "key").where("doc_id != dst").groupBy(F.col("doc_id").alias("src"), "dst").agg(
        F.count(F.lit(1)).alias("shared")
    )


def verified(links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The links ``src, dst`` whose documents have at least the given Jaccard similarity, with all their columns."""
    a = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a"))
    b = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return links.join(a, "src").join(b, "dst").where(
        common >= similarity * (F.size("a") + F.size("b") - common)
    ).drop("a", "b")


def unsettled(crowded: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of the members of keys that hold several classes and more than a hub and its one partner."""
    members = crowded.where("n > 2").join(
        classes.select(F.col("node").alias("doc_id"), F.col("component").alias("class_id")), "doc_id"
    )
    keys = members.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    return members.join(keys, "key", "left_semi").select("doc_id", "class_id").distinct()


def links_across(sets: DataFrame, similarity: float) -> DataFrame:
    """``src, dst``: every pair of different classes that has the given similarity, and some that have less.

    ``sets`` has rows ``doc_id, class_id, shingles``.  All shingles are put in one order:
    those found in a single class, then the others from rare to frequent.  The first
    shingle that two sets share, with all that follow it, bounds what they have in common,
    so only the first few of each set can be the first shared one of a similar pair.
    """
    rows = sets.select("doc_id", "class_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle", "class_id").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "class_id"))["class_id"].alias("main"), F.count(F.lit(1)).alias("classes")
    ).where("classes > 1").drop("classes")
    ordered = rows.join(spread, "shingle").groupBy("doc_id", "class_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle", "main"))).alias("spread")
    )
    # ``rest`` counts a shingle and those after it; the margin is for rounding.
    first = stored(ordered.select("doc_id", "class_id", "size", F.size("spread").alias("of"), F.posexplode("spread")).select(
        "doc_id", "class_id", "size", (F.col("of") - F.col("pos")).alias("rest"), "col.*"
    ).where(F.col("rest") >= similarity * F.col("size") - 1e-6))

    # The smaller set of a pair needs more in common for its size.  Holders in a shingle's main
    # class never meet each other, and the holders of a frequent shingle are dealt into shares.
    shares = F.ceil(F.col("n") / SHARE)
    is_main = F.col("class_id") == F.col("main")
    small = first.where(F.col("rest") * (1 + similarity) >= 2 * similarity * F.col("size") - 1e-6).select(
        "shingle", F.col("doc_id").alias("src"), F.col("class_id").alias("src_class"), F.col("size").alias("src_size"),
        F.col("rest").alias("src_rest"), F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"), is_main.alias("src_main"),
    ).withColumn("in_main", F.explode(F.when(F.col("src_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    large = first.select(
        "shingle", F.col("doc_id").alias("dst"), F.col("class_id").alias("dst_class"), F.col("size").alias("dst_size"),
        F.col("rest").alias("dst_rest"), F.pmod(F.xxhash64("doc_id"), shares).alias("share"), is_main.alias("in_main"),
    )
    needed = similarity * (F.col("src_size") + F.col("dst_size")) - 1e-6
    return small.join(large, ["shingle", "share", "in_main"]).where(
        (F.col("src_class") != F.col("dst_class")) & (F.col("src_size") <= F.col("dst_size"))
        & (F.least("src_rest", "dst_rest") * (1 + similarity) >= needed)
    ).select("src", "dst").distinct()


def merged(classes: DataFrame, links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``classes(node, component)`` with those made one that a verified link connects."""
    of = [classes.select(F.col("node").alias(c), F.col("component").alias(f"{c}_class")) for c in ("src", "dst")]
    open_links = links.join(of[0], "src").join(of[1], "dst").where("src_class != dst_class")
    joined = connected_components(verified(open_links, sets, similarity).select(
        F.col("src_class").alias("src"), F.col("dst_class").alias("dst")
    )).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return classes.join(joined, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size`` for each row of ``docs(doc_id, text)``.

    The class id is the least doc_id of the class.  Words are parted by ASCII white
    space and compared in lower case.  A text of fewer than five words is one shingle;
    texts without words, NULL included, form one class.  Rows that repeat a doc_id fall
    into one class, rows without a doc_id are left out, other columns are ignored, and
    an empty table gives an empty result.
    """
    found = stored(bands(docs.where("doc_id is not null")))
    same = stored(found.groupBy("same").agg(F.min("doc_id").alias("first")))
    firsts = found.join(same, (found["same"] == same["same"]) & (found["doc_id"] == same["first"]), "left_semi")
    singles = firsts.select("doc_id", "bands")

    crowded = shared_keys(singles.select("doc_id", F.explode(F.array_distinct("bands")).alias("key")))
    links = stored(hub_links(crowded))
    # Documents with a common band are looked at again by pairs of bands, which part large groups.
    linked = stored(links.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct())
    pairs = F.flatten(F.transform(F.array(*map(F.lit, PAIRINGS)), lambda step: F.transform(
        "bands", lambda key, i: F.xxhash64(key, F.get("bands", (i + step) % BANDS))
    )))
    finer = hub_links(shared_keys(
        singles.join(linked, "doc_id", "left_semi").select("doc_id", F.explode(pairs).alias("key"))
    ))
    links = stored(links.unionByName(finer).groupBy("src", "dst").agg(F.sum("shared").alias("shared")))

    sets = stored(shingle_sets(docs.join(linked, "doc_id", "left_semi").dropDuplicates(["doc_id"])))
    # Each document's most promising link first; the others only where they could still join two classes.
    best = links.groupBy("src").agg(F.max(F.struct("shared", "dst"))["dst"].alias("dst"))
    classes = connected_components(verified(best, sets, similarity), linked.select(F.col("doc_id").alias("node")))
    classes = stored(merged(classes, links, sets, similarity))
    # What no hub has settled is compared exactly.
    rest = stored(sets.join(unsettled(crowded, classes), "doc_id"))
    classes = merged(classes, stored(links_across(rest, similarity)), sets, similarity)

    named = same.join(classes, same["first"] == classes["node"], "left").select(
        "same", F.coalesce("component", "first").alias("class_id")
    )
    result = stored(found.select("doc_id", "same").join(named, "same").select("doc_id", "class_id"))
    sizes = result.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return result.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with the least doc_id of their class, one for each class.

    Every row counts by its own text, also without a doc_id or with that of another row.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("doc_id is null or n > 1")
    row = F.struct("*").alias("row")
    if unclear.isEmpty():
        rows = docs.select(row, F.col("doc_id").cast("long").alias("number"))
    else:  # numbered in the order of their ids, and stored because numbers could change when computed again
        rows = stored(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).select(
            row, F.monotonically_increasing_id().alias("number")
        ))
    classes = near_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), similarity)
    kept = classes.where("doc_id = class_id").select(F.col("doc_id").alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(documents(spark, data_dir))
