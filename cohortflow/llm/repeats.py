"""Passages that repeat anywhere in the corpus, found by refining buckets of substrings.

As in a suffix array built by bucket pointers, positions are first put into
buckets by their next few bytes.  A bucket is then refined by the bucket of a
later offset: positions that agree on 25 bytes, and 25 bytes further on again,
agree on 50, and the buckets of 50 give those of 100.  Buckets are numbered by
hash, so refining them needs no sort and each text is refined on its own.

Only few positions are shuffled.  Every window of ``length`` bytes belongs to the
least first-level bucket among its offsets; neighbouring windows mostly belong to
the same one and travel together as a run.  Windows are equal only if their runs
share that bucket.  Runs that are equal as a whole are settled at once.  Where
different runs share a bucket, as at the ends of a copied passage, the first of
each is looked at again: eight neighbouring windows travel as the bucket of the
bytes they have in common and seven bytes on either side, and are told apart only
where that larger bucket is shared as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.columns import documents, stored, whole_text
from cohortflow.llm.shingles import BASE, mix, powers

LENGTH = 100
GROUP = 8  # neighbouring windows that travel together
CHUNK = 1 << 19  # bytes of text refined at a time, or one longer text; small enough for the processor cache
PACKING = 6  # compression level of texts in a shuffle
POSITION = np.uint64((1 << 31) - 1)  # a text has less than 2 GiB


class Buckets:
    """Buckets of every position in some concatenated texts."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, self.first = length, max(1, length // 4)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
        up, self.down = powers(len(data) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])))
        self.short = self.hashed(np.arange(len(data) - self.first + 1), self.first)

    def hashed(self, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start."""
        return mix((self.sums[start + size] - self.sums[start]) * self.down[start])

    def refined(self, length: int) -> np.ndarray:
        """Bucket of ``length`` bytes at each position, refined from the first buckets."""
        bucket, size = self.short, self.first
        while size < length:
            step = min(size, length - size)  # the last step may overlap
            bucket, size = mix(bucket[:-step] * BASE + bucket[step:]), size + step
        return bucket

    def anchors(self) -> np.ndarray:
        """Where the least first-level bucket within each window lies."""
        place = np.arange(len(self.short), dtype=np.uint64)
        least, width = (self.short & ~POSITION) | place, 1
        offsets = self.length - self.first + 1
        while width < offsets:  # least value over the offsets of a window, the leftmost of equal ones
            step = min(width, offsets - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        return (least & POSITION).astype(np.int64)

    def runs(self) -> tuple[np.ndarray, ...]:
        """Text number, start, number of windows, bucket and content of each run."""
        anchor = self.anchors()
        inside = np.zeros(len(anchor) + 1, np.int64)
        has = self.ends - self.starts >= self.length
        np.add.at(inside, self.starts[has], 1)
        np.add.at(inside, self.ends[has] - self.length + 1, -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        text = np.searchsorted(self.ends, at, "right")
        new = np.ones(len(at), bool)
        new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (text[1:] != text[:-1])
        start, count = at[new], np.diff(np.append(np.flatnonzero(new), len(at)))
        content = self.hashed(start, count + self.length - 1)
        content = mix(content + (anchor[start] - start).astype(np.uint64) * BASE + count.astype(np.uint64))
        return text[new], start, count, self.short[anchor[start]], content


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], pa.RecordBatch]]:
    """Document ids, texts as bytes, and the rows they come from, a bounded number of bytes at a time."""
    for batch in batches:
        ends = np.cumsum([len(t) for t in (x.as_buffer() for x in batch.column("text"))])
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK, "right")))
            part = batch.slice(start, stop - start)
            yield part.column("doc_id").to_numpy(), part.column("text").to_pylist(), part
            start = stop


def _later(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether equal keys occur earlier, by document id and then start."""
    order = np.lexsort((start, doc, *keys))
    same = np.ones(len(order), bool)
    same[:1] = False
    for k in keys:
        same[1:] &= k[order[1:]] == k[order[:-1]]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    moved = (doc[order] != doc[order[first]]) | (start[order] != start[order[first]])
    out = np.zeros(len(order), bool)
    out[order] = same & moved
    return out


def _rows(schema: pa.Schema, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(f.type) for c, f in zip(columns, schema)], schema=schema
    )


GROUPS = "a bigint, b bigint, doc_id bigint, start int, low int, high int, left binary, right binary"
PLACED = "a bigint, b bigint, doc_id bigint, start int, n int, later boolean"
PLACED_ARROW = pa.schema({
    "a": pa.int64(), "b": pa.int64(), "doc_id": pa.int64(), "start": pa.int32(), "n": pa.int32(), "later": pa.bool_()
})


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of every text; those that already repeat within a chunk are marked ``later``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, _ in _chunks(batches):
            buckets = Buckets(texts, length)
            text, start, count, bucket, content = buckets.runs()
            doc, start = ids[text], start - buckets.starts[text]
            later = _later([content, bucket], doc, start)
            # A settled run needs no bucket any more; a hash of its place spreads it over the partitions.
            bucket = np.where(later, mix(content + start.astype(np.uint64) * BASE + doc.astype(np.uint64)), bucket)
            content = np.where(later, np.uint64(0), content)  # nor its content, and zeros take no room in the shuffle
            yield _rows(PLACED_ARROW, bucket, content, doc, start, count, later)

    return docs.mapInArrow(work, PLACED)


def _open_groups(docs: DataFrame, length: int) -> DataFrame:
    """The windows of the runs listed in ``open``, up to ``GROUP`` neighbours in a row.

    ``a, b`` are hashes of the bytes that the windows share, which begin at ``start``;
    ``left`` and ``right`` are the bytes around those.  Window t begins t bytes before
    them, and the row has the windows from ``low`` to ``high``.
    """
    names = [f.split()[0] for f in GROUPS.split(", ")]
    core = length - GROUP + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, rows in _chunks(_unpacked(batches)):
            buckets = Buckets(texts, length)
            runs = rows.column("open")
            text = np.repeat(np.arange(len(texts)), np.diff(runs.offsets.to_numpy()))
            first, count = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
            first = first + buckets.starts[text]
            anchor = buckets.anchors()[first]
            most, least = anchor - first, anchor - first - count + 1  # bytes from a window's start to its anchor
            groups = most // GROUP - least // GROUP + 1
            run = np.repeat(np.arange(len(groups)), groups)
            group = least[run] // GROUP + np.arange(len(run)) - np.repeat(np.cumsum(groups) - groups, groups)
            low = np.maximum(least[run] - GROUP * group, 0)
            high = np.minimum(most[run] - GROUP * group, GROUP - 1)
            at, text = anchor[run] - GROUP * group, text[run]
            keys = [buckets.refined(core)[at], buckets.hashed(at, core)]
            joined = bytes(GROUP) + b"".join(texts) + bytes(GROUP)
            around = [
                pa.array([joined[i:i + GROUP - 1] for i in places.tolist()], pa.binary())
                for places in (at + 1, at + core + GROUP)
            ]
            numbers = [ids[text], at - buckets.starts[text], low, high]
            yield pa.RecordBatch.from_arrays([
                *(pa.array(k.view(np.int64)) for k in keys), pa.array(numbers[0]),
                *(pa.array(x, pa.int32()) for x in numbers[1:]), *around,
            ], names)

    return docs.mapInArrow(work, GROUPS)


def _repeated_windows(groups: DataFrame) -> DataFrame:
    """``doc_id, start, n`` of every window in some groups that occurs earlier in another."""
    shared = groups.repartition("a").withColumn("n_groups", F.count(F.lit(1)).over(Window.partitionBy("a", "b"))).where("n_groups > 1")
    t = F.col("t")
    windows = shared.withColumn("t", F.explode(F.sequence("low", "high"))).select(
        "a", "b", "doc_id", (F.col("start") - t).alias("start"), "t",
        F.substring("left", GROUP - t, t).alias("left"), F.substring("right", F.lit(1), GROUP - 1 - t).alias("right"),
    )
    same = Window.partitionBy("a", "b", "t", "left", "right").orderBy("doc_id", "start")
    return windows.withColumn("rank", F.rank().over(same)).where("rank > 1").select("doc_id", "start", F.lit(1).alias("n"))


def _packed(docs: DataFrame) -> DataFrame:
    """Texts compressed for the shuffle, ``doc_id, packed, size``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=PACKING)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            packed = pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), packed, pa.array([len(t) for t in texts], pa.int64())], ["doc_id", "packed", "size"]
            )

    return docs.mapInArrow(work, "doc_id bigint, packed binary, size bigint")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.slice(i, 500)
            texts = [
                pa.decompress(p, n, "zstd", asbytes=True) if n else b""
                for p, n in zip(part.column("packed").to_pylist(), part.column("size").to_pylist())
            ]
            yield part.append_column("text", pa.array(texts, pa.binary()))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, spans``: byte ranges that repeat an earlier passage, in order; they may overlap.

    Earlier means in a smaller doc_id, or further up in the same document.
    """
    if length < 2 * GROUP:
        raise ValueError(f"passages of at least {2 * GROUP} bytes can be found, not {length}")
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.encode(whole_text(), "UTF-8").alias("text")
    )
    # All runs of a bucket meet in one partition; copies within a chunk were settled before, which thins hot buckets.
    bucket = Window.partitionBy("a")
    found = _runs(texts, length).repartition("a").withColumns({
        "n_runs": F.count(F.lit(1)).over(bucket), "least": F.min("b").over(bucket), "greatest": F.max("b").over(bucket),
        "rank": F.rank().over(Window.partitionBy("a", "b").orderBy("doc_id", "start")),
    }).where("later or n_runs > 1")
    settled = F.col("later") | (F.col("rank") > 1)
    found = stored(found.where(settled | (F.col("least") != F.col("greatest"))).select("doc_id", "start", "n", settled.alias("later")))

    unsettled = found.where("not later").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("open"))
    windows = _repeated_windows(_open_groups(_packed(texts).join(unsettled, "doc_id"), length))
    return found.where("later").select("doc_id", "start", "n").unionByName(windows).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end")))).alias("spans")
    )


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted ranges with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for s in spans:
        if out and s["start"] <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], s["end"])
        else:
            out.append((s["start"], s["end"]))
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, removed, kept``: merged byte ranges of repeated passages, and the other bytes of each text.

    Every byte covered by ``length`` bytes that also start earlier is removed; what
    counts is the text as given, not what is left of it.  Texts shorter than that, NULL
    and empty ones stay whole, as do rows without a doc_id.  Rows that repeat both doc_id
    and text count as one document, different texts under one doc_id as several, in the
    order of their hashes.  Columns other than doc_id and text are ignored.
    """
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    if ids.where("n > 1").isEmpty():
        return _cut(docs, length)
    rows = docs.select("doc_id", "text", F.xxhash64(whole_text()).alias("content"))
    numbered = stored(rows.where("doc_id is not null").select("doc_id", "content").distinct().orderBy("doc_id", "content").select(
        F.col("doc_id").alias("id"), F.col("content").alias("hash"), F.monotonically_increasing_id().alias("number")
    ))
    same = (F.col("doc_id") == F.col("id")) & (F.col("content") == F.col("hash"))
    cut = _cut(rows.join(numbered, same, "left").select(F.col("number").alias("doc_id"), "text"), length)
    return cut.join(numbered, F.col("doc_id") == F.col("number"), "left").select(F.col("id").alias("doc_id"), "removed", "kept")


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """``without_repeats`` where an id stands for one text."""
    schema = pa.schema({
        "doc_id": pa.int64(), "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})), "kept": pa.binary()
    })

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            removed, kept = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                merged = _merged(spans or [])
                edges = [0, *(x for span in merged for x in span), len(text)]
                removed.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, schema.field(1).type), pa.array(kept, pa.binary())], schema=schema
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.encode(whole_text(), "UTF-8").alias("text"))
    return _packed(texts).join(repeated_spans(docs, length), "doc_id", "left").mapInArrow(
        work, "doc_id bigint, removed array<struct<start:int,end:int>>, kept binary"
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier passage, with the digest of the rest."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", (F.octet_length("kept") + size).alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
