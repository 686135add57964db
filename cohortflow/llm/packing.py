"""Token sequences of equal length, packed by harmonic classes.

A piece of length l belongs to class k, the largest k with k pieces of length l
in one sequence.  A class fills each of its sequences with exactly k pieces, so
a worker packs what it reads without a word to any other: there is no shuffle,
and a lost task is simply run again.

Pieces just over capacity / (k + 1) would leave much of their share empty.  As
documents may be cut, long remainders are cut to exactly capacity / (k + 1),
which fills class k + 1 without padding, and only short rests stay as they are.
What is left of unfilled sequences when a worker has read its rows is packed
end to end into full ones, with one partly filled sequence at most.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from cohortflow.llm.columns import documents, whole_text
from cohortflow.llm.memory import WordMemory, worker_memory

CAPACITY = 2048
END_ID = 1
CUT_BELOW = 16  # classes of fewer pieces a sequence take pieces cut to size
REMEMBERED_BYTES = 96 << 20  # of known words, in each Python worker
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class WordTokenizer:
    """A ``tokenizers`` model that splits texts into words first, with known words remembered.

    The model lower-cases the text in composed form and splits it at white space and
    between letters, numbers and signs.  The same split is done here, so that only new
    words reach the model, in one call for many.  Texts that hold one of the model's
    special tokens are left to the model as a whole.
    """

    WORDS = regex.compile(r"\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+")
    ASCII_WORDS = re.compile(r"[a-z]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\t-\r a-z0-9]+")

    def __init__(self, path: str):
        self.path = path
        self.model = Tokenizer.from_file(path)
        self.model.normalizer = normalizers.Sequence([])
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.unlike = re.compile("|".join(map(re.escape, ["\u03a3", *special])), re.IGNORECASE)
        self.known = WordMemory(REMEMBERED_BYTES)

    @cached_property
    def whole(self) -> Tokenizer:
        """The model with its own normalisation and splitting, loaded for the first text that needs it."""
        return Tokenizer.from_file(self.path)

    def _learn(self, new: list[str]) -> None:
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            found = self.model.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.searchsorted(np.array(found.word_ids), np.arange(len(part)), "right").tolist()
            start = 0
            for word, end in zip(part, ends):
                self.known[word] = ids[start:end].tobytes()
                start = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """For each text, its ids as little-endian unsigned 32-bit numbers."""
        split = [
            self.ASCII_WORDS.findall(t.lower()) if t.isascii()
            else self.WORDS.findall(unicodedata.normalize("NFC", t).lower()) for t in texts
        ]
        words = set(chain.from_iterable(split))
        self._learn([w for w in words if w not in self.known])
        for text, parts in zip(texts, split):
            # A final capital sigma is lower-cased in a way of its own.
            if self.unlike.search(text):
                yield np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join([self.known[w] for w in parts])
        self.known.trim(words)


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps its known words from task to task."""
    return worker_memory(("words", path), lambda: WordTokenizer(path))


def cuts(length: int, capacity: int = CAPACITY, cut_below: int = CUT_BELOW) -> list[int]:
    """Lengths of the pieces into which a document of ``length`` tokens is cut."""
    out = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        if k >= cut_below or rest * k == capacity:
            return [*out, rest]
        out.append(capacity // (k + 1))
        rest -= out[-1]
    return out


class Packer:
    """Sequences of one worker: pieces ``(doc_id, start, ids, doc_tokens)`` in, placed rows out."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, zlib.crc32(ids), total, self.next_id, offset))
            offset += n
        self.next_id += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        """Cut a document and place each piece in its class; a full sequence is closed."""
        start, total = 0, len(ids) // 4
        for n in cuts(total, self.capacity):
            k = self.capacity // n
            self.open[k].append((doc_id, start, ids[4 * start:4 * (start + n)], total))
            start += n
            if len(self.open[k]) == k:
                self._close(self.open.pop(k))

    def finish(self) -> None:
        """Pack the pieces of unfilled sequences end to end, cutting them where a sequence is full."""
        free, pieces = self.capacity, []
        for doc_id, start, ids, total in (p for k in sorted(self.open) for p in self.open[k]):
            while ids:
                head, ids = ids[:4 * free], ids[4 * free:]
                pieces.append((doc_id, start, head, total))
                start += len(head) // 4
                free -= len(head) // 4
                if not free:
                    self._close(pieces)
                    free, pieces = self.capacity, []
        if pieces:
            self._close(pieces)
        self.open.clear()

    def take(self) -> pa.RecordBatch:
        """The rows placed so far, as Arrow columns."""
        columns = list(zip(*self.rows)) or [[]] * 7
        self.rows = []
        names = [f.split()[0] for f in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each row of ``docs(doc_id, text)`` lies in sequences of ``capacity`` tokens.

    A document is its text's ids and then an end id, so NULL and empty texts take one
    token.  Every token lies in exactly one piece.  A repeated row is packed again, a
    NULL doc_id is kept, other columns are ignored, and an empty table gives no
    sequences.  Sequence ids are unique in one run; their values depend on how the
    rows are partitioned.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 36, capacity)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                for doc_id, ids in zip(part[0].to_pylist(), words.encode(part[1].to_pylist())):
                    packer.add(doc_id, ids + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(work, PIECES)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed with the word tokenizer of the folder TOKENIZER_DIR."""
    return pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
