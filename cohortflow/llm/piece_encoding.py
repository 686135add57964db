"""Exact encoding with merge-type SentencePiece models, without replaying all merges.

A sequence of pieces is what the merges would give exactly when every two
neighbours are compatible: merging the text of the two together gives the same
two again.  So the encoder takes the longest piece at each position, found in one
Aho-Corasick pass, checks it against the piece before it, falls back to shorter
pieces, and steps back when none fits.  Positions from which no continuation
fits are marked in a bitfield and never tried again.

Words are independent of each other, because no piece continues after a space;
a worker therefore remembers the words it has encoded.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.llm.columns import documents, whole_text
from cohortflow.llm.memory import worker_memory

SPACE = "▁"  # how the model writes a space
CACHED = 1_200_000


class PieceEncoder:
    """Encoder for a merge-type model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=path)
        special = (m.is_control, m.is_unknown, m.is_unused, m.is_byte)
        self.ids = {m.id_to_piece(i): i for i in range(m.get_piece_size()) if not any(f(i) for f in special)}
        self.score = {p: m.get_score(i) for p, i in self.ids.items()}
        self.alphabet = {p for p in self.ids if len(p) == 1}
        self.byte_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that continue after a space")
        self.automaton = ahocorasick.Automaton()
        for p in self.ids:
            if self.merged(p) == [p]:  # others never come out of the merges
                self.automaton.add_word(p, p)
        self.automaton.make_automaton()
        self.shorter = {
            p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.automaton), None)
            for p in self.automaton
        }
        # Line feeds part words too, unless the model has pieces with them.
        self.words = re.compile(" *[^ ]+| +" if "\n" in self.alphabet else " *[^ \n]+| +|\n")
        self.fits: dict[str, dict[str, bool]] = defaultdict(dict)  # left piece, right piece: compatible
        self.checked = 0
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best pair again and again."""
        parts = list(text)
        while True:
            pairs = [(self.score.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = max((p for p in pairs if p[0] is not None), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the merges leave the two pieces as neighbours."""
        return self.merged(left + right) == [left, right]

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the alphabet."""
        longest: list[str | None] = [None] * len(text)
        for end, p in self.automaton.iter(text):
            longest[end - len(p) + 1] = p  # later matches from one start are longer
        known, shorter, size = self.fits, self.shorter, len(text)
        out = [""]
        fits = known[""]  # whatever comes first fits
        at, failed = 0, 0
        piece = longest[0]
        while at < size:
            while piece:
                if piece not in fits:
                    fits[piece] = not out[-1] or self.compatible(out[-1], piece)
                    self.checked += 1
                if fits[piece] and not (failed and failed >> at + len(piece) & 1):
                    break
                piece = shorter[piece]
            if piece:
                out.append(piece)
                at += len(piece)
                piece = longest[at] if at < size else None
            else:
                failed |= 1 << at
                piece = out.pop()
                at -= len(piece)
            fits = known[out[-1]]
        return out[1:]

    def _word(self, word: str) -> tuple[int, ...]:
        word = word.replace(" ", SPACE)
        if self.alphabet.issuperset(word):
            return tuple([self.ids[p] for p in self.pieces(word)])
        ids: list[int] = []
        for inside, run in groupby(word, self.alphabet.__contains__):
            part = "".join(run)
            ids += [self.ids[p] for p in self.pieces(part)] if inside else [self.byte_ids[b] for b in part.encode()]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text and the end id."""
        words = self.words.findall(f" {text}".replace(SPACE, " ")) if text else []
        if len(self.known) > CACHED:
            self.known.clear()
        if self.checked > CACHED:
            self.fits.clear()
            self.checked = 0
        known = self.known
        for w in words:
            if w not in known:
                known[w] = self._word(w)
        return [*chain.from_iterable([known[w] for w in words]), self.model.eos_id()]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids."""
        return self.model.decode(ids)


def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, which keeps its known words from task to task."""
    return worker_memory(("pieces", path), lambda: PieceEncoder(path))


def _over(docs: DataFrame, model: str, row: Callable[[PieceEncoder, str], tuple], schema: pa.Schema) -> DataFrame:
    """``row(encoder, text)`` for every document, as the columns after doc_id."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                columns = zip(*(row(encoder, t.as_py()) for t in part[1]))
                yield pa.RecordBatch.from_arrays(
                    [part[0], *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema
                )

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(work, from_arrow_schema(schema))


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``, each list closed by the end id.

    NULL and empty texts give the end id alone.  Repeated rows and NULL ids pass
    through, other columns are ignored, and an empty table gives an empty result.
    """
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    return _over(docs, model, lambda e, text: (e.encode(text),), schema)


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Digests of each document's ids, in decimal and joined by spaces, and of the text decoded from them."""
    def row(e: PieceEncoder, text: str) -> tuple[int, str, str]:
        ids = e.encode(text)
        written = " ".join(map(str, ids))
        return len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(e.decode(ids).encode()).hexdigest()

    text = pa.string()
    return _over(docs, model, row, pa.schema(
        {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": text, "decoded_sha256": text}
    ))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded with the piece model of the folder TOKENIZER_DIR."""
    return round_trip(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
