"""Packing token sequences from documents that are alike.

Each document is hashed into a vector of byte trigrams, projected to three dimensions and placed on a
Hilbert curve.  Documents are range-sorted along the curve, tokenized, and laid end to end, so that
neighbours in a training sequence are neighbours in content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from logtables.llm.batches import append_columns
from logtables.llm.tokens import default_tokenizer, word_tokenizer

SEQUENCE = 4096
BUCKETS, DIMENSIONS, CURVE_BITS = 256, 3, 20
PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place along a Hilbert curve of each row of whole coordinates below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns of the curve, from the coarsest cell to the finest
        low = level - 1
        for axis in range(len(x)):
            inside = (x[axis] & level) != 0
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[axis] ^= swap
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flips ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << 1) | ((x[axis] >> bit) & 1)
    return key


def text_vector(text: str) -> np.ndarray:
    """Shares of the hashed byte trigrams of the whole text, as a unit vector."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(BUCKETS)
    for begin in range(0, len(data), 1 << 20):
        part = data[begin : begin + (1 << 20) + 2].astype(np.uint32)
        counts += np.bincount((part[:-2] * 40503 + part[1:-1] * 9973 + part[2:] * 613) >> 7 & (BUCKETS - 1), minlength=BUCKETS) if len(part) > 2 else 0
    return counts / max(1.0, float(np.sqrt(counts @ counts)))


def curve_places(documents: DataFrame) -> DataFrame:
    """``documents`` with ``curve``, the place of ``text`` along the curve."""

    def start() -> Callable[..., dict[str, list]]:
        directions = np.random.default_rng(1).standard_normal((BUCKETS, DIMENSIONS)) / 4

        def place(texts: list[str | None]) -> dict[str, list]:
            points = np.array([text_vector(text or "") for text in texts]) @ directions
            cells = ((np.tanh(points) + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64)
            return {"curve": hilbert_keys(cells).tolist()}

        return place

    return append_columns(documents, ["text"], "curve bigint", start)


def _binary_parts(length: int) -> list[int]:
    """``length`` as powers of two, largest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


class _Packer:
    """Lays documents end to end into sequences and cuts them where a sequence is full."""

    def __init__(self, first_id: int) -> None:
        self.sequence = first_id
        self.open: list[tuple] = []  # (document, start, ids, tokens of the document)
        self.filled = 0
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, ids, tokens in pieces:
            self.done.append((document, start, len(ids) // 4, ids, tokens, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, document: int | None, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while start < tokens:
            size = min(SEQUENCE - self.filled, tokens - start)
            self.open.append((document, start, ids[4 * start : 4 * (start + size)], tokens))
            self.filled += size
            start += size
            if self.filled == SEQUENCE:
                self._close(self.open)
                self.open, self.filled = [], 0

    def finish(self) -> None:
        """The rest becomes shorter sequences whose lengths are powers of two, which need no padding."""
        waiting = self.open[::-1]
        for size in _binary_parts(self.filled):
            pieces = []
            while size:
                document, start, ids, tokens = waiting.pop()
                if len(ids) > 4 * size:
                    waiting.append((document, start + size, ids[4 * size :], tokens))
                    ids = ids[: 4 * size]
                pieces.append((document, start, ids, tokens))
                size -= len(ids) // 4
            self._close(pieces)
        self.open, self.filled = [], 0


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Every document's tokens and ``end_id`` in sequences of at most 4096: one row per piece.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null text is an empty one and gives just ``end_id``; repeated rows are packed each.  Each task packs
    one range of the curve and leaves nothing to pad: its last tokens go to sequences of 2048, 1024 ...
    """
    placed = curve_places(documents.select("doc_id", "text"))
    order = [F.col("curve"), F.col("doc_id"), F.xxhash64("text")]
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    schema = StructType([*ranged.select(F.col("doc_id").cast(LongType())).schema.fields, *StructType.fromDDL(PIECES).fields])
    end = end_id.to_bytes(4, "little")

    def pack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        packer = _Packer(TaskContext.get().partitionId() << 33)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.done, strict=True)) or [()] * 7
            packer.done = []
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=schema.names)

        for whole in stream:
            for begin in range(0, whole.num_rows, 512):
                batch = whole.slice(begin, 512)
                texts = [text or "" for text in batch.column(1).to_pylist()]
                for document, ids in zip(batch.column(0).to_pylist(), words.encode(texts), strict=True):
                    packer.add(document, ids + end)
                yield rows()
        packer.finish()
        yield rows()

    return ranged.mapInArrow(pack, schema)


def packing_report(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece with a checksum of its token ids."""
    pieces = pack_documents(documents, tokenizer or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
