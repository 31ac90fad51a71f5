"""Near copies of texts by order MinHash and alignment.

A sketch samples the two smallest hashed runs of three words of a text, told apart by occurrence, and keeps
them in text order: two texts share it in step with how much of them agrees in the same order.  Short texts
are sampled by runs of two words, as a few edits leave them no longer ones.  Texts that share a sketch are
candidates.  A banded alignment of their words decides: at least 0.8 of the longer
text has to line up with the other in order.  Texts of one sketch that no such alignment joins
are compared pair by pair.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.llm.batches import append_columns, saved
from logtables.llm.graph import components, smallest_ids

#: Words in a run, and in a run of a text of at most ``SHORT`` words.
RUN, SHORT_RUN, SHORT = 3, 2, 40
SIMILARITY = 0.8
#: With every fifth word changed, two long texts share a given sketch once in 16 times, so many are needed.
SKETCHES = 64

#: How often every text that may have further near copies is aligned with a hub, before all others are compared with each other.
ROUNDS = 4
#: Bits that mark a text's words; unrelated texts of up to about so many words are told apart by them.
MARKS = 2048
MARK_COLUMNS = [f"marks_{k}" for k in range(MARKS // 64)]
#: Words of a long text, and how often a word occurs in it to be frequent.
LONG, FREQUENT = 10_000, 256

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(1 << 60, 1 << 63, SKETCHES, np.uint64) | np.uint64(1)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word codes, repeated runs numbered; a shorter text is one run."""
    size = len(codes) - length + 1
    if size < 1:
        codes, size = np.concatenate([codes, np.zeros(length - len(codes), np.uint64)]), 1
    runs = np.zeros(size, np.uint64)
    for k in range(length):
        runs = _scrambled(runs + codes[k : k + size])
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    again = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    if len(again):
        first = np.maximum.accumulate(np.where(np.concatenate([[True], ranked[1:] != ranked[:-1]]), np.arange(size), 0))
        occurrence = np.empty(size, np.uint64)
        occurrence[order] = (np.arange(size) - first).astype(np.uint64)
        runs = np.where(occurrence > 0, _scrambled(runs + occurrence), runs)
    return runs


def order_sketches(text: str) -> list[int]:
    """``SKETCHES`` hashes, each of the two smallest runs under its own order of hashes, as they come in the text.

    A text just over ``SHORT`` words may be near a short one and gets the hashes of both lengths of run.
    """
    words = text.encode().split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    found = _sketches(run_hashes(codes, SHORT_RUN)) if len(words) * SIMILARITY <= SHORT else []
    return found + _sketches(run_hashes(codes, RUN)) if len(words) > SHORT else found


def _sketches(runs: np.ndarray) -> list[int]:
    found = []
    for begin in range(0, SKETCHES, step := max(1, min(SKETCHES, 4_000_000 // len(runs)))):
        keys = runs * _FACTORS[begin : begin + step, None]
        rows = np.arange(len(keys))
        one = keys.argmin(1)
        keys[rows, one] = np.iinfo(np.uint64).max
        two = keys.argmin(1)
        early, late = runs[np.minimum(one, two)], runs[np.maximum(one, two)]
        found.append(_scrambled(_scrambled(early + _FACTORS[begin : begin + step]) + late))
    return np.concatenate(found).view(np.int64).tolist()


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, repeated words numbered."""
    words = text.split()
    return run_hashes(np.fromiter((zlib.crc32(word.encode()) for word in words), np.uint64, len(words)), 1)


def word_marks(text: str) -> np.ndarray:
    """``MARKS`` bits, each telling if an odd number of the text's words (repeated ones numbered) hash to it.

    A word that only one of two texts has changes one bit, so they differ in at most as many bits as such words.
    """
    counts = np.bincount((word_hashes(text) >> np.uint64(33)).astype(np.int64) % MARKS, minlength=MARKS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _words_needed(size: int) -> int:
    return math.ceil(SIMILARITY * size - 1e-9)


class Aligner:
    """Aligns texts with one text, whose word positions are kept as bits.

    Of a long text, bits are kept for frequent words only; the others' positions become bits when they are asked for, so
    memory grows with the text and not with its square.
    """

    def __init__(self, text: str) -> None:
        self.words = text.split()
        self.counts = Counter(self.words)
        self.places: dict[str, int | list[int]] = {}
        if len(self.words) <= LONG:
            for k, word in enumerate(self.words):
                self.places[word] = self.places.get(word, 0) | 1 << k
            return
        lists: dict[str, list[int]] = {}
        for k, word in enumerate(self.words):
            lists.setdefault(word, []).append(k)
        self.places = {word: self._bits(places) if len(places) > FREQUENT else places for word, places in lists.items()}

    def _bits(self, places: list[int]) -> int:
        bits = bytearray(len(self.words) // 8 + 1)
        for k in places:
            bits[k >> 3] |= 1 << (k & 7)
        return int.from_bytes(bits, "little")

    def is_near(self, text: str, similarity: float = SIMILARITY) -> bool:
        """Whether enough words of the longer text line up in order.

        Texts that alike can't drift apart by more than the words that may be missing, so only matches in
        that band around the diagonal count.
        """
        words = text.split()
        longer = max(len(words), len(self.words))
        needed = similarity * longer - 1e-9
        if min(len(words), len(self.words)) < needed or (Counter(words) & self.counts).total() < needed:
            return False
        reach = int(longer - needed) + 1
        band, whole = (1 << 2 * reach + 1) - 1, (1 << len(self.words)) - 1
        free = whole
        for k, word in enumerate(words):
            match = self.places.get(word, 0)
            if match:
                if isinstance(match, list):
                    match = self._bits(match)
                match &= band << k - reach if k >= reach else band >> reach - k
                taken = free & match
                free = (free + taken | free - taken) & whole
        return len(self.words) - free.bit_count() >= needed


def _start_alignment() -> Callable[..., dict[str, list]]:
    last: list = ["", Aligner("")]

    def align(texts: list[str], hubs: list[str]) -> dict[str, list]:
        near = []
        for text, hub in zip(texts, hubs, strict=True):
            if hub != last[0]:
                last[:] = hub, Aligner(hub)
            near.append(last[1].is_near(text))
        return {"near": near}

    return align


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose texts ``a`` and ``b`` align."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("_text"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("_hub"))
    both = pairs.join(left, "a").join(right, "b")
    return append_columns(both, ["_text", "_hub"], "near boolean", _start_alignment, keep_inputs=False).where("near").select(*pairs.columns)


def _text_key(text: Column) -> Column:
    """64 bits for a text: among n texts about n * n / 2**65 pairs are mistaken for copies."""
    return F.xxhash64(text)


def near_text_classes(documents: DataFrame) -> DataFrame:
    """``node, component`` for the hash of each text that has near copies of other wording.

    Texts are compared once however often they occur.  In each bucket, the texts of equal sketch, every text is paired
    with the bucket's hub, and aligned with the hub it shares most buckets with: one alignment a text and round.  In the
    first round the texts that share most buckets are hubs: in a group of edited copies, that is the text they come from.  Each further round takes the
    buckets that still hold texts not joined with each other and draws a new hub for each from all its texts; those that
    sizes and marks show to be near no other text of the bucket have left it by then.  After
    ``ROUNDS`` rounds, the texts of buckets that are still open are aligned with all texts of the bucket that their sizes and
    marks don't rule out, which misses no near copy there.
    """
    rows = documents.where(F.col("text").isNotNull()).select(_text_key(F.col("text")).alias("node"), "text")
    sketched = append_columns(
        rows, ["text"], "sketches array<bigint>", lambda: lambda texts: {"sketches": list(map(order_sketches, texts))}, keep_inputs=False
    )
    sketched = saved(sketched.dropDuplicates(["node"]), "sketches")
    buckets = sketched.select("node", F.explode("sketches").alias("bucket"))
    repeated = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    reach = F.count(F.lit(1)).over(Window.partitionBy("node"))  # of a text's few buckets, those it shares with others
    shared = buckets.join(repeated, "bucket").select("node", "bucket", F.col("node").alias("part"), reach.alias("reach"))
    shared = saved(shared, "buckets")
    texts = saved(rows.join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "candidate-texts")

    marked = saved(_marked(texts), "marked")

    links = []
    for turn in range(ROUNDS):
        if turn == 1:  # most texts left are unrelated ones under a common line or passage
            shared = saved(_with_partners(_unsettled(shared, turn).drop("hub"), marked), "partners")
        shared = saved(_unsettled(shared, turn), "unsettled")
        if shared.isEmpty():
            break
        pairs = shared.where("part <> hub.part").groupBy("node", "part", "hub").count()
        if turn:  # by now few hubs are near, so others don't count
            sides = [marked.select(F.col("node").alias(f"{side}_node"), *[F.col(name).alias(f"{side}_{name}") for name in marked.columns[1:]]) for side in "ab"]
            pairs = pairs.join(sides[0], F.col("node") == F.col("a_node")).join(sides[1], F.col("hub.node") == F.col("b_node")).where(_may_be_near("a_", "b_"))
        best = pairs.groupBy(F.col("node").alias("a")).agg(F.max(F.struct("count", "hub", "part")).alias("best"))
        best = best.select("a", F.col("best.hub.node").alias("b"), F.col("best.part").alias("part"), F.col("best.hub.part").alias("hub_part"))
        found = saved(_verified(best, texts), "links")
        links.append(found.select("a", "b"))
        merged = components(found.select(F.col("part").alias("a"), F.col("hub_part").alias("b"))).withColumnRenamed("node", "part")
        shared = shared.join(merged, "part", "left").select("node", "bucket", F.coalesce("component", "part").alias("part"), "reach")
    none = texts.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    rest = saved(_unsettled(shared.drop("hub"), ROUNDS).select("node", "bucket", "part"), "rest")
    if not rest.isEmpty():
        links.append(_verified(_open_pairs(rest, marked), texts))
    return components(reduce(DataFrame.union, links, none))


def _marked(texts: DataFrame) -> DataFrame:
    """``node``, ``size``, the number of its words, and their marks, 64 in each of ``MARK_COLUMNS``, of each text."""

    def mark(texts: list[str]) -> dict[str, list]:
        return {"size": [len(text.split()) for text in texts], "marks": list(map(word_marks, texts))}

    marked = append_columns(texts.select("node", "text"), ["text"], "size int, marks array<bigint>", lambda: mark, keep_inputs=False)
    return marked.select("node", "size", *[F.col("marks")[k].alias(name) for k, name in enumerate(MARK_COLUMNS)])


def _may_be_near(a: str, b: str) -> Column:
    """False only if the sizes or marks of ``a`` and ``b`` (prefixes of columns) rule out that the texts align."""
    size_a, size_b = F.col(f"{a}size"), F.col(f"{b}size")
    needed = F.ceil(SIMILARITY * F.greatest(size_a, size_b) - 1e-9)
    differing = reduce(Column.__add__, [F.bit_count(F.col(a + name).bitwiseXOR(F.col(b + name))) for name in MARK_COLUMNS])
    return (F.least(size_a, size_b) >= needed) & (differing <= size_a + size_b - 2 * needed)


def _meetings(rows: DataFrame, marked: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """``rows`` (``node, bucket, part`` and more) twice, with ``a_`` and ``b_`` before their columns, and the condition under which
    two of a bucket can be near copies by their sizes and marks.  A pair meets once in a bucket."""
    size = F.greatest(F.col("size"), F.lit(1))
    placed = rows.join(marked, "node").withColumn("low", F.floor(F.log2(size)))
    bands = F.array_distinct(F.array("low", F.floor(F.log2(size / SIMILARITY + 1e-6))))  # near copies have one in common
    placed = saved(placed.withColumn("band", F.explode(bands)), "open")
    numbers = {"node", "bucket", "part", "size", "low", "band", *MARK_COLUMNS}  # none is null; where Spark knows that, the JVM can compile the whole condition
    left, right = (
        placed.select(*[(F.coalesce(name, F.lit(0)) if name in numbers else F.col(name)).alias(f"{side}_{name}") for name in placed.columns]) for side in "ab"
    )
    together = (F.col("a_bucket") == F.col("b_bucket")) & (F.col("a_band") == F.col("b_band")) & (F.col("a_band") == F.greatest("a_low", "b_low"))
    return left.repartition("a_bucket", "a_band"), right, together & _may_be_near("a_", "b_")  # few rows, which would be read by one task, but many pairs


def _with_partners(shared: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose text can be a near copy of one of another part in the bucket."""
    left, right, near = _meetings(shared, marked)
    return left.join(right, (F.col("a_part") != F.col("b_part")) & near, "left_semi").select(*[F.col(f"a_{name}").alias(name) for name in shared.columns]).distinct()


def _open_pairs(shared: DataFrame, marked: DataFrame) -> DataFrame:
    """``a, b``: all pairs of texts of different parts in one bucket that can be near copies by their sizes and marks.

    Texts under one passage share many buckets, so a pair is taken only in the smallest one that both are in.
    """
    buckets = shared.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    left, right, near = _meetings(shared.select("node", "bucket", "part").join(buckets, "node"), marked)
    once = F.col("a_bucket") == F.array_min(F.array_intersect("a_buckets", "b_buckets"))
    return saved(left.join(right, (F.col("a_part") < F.col("b_part")) & near & once).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), "open-pairs")


def _unsettled(shared: DataFrame, turn: int) -> DataFrame:
    """The rows of buckets with texts of several parts, each with ``hub``, the text drawn for its bucket this turn, and its part."""
    drawn = F.xxhash64("node", "bucket", F.lit(turn)) if turn else F.struct(-F.col("reach"), F.xxhash64("node"))
    hubs = shared.groupBy("bucket").agg(F.min(F.struct(drawn.alias("order"), "node", "part")).alias("hub"), F.min("part").alias("low"), F.max("part").alias("high"))
    hubs = hubs.where("low < high").select("bucket", F.struct("hub.node", "hub.part").alias("hub"))
    return shared.join(hubs, "bucket")


def _classed(documents: DataFrame) -> DataFrame:
    """``documents`` that have a text, with ``_component`` and the smallest id in it as ``_class``."""
    filled = documents.where(F.col("text").isNotNull()).withColumn("_node", _text_key(F.col("text")))
    firsts = filled.groupBy(F.col("_node").alias("node")).agg(F.min("doc_id").alias("first"))
    named = smallest_ids(firsts, near_text_classes(documents)).toDF("_node", "_component", "_class")
    return filled.join(named, "_node")


def near_text_report(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept``: the smallest id among a document's near copies, and if it is its own.

    Equal texts are copies whatever their length.  Texts of fewer than five words are near copies only if
    their words are equal.  A null text is nobody's copy.  Repeated rows each get a row.
    """
    found = _classed(documents.select("doc_id", "text")).select("doc_id", F.col("_class").alias("class_id"))
    found = found.union(documents.where("text is null").select("doc_id", F.col("doc_id").alias("class_id")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def keep_one_each(documents: DataFrame) -> DataFrame:
    """One document of each class of near copies, one with the smallest id; rows without a text all stay."""
    first = _classed(documents).where(F.col("doc_id").eqNullSafe(F.col("_class")))
    one_each = first.dropDuplicates(["_component"]).select(*documents.columns)
    return one_each.union(documents.where("text is null"))
