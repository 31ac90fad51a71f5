"""Hard negatives: for an anchor and one of its positives, the rows of other labels that score just below the positive.

The upper limits of an anchor's positives cut the scores into slots that don't overlap.  Each task keeps the best few
rows of every slot; the best of a window are then among those of its own slot and the lower ones, so all windows of an
anchor are answered from one small list.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.llm.batches import saved

#: Rows, and anchors, that a task compares; anchors are scored so many at a time.
BLOCK, SLICE = 4096, 128
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive.
LOW, HIGH = 50, 95
FOUND = "anchor bigint, slot int, score bigint, id bigint, row bigint"
LARGEST = (1 << 63) - 1


def _whole_numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of ``floor(256 * x)``; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(max(sizes, default=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: as doubles while they and a row's rank fit, else as Python's whole numbers."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    bound = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, width) * BLOCK
    if bound < 2**52:
        return anchors @ rows.T
    exact = np.vectorize(int, otypes=[object])
    return exact(anchors) @ exact(rows).T if width else np.zeros((len(anchors), len(rows)))


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (line, column) of the ``count`` highest allowed scores of each line, earlier columns first among equals."""
    columns = scores.shape[1]
    ranks = np.where(allowed, scores * columns + np.arange(columns)[::-1], -np.inf)
    top = np.argpartition(-ranks, min(count, columns) - 1, axis=1)[:, :count]
    lines, places = np.nonzero(np.take_along_axis(allowed, top, axis=1))
    return lines, top[lines, places]


def _compare(pick: Callable[[np.ndarray, np.ndarray, dict], list[tuple[int, np.ndarray, int]]]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A task's work: ``pick(scores, same, anchors)`` lists (slot, which scores are allowed, how many to keep)."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        values, (ids, numbers, labels) = _whole_numbers(rows["embedding"]), (rows[c].to_numpy() for c in ("vec_id", "row", "label"))
        found: list[list] = [[], [], [], [], []]
        for begin in range(0, len(anchors) if len(rows) else 0, SLICE):
            some = anchors.slice(begin, SLICE)
            own = some["row"].to_numpy()
            scores = _scores(_whole_numbers(some["embedding"]), values)
            same = some["label"].to_numpy()[:, None] == labels
            for slot, allowed, count in pick(scores, same, {"row": own[:, None] != numbers, "limits": some["limits"].to_pylist()}):
                lines, places = _best(scores, allowed, count)
                kept = [max(-LARGEST, min(LARGEST, int(score))) for score in scores[lines, places]]
                for column, more in zip(found, (own[lines], [slot] * len(lines), kept, ids[places], numbers[places]), strict=True):
                    column.extend(more)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(found, kinds, strict=True)], names=["anchor", "slot", "score", "id", "row"])

    return run


def _positives(scores: np.ndarray, same: np.ndarray, more: dict) -> list[tuple[int, np.ndarray, int]]:
    return [(0, same & more["row"], POSITIVES)]


def _negatives(scores: np.ndarray, same: np.ndarray, more: dict) -> list[tuple[int, np.ndarray, int]]:
    """Slot k lies above the k + 1st upper limit and up to the kth; the last ends where no window reaches."""
    edges = np.array([[*limits, *[limits[-1]] * (POSITIVES + 1 - len(limits))] for limits in more["limits"]])
    return [(k, ~same & (scores <= edges[:, k, None]) & (scores > edges[:, k + 1, None]), NEGATIVES) for k in range(POSITIVES)]


def _in_blocks(anchors: DataFrame, rows: DataFrame, pick: Callable) -> DataFrame:
    """Every anchor against every row, a block of each in a task, and the best of each anchor and slot over all tasks."""
    sizes = [max(1, -(-table.count() // BLOCK)) for table in (anchors, rows)]

    def dealt(table: DataFrame, own: int) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(sizes[own])).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(sizes[1 - own] - 1)))
        blocks = [block.alias("a"), other.alias("b")] if own == 0 else [other.alias("a"), block.alias("b")]
        return table.toDF(*table.columns).select("*", *blocks)  # columns of its own, as both sides may come from one table

    cells = dealt(anchors, 0).groupBy("a", "b").cogroup(dealt(rows, 1).groupBy("a", "b"))
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row")
    found = cells.applyInArrow(_compare(pick), FOUND).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= (POSITIVES if pick is _positives else NEGATIVES))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and positive, the best negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` says which rows are anchors.  A score is the inner
    product of the vectors in steps of 1/256, rounded down; ties go to the smaller ``vec_id``.  An anchor's positives are its
    first 5 other rows of the same label, a positive's negatives the first 3 rows of other labels that score 50 to 95
    percent of it.  Rows with a null in any of the three columns or in the vector, or a component that isn't finite,
    take no part.  Repeated rows count each.  Shorter vectors are filled up with zeros; scores stop at 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = sound.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding", is_anchor.alias("is_anchor"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    positives = _in_blocks(anchors.withColumn("limits", F.array().cast("array<bigint>")), rows, _positives)
    listed = F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))))
    positives = saved(positives.groupBy("anchor").agg(listed.alias("positives")), "positives")
    upper = F.transform("positives", lambda p: F.floor(_percent(p["positive_score"], HIGH)).cast("bigint"))
    lowest = F.ceil(_percent(F.element_at("positives", -1)["positive_score"], LOW)).cast("bigint") - 1
    limits = positives.select(F.col("anchor").alias("row"), F.concat(upper, F.array(lowest)).alias("limits"))
    slots = _in_blocks(anchors.join(limits, "row"), rows, _negatives)
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "row", "slot", "score")))
    slots = slots.groupBy("anchor").agg(in_order.alias("slots"))

    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    windows = positives.join(slots, "anchor").join(ids, "anchor").select("anchor_id", "slots", F.posexplode("positives").alias("own_slot", "positive"))
    reached = F.slice(F.filter("slots", lambda n: n["slot"] >= F.col("own_slot")), 1, NEGATIVES)
    inside = F.filter(reached, lambda n: n["score"] >= _percent(F.col("positive.positive_score"), LOW))
    found = windows.select("anchor_id", "positive.positive_id", "positive.positive_score", F.posexplode(inside).alias("place", "negative"))
    return found.select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        "positive_score",
        F.col("negative.score").alias("negative_score"),
    )


def _percent(score: Column, percent: int) -> Column:
    """An exact share of a whole number."""
    return score.cast("decimal(20,0)") * F.lit(Decimal(percent) / 100)
