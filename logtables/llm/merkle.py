"""A Merkle manifest: hashes of rows folded into one root, with what it takes to prove each row.

Each table is cut into trees by a column; in a tree, rows in order are the leaves, and every two neighbours are hashed
into a parent until one node is left, the subroot.  The subroots in turn are the leaves of the last tree, whose top is
the root.  Whoever keeps the root can tell from a row and its siblings alone whether the row is unchanged.

A hash (``digest``) is the lower-case hex SHA-256 of texts put together; digests go in as hex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.llm.batches import saved

#: Levels that one pass folds; a task gets ``2 ** LEVELS`` neighbouring nodes of a tree together.
LEVELS = 10


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def field_text(value: Column) -> Column:
    """A field as it is hashed: ``-`` for null, else its length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(row: Sequence[Column | str]) -> Column:
    return digest(*[field_text(F.col(value) if isinstance(value, str) else value) for value in row])


def fold(leaf: Column, steps: Column) -> Column:
    """The root above ``leaf``: at each of its ``steps``, the siblings before and after are hashed with what is there."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def numbered_leaves(leaves: DataFrame, tree: str, order: Sequence[Column | str]) -> DataFrame:
    """``leaves`` with ``place``, from 0 in each tree, and ``size``, the leaves of the tree.

    Leaves are range-sorted and numbered within ranges, and a tree's earlier ranges are added up: no tree is gathered.
    """
    keys = [F.col(tree).asc_nulls_first(), *order]
    ranged = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    ranged = saved(ranged.withColumn("_range", F.shiftright("_row", 33)), "leaves")
    ranges = ranged.groupBy(tree, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy(tree).orderBy("_range")
    ranges = ranges.select(
        F.col(tree).alias("_same_tree"),
        F.col("_range").alias("_same_range"),
        (F.sum("_count").over(earlier) - F.col("_count") - F.col("_first")).alias("_shift"),
        F.sum("_count").over(Window.partitionBy(tree)).alias("size"),
    )
    same = ranged[tree].eqNullSafe(ranges["_same_tree"]) & (ranged["_range"] == ranges["_same_range"])
    return ranged.join(ranges, same).select(*leaves.columns, (F.col("_row") + F.col("_shift")).alias("place"), "size")


def tree_steps(nodes: DataFrame, tree: str, largest: int) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``size``, ``digest``) with ``steps`` up to the top of their tree, and ``top``.

    ``largest`` is the greatest ``size``.  A node lies on the row of its first leaf, so on level k its sibling is
    ``2 ** k`` rows before or after.  First children hash the parent.  After ``LEVELS`` levels a block of leaves has
    become one node, and those nodes go through the same again.
    """
    block = F.shiftright("place", LEVELS)
    rows = Window.partitionBy(tree, "_block").orderBy("place")
    work = nodes.withColumn("_block", block).withColumn("_node", F.col("digest"))
    levels = []
    for level in range(min(LEVELS, max(0, (largest - 1).bit_length()))):
        span = 1 << level
        goes_on = F.col("size") > span
        heads = F.col("place") % span == 0  # rows that carry a node of this level
        second = F.shiftright("place", level) % 2 == 1
        before = F.when(second, F.lag("_node", span).over(rows))
        after = F.when(~second, F.lead("_node", span).over(rows))
        sides = F.struct(F.coalesce(before, F.lit("")).alias("before"), F.coalesce(after, F.lit("")).alias("after"))
        step = f"_step{level}"
        work = work.withColumn(step, F.when(heads & goes_on, sides))
        parent = F.when(goes_on, digest(F.col("_node"), F.col(step)["after"])).otherwise(F.col("_node"))
        work = work.withColumn("_node", F.when(heads & ~second, parent))
        levels.append(step)
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    steps = [F.last(step, ignorenulls=True).over(so_far).alias(step) for step in levels]
    own = work.select(*nodes.columns, "_block", F.first("_node").over(so_far).alias("top"), *steps)
    listed = F.array_compact(F.array(*levels)) if levels else F.array().cast("array<struct<before:string,after:string>>")
    own = own.select(*nodes.columns, "_block", "top", listed.alias("steps"))
    if largest <= 1 << LEVELS:
        return own.drop("_block")
    heads = work.where(F.col("place") % (1 << LEVELS) == 0)
    upper = heads.select(tree, F.col("_block").alias("place"), F.shiftright(F.col("size") + (1 << LEVELS) - 1, LEVELS).alias("size"), F.col("_node").alias("digest"))
    above = tree_steps(upper, tree, -(-largest >> LEVELS)).select(
        F.col(tree).alias("_same_tree"), F.col("place").alias("_place"), F.col("steps").alias("_above"), F.col("top").alias("_top")
    )
    joined = own.join(above, own[tree].eqNullSafe(above["_same_tree"]) & (own["_block"] == above["_place"]))
    return joined.select(*nodes.columns, F.concat("steps", "_above").alias("steps"), F.col("_top").alias("top"))


def merkle_manifest(rows: DataFrame, fields: Sequence[str], tree: str, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``rows``: ``order`` and ``carry``, its ``leaf``, ``subroot``, ``root`` and the ``steps`` to the root.

    ``fields`` are hashed; ``tree`` names the rows' tree, where null is one of its own and comes first; rows of a tree
    are in ascending ``order``, nulls first, and by leaf where that is equal.  Repeated rows are leaves each, a text of
    any length is hashed whole, columns not named are ignored, and an empty table gives an empty manifest.
    """
    kept = dict.fromkeys([*order, *carry])
    leaves = rows.select(*[F.col(c).alias(f"_kept_{c}") for c in kept], F.col(tree).alias("_tree"), row_digest(fields).alias("digest"))
    nodes = _climbed(leaves, [*[F.col(f"_kept_{c}").asc_nulls_first() for c in order], F.col("digest")])
    subroots = nodes.where("place = 0").select(F.col("_tree").alias("_of"), F.col("top").alias("digest"), F.lit(0).alias("_tree"))
    upper = _climbed(subroots, [F.col("_of").asc_nulls_first()])
    upper = upper.select("_of", F.col("steps").alias("_above"), F.col("top").alias("root"))
    found = nodes.join(upper, nodes["_tree"].eqNullSafe(upper["_of"]))
    return found.select(
        *[F.col(f"_kept_{c}").alias(c) for c in kept],
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("steps", "_above").alias("steps"),
    )


def _climbed(leaves: DataFrame, order: Sequence[Column]) -> DataFrame:
    numbered = numbered_leaves(leaves, "_tree", order)
    largest = numbered.agg(F.max("size")).first()[0] or 1
    return tree_steps(numbered, "_tree", largest)


def proof_report(rows: DataFrame, fields: Sequence[str], tree: str, key: str, received: str) -> DataFrame:
    """Each row's place in the manifest, and whether the row as received still leads to the root.

    ``received`` is a column with the :func:`row_digest` of the row as it came back.  ``proof_sha256`` is the hash of
    all siblings on the way up, in order.
    """
    manifest = merkle_manifest(rows, fields, tree, [key], [received])
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    found = manifest.withColumn("folded_root", fold(F.col(received), F.col("steps")))
    return found.select(
        key, "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
