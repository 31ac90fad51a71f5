"""Shuffled sharding: every row gets a uniformly random place in one of a few equal shards.

The rows are cut into blocks.  A hypergeometric matrix drawn up front says exactly how many rows each
block sends to each part of each shard.  Blocks are permuted on their own, rows travel by their rank,
and every receiving part is permuted again.  A task sorts single blocks or parts; beyond ``MAX_BLOCKS`` they grow with the input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtables.llm.batches import saved

ROWS_PER_BLOCK = 1 << 11
MAX_BLOCKS = 2048
#: numpy draws hypergeometric counts from populations below this size.
EXACT_POPULATION = 1_000_000_000


def _split(total: int, parts: int) -> np.ndarray:
    """``total`` in ``parts`` whole numbers, at most one apart, larger ones first."""
    return total // parts + (np.arange(parts) < total % parts).astype(np.int64)


def communication_matrix(blocks: list[int], targets: np.ndarray, seed: int) -> np.ndarray:
    """How many rows each block sends to each target, so that every target is filled exactly.

    This is the law of the counts under a uniform permutation of all rows.  Above
    ``EXACT_POPULATION`` rows left, a block's counts are drawn as multinomial, which differs from it by
    about block size over rows left; the sizes stay exact.
    """
    draw = np.random.default_rng(seed)
    left = targets.astype(np.int64).copy()
    matrix = np.zeros((len(blocks), len(left)), np.int64)
    for k, rows in enumerate(blocks):
        while True:
            if left.sum() < EXACT_POPULATION:
                sent = draw.multivariate_hypergeometric(left, rows, method="marginals")
            else:
                sent = draw.multinomial(rows, left / left.sum())
            if (sent <= left).all():
                break
        matrix[k] = sent
        left -= sent
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 within its shard).

    Shard sizes differ by at most one row.  The input is saved once, so that row numbers stay the same
    when a task runs again.  Places are drawn for the row numbers alone, and whole rows join them at the end.  Repeated rows and nulls are rows like any other; an
    empty input gives an empty result.  Existing columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    plain = rows.drop("shard", "slot")
    whole = saved(plain.withColumn("_row", F.monotonically_increasing_id()), "shard-rows")
    numbered = whole.select("_row")
    total = numbered.count()
    n_blocks = int(min(MAX_BLOCKS, max(1, -(-total // ROWS_PER_BLOCK))))
    parts = max(1, -(-n_blocks // shards))
    numbered = numbered.withColumn("_block", F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(n_blocks)).cast("int"))
    counts = {r["_block"]: r["count"] for r in numbered.groupBy("_block").count().collect()}

    part_sizes = np.array([_split(size, parts) for size in _split(total, shards)])
    matrix = communication_matrix([counts.get(b, 0) for b in range(n_blocks)], part_sizes.ravel(), seed)
    matrix = matrix.reshape(n_blocks, shards, parts)
    routes = spark.createDataFrame(  # at most MAX_BLOCKS ** 2 numbers, 32 MB
        [
            (b, np.cumsum(matrix[b].sum(axis=1)).tolist(), np.cumsum(matrix[b], axis=1).tolist())
            for b in range(n_blocks)
        ],
        "_block int, _shard_ends array<bigint>, _part_ends array<array<bigint>>",
    )
    bases = np.cumsum(part_sizes, axis=1) - part_sizes
    first = F.array(*[F.array(*[F.lit(int(x)) for x in row]) for row in bases]).cast("array<array<bigint>>")

    in_block = Window.partitionBy("_block").orderBy(F.xxhash64("_row", F.lit(seed + 1)), "_row")
    sent = numbered.withColumn("_rank", F.row_number().over(in_block)).join(F.broadcast(routes), "_block")
    sent = sent.withColumn("shard", F.size(F.filter("_shard_ends", lambda end: end < F.col("_rank"))))
    before = F.when(F.col("shard") > 0, F.get("_shard_ends", F.col("shard") - 1)).otherwise(0)
    sent = sent.withColumn("_rank", F.col("_rank") - before)
    inner = F.get("_part_ends", F.col("shard"))
    sent = sent.withColumn("_part", F.size(F.filter(inner, lambda end: end < F.col("_rank"))))
    in_part = Window.partitionBy("shard", "_part").orderBy(F.xxhash64("_row", F.lit(seed + 2)), "_row")
    slot = F.get(F.get(first, F.col("shard")), F.col("_part")) + F.row_number().over(in_part) - 1
    return whole.join(sent.select("_row", "shard", slot.cast("long").alias("slot")), "_row").drop("_row")


def sharded_documents(documents: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """Every document's size, checksum and place, read from the whole documents in their shards; the law kept is equal row counts."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shuffle_into_shards(documents, shards, seed).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
