"""The live log topic, read as a stream or as a bounded batch.

A Kafka topic is read with the Kafka source (``startingOffsets``, ``maxOffsetsPerTrigger``).  An
export of a topic in the same record layout (Parquet or JSON files of key, value, topic, partition,
offset, timestamp, timestampType) is read with the file source, ``maxFilesPerTrigger`` capping each
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtables.schemas import TOPIC


def _file_glob(path: str) -> str:
    """A file stream needs a folder or a glob; a single file is matched by a one-character class."""
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    head, tail = path[:-1], path[-1]
    return f"{head}[{tail}]"


def read_topic(
    spark: SparkSession, path: str, file_format: str = "parquet", spread_to: int | None = None
) -> DataFrame:
    """All records of an exported topic as a batch DataFrame.

    Decoding payloads is the CPU-heavy step: for an export of a few large files that can't be split,
    ``spread_to`` deals the records out to that many tasks first, at the cost of a shuffle.
    """
    records = spark.read.format(file_format).schema(TOPIC).load(path)
    return records.repartition(spread_to) if spread_to else records


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    file_format: str = "parquet",
    *,
    topic: str = "service-logs",
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame in the Kafka record layout.

    With ``file_format="kafka"`` this subscribes to ``topic`` on ``bootstrap_servers``; otherwise it
    watches ``path`` (a folder, glob or single file) for exported record files.  ``spread_to``
    round-robins each micro-batch of a file source over that many tasks before decoding (a shuffle
    per batch, worth it only for few large files; Kafka's ``min_partitions`` splits without one).
    """
    reader = spark.readStream
    if file_format == "kafka":
        if not bootstrap_servers:
            raise ValueError("bootstrap_servers is required for the kafka source")
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if min_partitions:
            # Splits large topic partitions over more tasks, so payload decoding uses every slot
            # without a shuffle.
            reader = reader.option("minPartitions", str(min_partitions))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*TOPIC.fieldNames())
    if path is None:
        raise ValueError("path is required for a file source")
    reader = reader.format(file_format).schema(TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    records = reader.load(_file_glob(path))
    return records.repartition(spread_to) if spread_to else records
