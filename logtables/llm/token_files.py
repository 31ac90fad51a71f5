"""Token ids of documents in flat binary files that training jobs map into memory.

A folder holds parts in ascending order of document id.  A part is three files: ``.ids`` (unsigned token ids, of 16 bits
where the vocabulary allows it, else of 32, nothing between documents), ``.ends`` (64-bit: for each document, the ids of the
part up to its end) and ``.docs`` (64-bit document ids).  All numbers are little-endian.  The table ``parts`` beside them names the parts that count and
says how many documents and ids lie before each: prefix sums over the parts' sizes.  A file outside that table is what
an attempt of a lost executor left.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.tokens import default_tokenizer, word_tokenizer
from logtables.session import run_dir

END_ID = 1
ROWS_PER_SLICE = 512
#: A part: its place in the order, its files' common name, bytes of a token id, documents, those without an id (they come
#: first), token ids.
PART = "part int, name string, width int, documents bigint, without_id bigint, tokens bigint"
DOCUMENT = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _files(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder, mapping files into memory where it is mounted."""
    found, path = FileSystem.from_uri(folder)
    return (LocalFileSystem(use_mmap=True) if isinstance(found, LocalFileSystem) else found), path


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of ``text`` and ``end_id`` for every row of ``documents`` (``doc_id``, ``text``) to a new ``folder``.

    A null text is an empty one.  Rows without ``doc_id`` come first; rows of equal ``doc_id`` lie side by side, in a fixed
    order of their texts.  Texts are cut nowhere; a task holds a few hundred at a time.  Other columns are ignored.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    end = end_id.to_bytes(4, "little")

    def write(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        files, path = _files(folder)
        files.create_dir(path)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"  # every attempt has files of its own
        width = 2 if max(words.largest_id, end_id) < 1 << 16 else 4
        documents = without_id = tokens = 0
        with (
            files.open_output_stream(f"{path}/{name}.ids") as ids_file,
            files.open_output_stream(f"{path}/{name}.ends") as ends_file,
            files.open_output_stream(f"{path}/{name}.docs") as docs_file,
        ):
            for whole in stream:
                for begin in range(0, whole.num_rows, ROWS_PER_SLICE):
                    batch = whole.slice(begin, ROWS_PER_SLICE)
                    encoded = [ids + end for ids in words.encode([text or "" for text in batch.column(1).to_pylist()])]
                    ends = tokens + np.cumsum([len(ids) // 4 for ids in encoded])
                    ids_file.write(np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}").tobytes())
                    ends_file.write(ends.astype("<i8").tobytes())
                    docs_file.write(batch.column(0).fill_null(0).to_numpy().astype("<i8").tobytes())
                    documents, without_id, tokens = documents + len(encoded), without_id + batch.column(0).null_count, int(ends[-1])
        if documents:
            kinds = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            row = [pa.array([value], kind) for value, kind in zip((part, name, width, documents, without_id, tokens), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(row, names=["part", "name", "width", "documents", "without_id", "tokens"])

    spark = documents.sparkSession
    ranged.mapInArrow(write, PART).write.parquet(f"{folder}/written")
    parts = spark.read.parquet(f"{folder}/written").orderBy("part").collect()  # one short row a part
    before = np.cumsum([[0, 0], *[[p["documents"], p["tokens"]] for p in parts]], axis=0).tolist()
    rows = [(*part, *bases) for part, bases in zip(parts, before, strict=False)]
    spark.createDataFrame(rows, f"{PART}, first_document bigint, first_token bigint").coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and its ``ids`` (32-bit)."""
    parts = spark.read.parquet(f"{folder}/parts")
    parts = parts.repartitionByRange(max(1, parts.count()), "part").select("name", "width", "without_id", "first_token")

    def read(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        for part in (row for batch in stream for row in batch.to_pylist()):
            ends, docs = (np.frombuffer(files.open_input_file(f"{path}/{part['name']}.{kind}").read_buffer(), "<i8") for kind in ("ends", "docs"))
            starts = np.concatenate([[0], ends[:-1]])
            with files.open_input_file(f"{path}/{part['name']}.ids") as ids_file:
                for begin in range(0, len(docs), ROWS_PER_SLICE):
                    some = slice(begin, begin + ROWS_PER_SLICE)
                    missing = np.arange(begin, begin + len(docs[some])) < part["without_id"]
                    bounds = np.concatenate([starts[some][:1], ends[some]])
                    own = np.frombuffer(ids_file.read_buffer(part["width"] * int(bounds[-1] - bounds[0])), f"<u{part['width']}").astype("<u4")
                    data = [None, pa.py_buffer((4 * (bounds - bounds[0])).astype("<i4")), pa.py_buffer(own)]
                    ids = pa.Array.from_buffers(pa.binary(), len(missing), data)
                    columns = [pa.array(docs[some], mask=missing), pa.array(starts[some] + part["first_token"]), pa.array(ends[some] - starts[some]), ids]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return parts.mapInArrow(read, DOCUMENT)


def token_file_report(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The documents' token ids written to files and read back: each document's place, length and checksum."""
    folder = run_dir(documents.sparkSession, "token-files")
    write_token_files(documents, folder, tokenizer or default_tokenizer())
    return read_token_files(documents.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
