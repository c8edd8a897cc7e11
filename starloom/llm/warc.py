"""Write web pages to WARC archives, and read archives of any size in parallel.

A ``.warc.gz`` file is a sequence of gzip members without an index. The reader assigns each task a byte
range. The task scans it for the gzip magic bytes, validates a candidate by decoding it and its WARC headers,
and reads the records that start inside the range. Files are opened with PyArrow, so they can be stored on a
shared disk, HDFS, S3 or GCS.

- Every row produces a record, including duplicates. A null ``html`` becomes an empty payload, a null ``url``
  becomes ``about:blank``, and a null ``page_id`` stays null. Whitespace in a URL is percent-encoded.
- Payloads are deduplicated: among identical ones, pages with the largest id are responses, the rest revisits.
- Other columns are ignored. An empty DataFrame writes an empty folder, which reads back as an empty DataFrame.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.texts import map_batches
from starloom.llm.warc_records import (
    BLANK_LINE,
    WarcReader,
    CorruptArchiveError,
    WarcRecord,
    encode_record,
)
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint, checkpoint_with_metric
from starloom.storage import Folder, resolve_task_file_system

SPLIT_BYTES = 64 << 20
MIN_SPLIT_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return the number of records written.

    Payloads under ``min_revisit_bytes`` are always stored in full. Each task writes one archive to a
    temporary file and renames it on completion. A retried task overwrites the previous attempt's output.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    originals = (
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    rows = lookup_join(
        rows, broadcast_if_small(originals.drop("pages")), ["sha1"], "left"
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_counts = map_batches(
        rows, partial(_write_archive, target.location, timestamp), "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read each record of the ``*.warc.gz`` files at ``path`` exactly once, using `RECORD_SCHEMA`.

    ``payload_digest`` is the base32 SHA-1 of the payload as read, or the declared digest for a revisit.
    A corrupt archive fails the read. Splits default to `SPLIT_BYTES`, or less if cores would be left idle.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path", "length")
    )
    files, total = checkpoint_with_metric(
        files.where("length > 0"), coalesce(F.sum("length"), lit(0))
    )
    if split_bytes is None:
        split_bytes = min(
            SPLIT_BYTES,
            max(MIN_SPLIT_BYTES, total // (4 * spark.sparkContext.defaultParallelism)),
        )
    starts = explode(
        sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long"))
    )
    ranges = files.select("path", starts.alias("start")).repartition(
        total // max(split_bytes, MIN_SPLIT_BYTES) + 1
    )
    return ranges.mapInArrow(
        partial(_read_ranges, split_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Build a page index with one row per response or revisit record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. For a revisit,
    ``payload_bytes`` and ``refers_to`` are the referenced response's size and page id, or null if it is missing.
    """
    captures = records.where(col("record_type").isin("response", "revisit"))
    size = length("payload").cast("long").alias("size")
    entries = checkpoint(
        captures.select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_id",
            "payload_digest",
            size,
        )
    )
    responses = entries.where("record_type = 'response'")
    originals = responses.groupBy(col("record_id").alias("refers_to_id")).agg(
        F.max("page_id").alias("refers_to"), F.max("size").alias("size")
    )
    revisits = lookup_join(
        entries.where("record_type = 'revisit'").drop("size"),
        originals,
        ["refers_to_id"],
        "left",
    )
    combined = responses.unionByName(revisits, allowMissingColumns=True)
    return combined.selectExpr(
        "page_id", "size AS payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, root = resolve_task_file_system(folder)
    task, count = TaskContext.get(), 0
    temp_path = f"{root}/.attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        for batch in chain([first_batch], batches):
            stream.write(b"".join(_capture(date, **page) for page in batch.to_pylist()))
            count += len(batch)
    fs.move(temp_path, f"{root}/pages-{task.partitionId():05d}.warc.gz")
    yield pa.record_batch({"records": [count]})


def _capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{sha1}').urn}>"

    is_revisit = original is not None and original != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return encode_record(
        headers, http_headers.encode() + BLANK_LINE + (b"" if is_revisit else payload)
    )


def _read_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, file_path = resolve_task_file_system(split["path"])
        try:
            with fs.open_input_file(file_path) as file:
                for record in WarcReader(file).records(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(_record_to_row(split["path"], record))
                    buffered_bytes += len(record.block) + sum(
                        map(len, record.headers.values())
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{split['path']}: {error}") from None
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    header = record.headers.get
    http_headers, payload = None, record.block
    if header("content-type", "").startswith("application/http"):
        raw_headers, _, payload = record.block.partition(BLANK_LINE)
        http_headers = raw_headers.decode("latin-1")
    if header("warc-type") == "revisit":
        digest = header("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "path": path,
        "offset": record.offset,
        "record_type": header("warc-type"),
        "record_id": header("warc-record-id"),
        "refers_to_id": header("warc-refers-to"),
        "page_id": (
            int(header("warc-page-id"))
            if re.fullmatch("-?[0-9]+", header("warc-page-id", ""))
            else None
        ),
        "url": header("warc-target-uri"),
        "date": header("warc-date"),
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": digest,
    }
