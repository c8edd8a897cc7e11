"""Extract an archive table, which holds one CSV file per row, into a folder of files."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.storage import Folder, resolve_task_file_system


def unpack_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content``, byte for byte, to ``<output_dir>/<file_id>.csv`` from the executors.

    Spark's text writer would add a trailing newline and a folder per file. Each file is written to a
    hidden temporary path and then renamed, so streaming readers and retried tasks never see a partial file.
    """
    destination = Folder(archive_df.sparkSession, output_dir)
    destination.create()
    location = destination.location

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_task_file_system(location)
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{file_id}.csv")
            yield batch.select(["file_id"])

    written_df = archive_df.select("file_id", "content").mapInArrow(
        write_files, "file_id bigint"
    )
    written_df.write.format("noop").mode("append").save()
