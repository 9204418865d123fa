"""Archive copies of loaded files, in one folder per month."""

from __future__ import annotations

import datetime as dt
import posixpath
import sys

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _located(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)


def archive_copies(files: DataFrame, archive_dir: str, run_time: dt.datetime) -> DataFrame:
    """Copy files to ``archive_dir/YYYY-MM``, the month of the run; ``file_path, archive_path`` of each.

    ``files`` has ``file_path, file_name, file_hash, content``. The start of the
    content's hash becomes part of the name, so a file never overwrites another
    one of the same name, and a copy that is there already is left alone. The
    copies are made when the result is computed; a task that runs again makes
    the same ones. The originals stay where they are. ``archive_dir`` is an
    absolute path or URI on storage that all executors reach.
    """
    folder = f"{archive_dir.rstrip('/')}/{run_time:%Y-%m}"

    def copy(batches):
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            targets = []
            for name, digest, content in zip(*(batch.column(c) for c in ("file_name", "file_hash", "content"))):
                stem, ending = posixpath.splitext(name.as_py())
                targets.append(f"{folder}/{stem}.{digest.as_py()[:16]}{ending}")
                system, path = _located(targets[-1])
                if system.get_file_info(path).type != FileType.NotFound:
                    continue
                system.create_dir(posixpath.dirname(path), recursive=True)
                half = f"{path}.{attempt}.tmp"
                with system.open_output_stream(half) as out:
                    out.write(content.as_buffer())
                system.move(half, path)
            yield pa.RecordBatch.from_arrays([batch.column("file_path"), pa.array(targets, pa.string())],
                                             names=["file_path", "archive_path"])

    # Executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (files.select("file_path", "file_name", "file_hash", F.coalesce("content", F.lit(b"")).alias("content"))
            .mapInArrow(copy, "file_path string, archive_path string"))
