"""Reading a landing folder of dropped invoice files.

Spark's ``binaryFile`` source lists a folder and reads each file whole into
one row. The rows are shaped like the drop-folder table the ingestion jobs
take: ``file_path, file_name, modified_at, size_bytes, content``.

Spark's file listing leaves out zero-byte files and names starting with
``_`` or ``.``; such files are never loaded from a live folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightledger.functions.names import file_name_of

# The fixed columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def shape_listing(files: DataFrame) -> DataFrame:
    """``binaryFile`` rows as drop-folder rows."""
    return files.select(
        F.col("path").alias("file_path"),
        file_name_of("path").alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
    )


def read_drop_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every file directly in ``landing_dir`` (not in sub-folders)."""
    return shape_listing(spark.read.format("binaryFile").load(landing_dir))


def stream_drop_folder(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None,
                       archive_dir: str | None = None) -> DataFrame:
    """Files arriving in ``landing_dir`` as a stream, one row per new file.

    With ``archive_dir``, Spark moves files of completed micro-batches there
    (``cleanSource=archive``); this is housekeeping only, since loading is
    idempotent by content hash. Off by default.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return shape_listing(reader.load(landing_dir))
