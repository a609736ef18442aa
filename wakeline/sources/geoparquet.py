"""Executor-side writers for Parquet and GeoParquet files.

These use PyArrow because Spark's writer supports neither ``geo`` metadata nor unsigned types.
"""

import json
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wakeline.sources import storage
from wakeline.sources.folders import run_tasks

# Writer options: compact for persistent files, fast for temporary files scoped to one job.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "dictionary_pagesize_limit": 64 << 10}
FAST_WRITE_OPTIONS = {
    "compression": "snappy",
    "use_dictionary": False,
    "write_statistics": False,
}

_ROW_GROUP_BYTES = 32 << 20


def with_geo_metadata(schema: pa.Schema, geometry_type: str) -> pa.Schema:
    """Declare ``geometry`` as GeoParquet 1.0.0 WKB. Omitting ``crs`` implies WGS 84 lon/lat."""
    column_metadata = {"encoding": "WKB", "geometry_types": [geometry_type]}
    geo_metadata = {
        "version": "1.0.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_metadata},
    }
    return schema.with_metadata({"geo": json.dumps(geo_metadata)})


def write_batches(
    stream: pa.NativeFile,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
    options: Mapping = COMPACT_WRITE_OPTIONS,
) -> int:
    """Write batches to one Parquet file, buffering by row group, and return the row count."""
    n_rows, buffer, buffered_bytes = 0, [], 0
    with pq.ParquetWriter(stream, schema, **options) as writer:
        for batch in batches:
            buffer.append(batch.select(schema.names).cast(schema))
            n_rows, buffered_bytes = n_rows + len(batch), buffered_bytes + batch.nbytes
            if buffered_bytes >= _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            writer.write_table(pa.Table.from_batches(buffer))
    return n_rows


def write_part(
    folder: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
    options: Mapping = COMPACT_WRITE_OPTIONS,
) -> int:
    """Write the current task's part file. A task retry overwrites the previous attempt's file."""
    file_name = f"part-{TaskContext.get().partitionId():06d}.parquet"
    with storage.atomic_file(f"{folder}/{file_name}") as stream:
        return write_batches(stream, schema, batches, options)


def publish_geoparquet(
    features: DataFrame, folder: str, geometry_type: str
) -> DataFrame:
    """Write a DataFrame with a WKB ``geometry`` column to a new folder and read it back."""
    folder = storage.to_absolute(folder)
    if storage.list_children(folder):
        raise FileExistsError(f"{folder} is not empty")
    schema = with_geo_metadata(to_arrow_schema(features.schema), geometry_type)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"n_rows": [write_part(folder, schema, batches)]})

    storage.make_folder(folder)
    run_tasks(features.mapInArrow(write_partition, "n_rows bigint"))
    storage.create_file(f"{folder}/_SUCCESS").close()
    reader = features.sparkSession.read.schema(features.schema)
    return reader.parquet(storage.to_escaped_spark_path(folder))
