"""Parquet files read in parts of equal size, as a data source written in Python."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType


class RowRanges(DataSource):
    """``path`` is a Parquet file or a folder of them, ``parts`` the number of tasks for each file (default 4)."""

    @classmethod
    def name(cls) -> str:
        return "row_ranges"

    def _files(self) -> tuple[fs.FileSystem, list[str]]:
        store, path = fs.FileSystem.from_uri(self.options["path"])
        if store.get_file_info(path).is_file:
            return store, [path]
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return store, sorted(f.path for f in found if f.is_file and f.base_name.endswith(".parquet"))

    def schema(self) -> StructType:
        store, files = self._files()
        return from_arrow_schema(pq.read_schema(files[0], filesystem=store))

    def reader(self, schema: StructType) -> DataSourceReader:
        return RowRangeReader(*self._files(), int(self.options.get("parts", 4)), schema.names)


class RowRangeReader(DataSourceReader):
    """Part k of n has the rows from k/n to (k+1)/n of its file, and reads only the row groups that hold them."""

    def __init__(self, store: fs.FileSystem, files: list[str], parts: int, columns: list[str]):
        self.store, self.files, self.parts, self.columns = store, files, parts, columns

    def partitions(self) -> Sequence[InputPartition]:
        return [InputPartition((file, part)) for file in self.files for part in range(self.parts)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file, part = partition.value
        with pq.ParquetFile(file, filesystem=self.store) as source:
            rows = source.metadata.num_rows
            low, high, start = part * rows // self.parts, (part + 1) * rows // self.parts, 0
            for group in range(source.num_row_groups):
                end = start + source.metadata.row_group(group).num_rows
                if max(start, low) < min(end, high):
                    for batch in source.iter_batches(row_groups=[group], columns=self.columns):
                        first, last = max(low - start, 0), min(high - start, len(batch))
                        if first < last:
                            yield batch.slice(first, last - first)
                        start += len(batch)
                start = end
