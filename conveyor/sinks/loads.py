"""A store in which a load appears as a whole or not at all, as a data sink written in Python.

Tasks write files into a folder of the load's own.  Only when all have ended well is a
list of these files added to the store, in one step, and readers follow the lists.  So
neither failed tasks nor repeated ones leave rows behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

LISTS = "loads"


@dataclass
class Written(WriterCommitMessage):
    """The file that a task wrote, and its number of rows."""

    file: str
    rows: int


class WholeLoads(DataSource):
    """Appends to the store at ``path``; a load of more than ``most_rows`` rows, if given, is refused."""

    @classmethod
    def name(cls) -> str:
        return "whole_loads"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("loads can only be appended")
        return LoadWriter(self.options["path"].rstrip("/"), self.options.get("most_rows"))


class LoadWriter(DataSourceArrowWriter):
    """One load: ``write`` runs in every task, ``commit`` or ``abort`` once at the end."""

    def __init__(self, path: str, most_rows: str | None):
        self.path, self.load = path, uuid.uuid4().hex
        self.most_rows = None if most_rows is None else int(most_rows)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = fs.FileSystem.from_uri(self.path)
        name, rows, out = f"load-{self.load}/{uuid.uuid4().hex}.parquet", 0, None
        store.create_dir(f"{path}/load-{self.load}")
        try:
            for batch in iterator:
                out = out or pq.ParquetWriter(f"{path}/{name}", batch.schema, filesystem=store)
                out.write_batch(batch)
                rows += len(batch)
        finally:
            if out:
                out.close()
        return Written(name, rows)

    def commit(self, messages: list[Written | None]) -> None:
        rows = sum(m.rows for m in messages)
        if self.most_rows is not None and rows > self.most_rows:
            raise ValueError(f"the load has {rows} rows, more than {self.most_rows}")
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{path}/{LISTS}")
        with store.open_output_stream(f"{path}/{LISTS}/_{self.load}") as out:  # readers pass over names with an underscore
            out.write("".join(f"{m.file}\n" for m in messages if m.rows).encode())
        store.move(f"{path}/{LISTS}/_{self.load}", f"{path}/{LISTS}/{self.load}")

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what this load wrote; files of tasks that end later are in no list."""
        store, path = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{path}/load-{self.load}").type == fs.FileType.Directory:
            store.delete_dir(f"{path}/load-{self.load}")


def read_loads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all loads that the store holds now; later loads don't change the result."""
    try:
        files = [f"{path}/{r.value}" for r in spark.read.text(f"{path}/{LISTS}").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
