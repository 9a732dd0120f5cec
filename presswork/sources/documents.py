"""JSON array documents and workbooks that each task writes from its own run of rows.

A data source writer: tasks cut the rows they get into bounded documents, in one pass
for both formats and without moving rows between tasks. A failed task removes what it
had begun, and when a whole write fails so does every document of its other tasks.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from presswork.session import ship_package
from presswork.sources import commits
from presswork.sources.xlsx import ROWS_AT_ONCE, Workbook

NAME = "presswork_documents"


class ArrayDocument:
    """A file whose whole content is one JSON array of objects."""

    def __init__(self, target, columns: list[str]):
        self.target, self.columns, self.first = target, columns, True

    def add(self, row: tuple) -> None:
        text = json.dumps(dict(zip(self.columns, row)), ensure_ascii=False, separators=(",", ":"))
        self.target.write(("[" if self.first else ",\n").encode() + text.encode("utf-8", "replace"))
        self.first = False

    def close(self) -> None:
        self.target.write(b"[]" if self.first else b"]")


FORMATS = {"json": ArrayDocument, "xlsx": Workbook}


@dataclass
class Written(WriterCommitMessage):
    paths: tuple[str, ...]


@dataclass
class Output:
    """One format's documents: the new folder that they go to, and how many rows each holds at most."""

    kind: str
    folder: str
    rows: int


class Run:
    """The documents of one task in one format."""

    def __init__(self, output: Output, columns: list[str], task: int):
        self.output, self.columns, self.task = output, columns, task
        self.files, self.inner = fs.FileSystem.from_uri(output.folder)
        self.done: list[str] = []
        self.open, self.held = None, 0

    def add(self, row: tuple) -> None:
        if self.held == self.output.rows:
            self.finish()
        if self.open is None:
            self.draft = f"{self.inner}/_{uuid.uuid4().hex}"
            self.target = self.files.open_output_stream(self.draft)
            self.open = FORMATS[self.output.kind](self.target, self.columns)
        self.open.add(row)
        self.held += 1

    def finish(self) -> None:
        if self.open is not None:
            self.open.close()
            self.target.close()
            path = f"{self.inner}/part-{self.task:06d}-{len(self.done):05d}.{self.output.kind}"
            self.files.move(self.draft, path)
            self.done.append(path)
            self.open, self.held = None, 0

    def undo(self) -> None:
        if self.open is not None:
            self.target.close()
            self.done.append(self.draft)
        for path in self.done:
            with suppress(FileNotFoundError):  # the whole write has been given up, and its folder with it
                self.files.delete_file(path)


class DocumentWriter(DataSourceArrowWriter):
    def __init__(self, outputs: list[Output], columns: list[str]):
        self.outputs, self.columns = outputs, columns

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        runs: list[Run] = []
        try:
            for output in self.outputs:
                runs.append(Run(output, self.columns, TaskContext.get().partitionId()))
            for batch in iterator:
                for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                    for row in zip(*(column.to_pylist() for column in batch.slice(begin, ROWS_AT_ONCE).columns)):
                        for run in runs:
                            run.add(row)
            for run in runs:
                run.finish()
        except BaseException:
            for run in runs:
                run.undo()
            raise
        return Written(tuple(path for run in runs for path in run.done))

    def abort(self, messages: list[Written | None]) -> None:
        """Removes the folders, which this write made. Tasks that still run fail, as they can't finish a document."""
        for output in self.outputs:
            files, inner = fs.FileSystem.from_uri(output.folder)
            files.delete_dir(inner)


class Documents(DataSource):
    @classmethod
    def name(cls) -> str:
        return NAME

    def writer(self, schema, overwrite: bool) -> DocumentWriter:
        outputs = [Output(**o) for o in json.loads(self.options["outputs"])]
        for output in outputs:
            files, inner = fs.FileSystem.from_uri(output.folder)
            files.create_dir(inner, recursive=True)
        return DocumentWriter(outputs, schema.names)


def write_documents(df: DataFrame, outputs: list[Output]) -> None:
    """Write the rows of each partition, in their order, as documents of all ``outputs`` at once.

    The outputs' folders are committed to their stores once all are complete.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.dataSource.register(Documents)
    df.write.format(NAME).mode("append").option("outputs", json.dumps([vars(o) for o in outputs])).save()
    for output in outputs:
        commits.commit(spark, output.folder)
