"""A write-only Spark data source that stores one file per row: ``name`` under a folder.

``df.write.format("pngfolder").mode("append").save(folder)`` writes each row's ``content``
bytes to ``folder/name``. Each file is first written under a temporary name in the same folder
and then renamed over the target, so a retried task (for example after a lost executor) or a
rerun replaces files whole and never leaves a half-written image. The folder is a path or a URI
(``hdfs://``, ``s3://``, ...) on storage that every executor can reach.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


@dataclass
class FilesWritten(WriterCommitMessage):
    files: int


class PngFolderWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator) -> FilesWritten:
        if "://" in self.folder:
            storage, folder = FileSystem.from_uri(self.folder)
        else:
            storage, folder = LocalFileSystem(), self.folder
        storage.create_dir(folder, recursive=True)
        written = 0
        for row in iterator:
            name, content = row["name"], row["content"]
            if name is None or content is None or "/" in name:
                raise ValueError(f"cannot write a file named {name!r} with "
                                 f"{'no' if content is None else 'its'} content")
            target = f"{folder.rstrip('/')}/{name}"
            partial = f"{target}.{uuid.uuid4().hex}.part"
            with storage.open_output_stream(partial) as fh:
                fh.write(content)
            storage.move(partial, target)
            written += 1
        return FilesWritten(written)


class PngFolderDataSource(DataSource):
    """Rows of (name STRING, content BINARY) written as files named ``name``."""

    @classmethod
    def name(cls) -> str:
        return "pngfolder"

    def writer(self, schema, overwrite: bool) -> PngFolderWriter:
        folder = self.options.get("path")
        if not folder:
            raise ValueError("pngfolder needs a target folder: .save(folder)")
        if folder.startswith("file:"):
            folder = "/" + folder[len("file:"):].lstrip("/")
        return PngFolderWriter(folder)


def write_png_folder(rows: DataFrame, folder: str) -> None:
    """Write (name, content) rows as files into ``folder``, replacing files of the same name."""
    spark = rows.sparkSession
    spark.dataSource.register(PngFolderDataSource)
    rows.select("name", "content").write.format("pngfolder").mode("append").save(folder)
