"""Tables under fixed names that are replaced together, or not at all.

A store is one folder. Every write of a table goes to a new folder inside it;
a small record then names the current folder of every table. Records are
numbered and the newest counts, so any number of tables change at the moment
that one file appears:

    <root>/product-3f2a.../      rows
    <root>/product-91bc.../      rows of a later write
    <root>/_records/000000000002.json   {"product": "product-91bc..."}

A run that stops midway leaves folders that no record names; the old tables stay
current, and running it again replaces them. Nothing is deleted: a reader keeps
the rows it opened. ``superseded`` lists what a retention job may remove.

A record is written under another name and renamed. Where the file system
refuses to rename over an existing file (HDFS does), writers may run at the same
time; elsewhere, let one write at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chainyard.session import run_together

RECORDS = "_records"
#: Held while this process adds a record, since a local file system renames over existing files.
_ADDING = threading.Lock()


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, *parts: str) -> list[str]:
        files, path = self._files(), self._path(*parts)
        return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []

    def _newest(self) -> tuple[int, dict[str, str]]:
        """Number and content of the newest record; 0 and nothing before the first."""
        numbers = [int(n.removesuffix(".json")) for n in self._names(RECORDS) if n.endswith(".json") and n[0] != "."]
        if not numbers:
            return 0, {}
        stream = self._files().open(self._path(RECORDS, f"{max(numbers):012d}.json"))
        try:
            return max(numbers), json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def folders(self) -> dict[str, str]:
        """The current folder of every table."""
        return {name: f"{self.root}/{folder}" for name, folder in self._newest()[1].items()}

    def read(self, name: str) -> DataFrame:
        """The current rows of a Parquet table; later replacements don't touch them."""
        return self.spark.read.parquet(self.folders()[name])

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"

    def commit(self, folders: Mapping[str, str | None]) -> None:
        """Make these folders the tables' current ones, all at once; None takes a table out."""
        changes = {name: folder and folder.removeprefix(self.root + "/") for name, folder in folders.items()}
        files = self._files()
        with _ADDING:
            while True:
                number, current = self._newest()
                content = {name: folder for name, folder in (current | changes).items() if folder}
                written = self._path(RECORDS, f".{uuid.uuid4().hex}")
                stream = files.create(written, False)
                stream.write(bytearray(json.dumps(content, sort_keys=True).encode()))
                stream.close()
                target = self._path(RECORDS, f"{number + 1:012d}.json")
                if not files.exists(target) and files.rename(written, target):
                    return
                files.delete(written, False)  # another process was faster: take up its changes

    def replace(self, tables: Mapping[str, DataFrame],
                write: Callable[[DataFrame, str], None] = lambda rows, folder: rows.write.parquet(folder, compression="zstd")) -> None:
        """Write all tables, then replace the old ones together. A failed write replaces none."""
        folders = {name: self.new_folder(name) for name in tables}
        run_together([lambda n=n: write(tables[n], folders[n]) for n in tables])
        self.commit(folders)

    def superseded(self) -> list[str]:
        """Folders that no current table uses: earlier versions, and what stopped runs left behind.

        Writes that are under way are among them, so remove only what is older than any run.
        """
        current = set(self._newest()[1].values())
        return [f"{self.root}/{name}" for name in self._names() if name != RECORDS and name not in current]
