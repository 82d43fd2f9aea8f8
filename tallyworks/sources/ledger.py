"""Tracking of the files ingested into a table and the line IDs assigned to them."""

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from tallyworks.sources.filesystem import Folder
from tallyworks.sources.outputs import LoadResult
from tallyworks.sources.text_files import read_numbered_lines

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


class IngestionLedger:
    """Ingestion log, stored in a table's directory, that assigns a stable ID to every input line.

    Files are identified by path, size and modification time, so a rewritten file is treated as new.
    Each run records its file list before loading and the next available ID afterwards. If it is interrupted in
    between, the next run first replays the same files with the same IDs, which adds only the missing rows.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = Folder(spark, f"{table_path}/_ledger")

    def load_new_files(
        self, path: str, load_fn: Callable[[DataFrame], LoadResult]
    ) -> LoadResult:
        """Call ``load_fn`` with the lines of new files at ``path``, oldest first, continuing the line ID sequence."""
        runs = [self._read(name) for name in self._folder.names("*.begun.json")]
        if runs and not self._folder.holds(_note(len(runs), "done")):
            self._complete(len(runs), load_fn)

        ingested_files = {tuple(file) for run in runs for file in run["files"]}
        files_df = self._spark.read.format("binaryFile").load(path)
        source_files = files_df.select(
            "path", "length", unix_millis("modificationTime")
        ).collect()
        if not (new_files := sorted(set(map(tuple, source_files)) - ingested_files)):
            return load_fn(read_numbered_lines(self._spark, []))
        first_line_id = (
            self._read(_note(len(runs), "done"))["next_line_id"] if runs else 1
        )
        self._write(
            _note(len(runs) + 1, "begun"), files=new_files, first_line_id=first_line_id
        )
        return self._complete(len(runs) + 1, load_fn)

    def _complete(
        self, run_number: int, load_fn: Callable[[DataFrame], LoadResult]
    ) -> LoadResult:
        run = self._read(_note(run_number, "begun"))
        escaped_paths = [
            _GLOB_CHARACTERS.sub(r"\\\g<0>", path) for path, _, _ in run["files"]
        ]
        lines_df = read_numbered_lines(
            self._spark, escaped_paths, run["first_line_id"], oldest_first=True
        )
        load_result = load_fn(lines_df)
        self._write(
            _note(run_number, "done"),
            next_line_id=run["first_line_id"] + lines_df.count(),
        )
        return load_result

    def _read(self, file_name: str) -> dict:
        return json.loads(self._folder.read_text(file_name))

    def _write(self, file_name: str, **fields) -> None:
        self._folder.publish_text(file_name, json.dumps(fields))


def _note(run_number: int, status: str) -> str:
    return f"{run_number:012d}.{status}.json"
