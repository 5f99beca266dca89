"""A crash-safe commit protocol for Parquet directories that writes each row only once.

Parquet has no transactions, so new files are staged next to the table in their final layout and a manifest lists the
files they replace. A commit only moves files, and an interrupted one is rolled forward on the next access. The
completion marker is renamed for the duration of the commit so that readers can tell it is in progress.

Replaced files written by the current run are deleted. Those from earlier runs are moved to `<path>.changes/replaced`.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrameWriter, SparkSession

from carelake.session import apply_defaults
from carelake.sources.filesystem import (
    COMPLETION_MARKER,
    COMPLETION_MARKER_OPTIONS,
    FileSystem,
    OwnedFolder,
    for_each_file,
)

_PUBLISHING_MARKER = "_PUBLISHING"


class TableDirectory:
    """Manages the files of one table. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str, partitioned: bool = False):
        self.path = path.rstrip("/")
        self.files = FileSystem(apply_defaults(spark), path)
        self._changes = f"{self.path}.changes"
        self._data_files = "*=*/[^_.]*" if partitioned else "[^_.]*"

    @contextmanager
    def staging(self) -> Iterator[OwnedFolder]:
        """Yield a new directory for stage() and delete it on exit, unless an interrupted commit still needs it."""
        self.recover()
        staging_dir = OwnedFolder(self.files, self._changes, "staged")
        try:
            yield staging_dir
        except BaseException:
            if not self._pending():
                staging_dir.remove()
            raise
        staging_dir.remove()

    def stage(self, staging_dir: OwnedFolder, writer: DataFrameWriter) -> None:
        """Write new files to the staging directory without modifying the table."""
        writer.options(**COMPLETION_MARKER_OPTIONS).parquet(
            staging_dir.path, compression="snappy"
        )

    def publish(
        self, staging_dir: OwnedFolder, overwrite_dirs: Collection[str] | None = None
    ) -> None:
        """Commit the staged files, overwriting the given partition directories or, by default, the whole table."""
        existing = (
            self.files.names_under(self.path, self._data_files)
            if overwrite_dirs is None or overwrite_dirs
            else []
        )
        replaced = [
            name
            for name in existing
            if overwrite_dirs is None or name.partition("/")[0] in overwrite_dirs
        ]
        added = self.files.names_under(staging_dir.path, self._data_files)
        self.files.claim(f"{self.path}/{name}" for name in added)
        manifest = {"staged": staging_dir.name, "replaced": replaced}
        self._note(manifest)
        self._move(manifest["staged"], replaced, added)

    def recover(self) -> None:
        """Roll forward an interrupted commit, if there is one."""
        if manifest := self._pending():
            replaced = set(manifest["replaced"]).intersection(
                self.files.names_under(self.path, self._data_files)
            )
            added = self.files.names_under(
                f"{self._changes}/{manifest['staged']}", self._data_files
            )
            self._move(manifest["staged"], replaced, added)

    def _move(
        self, staging_name: str, replaced: Collection[str], added: Collection[str]
    ) -> None:
        fs = self.files
        staging_path = f"{self._changes}/{staging_name}"
        marker = f"{self.path}/{COMPLETION_MARKER}"
        publishing_marker = f"{self.path}/{_PUBLISHING_MARKER}"

        def delete_or_archive(name: str) -> None:
            if not fs.remove_if_claimed(f"{self.path}/{name}"):
                fs.move(
                    f"{self.path}/{name}",
                    f"{self._changes}/replaced/{staging_name}/{name}",
                )

        if not fs.exists(self.path):
            fs.move(staging_path, self.path)
        else:
            if fs.exists(marker):
                fs.move(marker, publishing_marker)
            for_each_file(delete_or_archive, replaced)
            for_each_file(
                lambda name: fs.move(f"{staging_path}/{name}", f"{self.path}/{name}"),
                added,
            )
            fs.move(
                (
                    publishing_marker
                    if fs.exists(publishing_marker)
                    else f"{staging_path}/{COMPLETION_MARKER}"
                ),
                marker,
            )
        self._note(None)

    def _note(self, manifest: dict | None) -> None:
        self.files.write_text(
            f"{self._changes}/pending.json", json.dumps(manifest) + "\n"
        )

    def _pending(self) -> dict | None:
        path = f"{self._changes}/pending.json"
        manifest_json = self.files.read_text(path) if self.files.exists(path) else ""
        # The manifest is only written while the table is consistent, so a truncated one means no commit is pending.
        return json.loads(manifest_json) if manifest_json.endswith("\n") else None
