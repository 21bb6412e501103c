"""Directory operations on any file system Spark supports, with crash-safe commits for partitioned directories."""

import uuid
from collections.abc import Callable, Collection
from contextlib import closing

from pyspark.sql import SparkSession

_RETIRED, _DONE = "_retired", "_done"


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, include_hidden: bool = False) -> list[str]:
        """List entry names. By default, skip those starting with an underscore or a dot, as Spark does."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        # Fetch the whole listing in one JVM call instead of several per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(
            name for name in names if include_hidden or not name.startswith(("_", "."))
        )

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def copy_to(self, target: "Folder") -> None:
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            self._system.getConf(),
        )

    def move_to(self, target: "Folder") -> None:
        """Move this path to `target` with a single rename. The target must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def discard(self) -> None:
        """Recursively delete a temporary file or directory. Use only on paths the caller created in this run."""
        self._system.delete(self._path, True)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class PartitionedFolder(Folder):
    """A directory of ``column=value`` partitions with a rename-based commit protocol, for one writer at a time.

    A change consists of new files and a manifest of the files they replace. It is fully staged under
    ``<path>.work``, committed by moving it to ``<path>.work/ready``, and then applied. If the job is
    interrupted while applying it, the next writer completes it. Files from earlier runs are never deleted:
    replaced files are moved to ``<path>.work/replaced``, from where they can be restored.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._work = Folder(spark, f"{self.path}.work")
        self._files_made_here: set[str] = set()

    def initialize(self, write: Callable[[str], None]) -> None:
        """Create the directory by calling `write` with a staging path and renaming the output into place."""
        self._draft(write).move_to(self)

    def add(
        self, write: Callable[[str], None], replaced_files: Collection[str] = ()
    ) -> list[str]:
        """Swap `replaced_files` (``partition/name`` paths) for the output of `write`. Return the written partitions."""
        return self._commit(self._draft(write), replaced_files)

    def replace(self, write: Callable[[str], None]) -> None:
        """Overwrite the partitions that `write` produces."""
        staging_dir = self._draft(write)
        self._commit(staging_dir, self._files(self, staging_dir.names()))

    def unfinished_changes(self) -> list[Folder]:
        """Return the committed changes that are still being applied or were interrupted."""
        changes = [
            self._work / "ready" / name for name in (self._work / "ready").names()
        ]
        return [change for change in changes if not (change / _DONE).exists()]

    def finish_changes(self) -> None:
        for change in self.unfinished_changes():
            self._carry_out(change)

    @staticmethod
    def retired_by(change: Folder) -> list[str]:
        return (
            (change / _RETIRED).read_text().split("\n")
            if (change / _RETIRED).exists()
            else []
        )

    @staticmethod
    def _files(folder: Folder, partitions: list[str]) -> list[str]:
        return [
            f"{partition}/{name}"
            for partition in partitions
            for name in (folder / partition).names()
        ]

    def _draft(self, write: Callable[[str], None]) -> Folder:
        self.finish_changes()
        staging_dir = self._work / "drafts" / uuid.uuid4().hex
        write(staging_dir.path)
        self._files_made_here.update(self._files(staging_dir, staging_dir.names()))
        return staging_dir

    def _commit(self, change: Folder, replaced_files: Collection[str]) -> list[str]:
        """Commit and apply a change. Adding just one new partition is a single rename and needs no commit record."""
        partitions = change.names()
        if replaced_files:
            (change / _RETIRED).write_text("\n".join(replaced_files))
        if (
            replaced_files
            or len(partitions) > 1
            or any((self / partition).exists() for partition in partitions)
        ):
            change.move_to(ready_dir := self._work / "ready" / change.name)
            change = ready_dir
        self._carry_out(change)
        change.discard()
        return partitions

    def _carry_out(self, change: Folder) -> None:
        """Apply a change. Idempotent, so it can be retried after a failure at any point."""
        for file in self.retired_by(change):
            # Streaming jobs constantly replace their own files, so skip the backup for files written in this run.
            if file in self._files_made_here:
                (self / file).discard()
            elif (self / file).exists():
                (self / file).move_to(self._work / f"replaced/{change.name}/{file}")
        for partition in change.names():
            source = change / partition
            target = self / partition
            if target.exists():
                for name in source.names():
                    (source / name).move_to(target / name)
            else:
                source.move_to(target)
        (change / _DONE).create()
