"""Versioned output folders with atomic commits.

A writer puts its files in a new folder under ``versions/`` and then adds a small commit record under
``commits/``. Readers follow the latest commit, so they never see a partial write, and a failed job
leaves the previous version in place. Nothing is overwritten or deleted, and no folder is renamed,
so these guarantees also hold on object stores. Each folder supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import SparkSession

from shelfcast.sources import storage


class NothingPublishedError(FileNotFoundError):
    """Raised when the folder has no committed version."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed to the folder during this write."""


def _commit_file_name(commit_id: int) -> str:
    return f"{commit_id:010d}.json"


def _hash_batch_id(batch: str) -> str:
    return sha256(batch.encode()).hexdigest()


class CommitLog:
    """A folder's commit log. Commits are numbered from 1, and each lists the folder's current ``paths``.

    The latest commit is found by exponential search rather than a directory listing, so the cost is logarithmic.
    A commit may record a batch ID. The next commit first writes a marker file for that batch under ``batches/``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._exists = storage.make_exists_check(spark, folder)
        self._newest = self._find_newest()
        path = f"{folder}/commits/{_commit_file_name(self._newest)}"
        self._record = (
            json.loads(storage.read_text(spark, path)) if self._newest else {}
        )

    def _has_commit(self, commit_id: int) -> bool:
        return self._exists(f"commits/{_commit_file_name(commit_id)}")

    def _find_newest(self) -> int:
        latest_id, stride = 0, 1
        while self._has_commit(latest_id + stride):
            latest_id, stride = latest_id + stride, 2 * stride
        while stride := stride // 2:
            latest_id += stride * self._has_commit(latest_id + stride)
        return latest_id

    def __bool__(self) -> bool:
        return self._newest > 0

    def __contains__(self, batch: str) -> bool:
        return batch == self._record.get("batch") or self._exists(
            f"batches/{_hash_batch_id(batch)}"
        )

    def latest(self) -> dict:
        """Return the latest commit record as of this instance's creation or its own last commit."""
        if not self:
            raise NothingPublishedError(f"Nothing has been published in {self._folder}")
        return self._record

    def commit(self, record: dict) -> None:
        """Append ``record`` to the log, failing if another writer has committed in the meantime."""
        if self._has_commit(self._newest + 1):
            raise ConcurrentWriteError(f"{self._folder} was changed by another writer")
        previous_batch = self._record.get("batch")
        if previous_batch is not None and not self._exists(
            f"batches/{_hash_batch_id(previous_batch)}"
        ):
            storage.create_text(
                self._spark,
                f"{self._folder}/batches",
                _hash_batch_id(previous_batch),
                previous_batch,
            )
        storage.create_text(
            self._spark,
            f"{self._folder}/commits",
            _commit_file_name(self._newest + 1),
            json.dumps(record),
        )
        self._newest, self._record = self._newest + 1, record


def new_version_path() -> str:
    """Generate a unique path for a new version, relative to its output folder."""
    return f"versions/{uuid.uuid4().hex}"


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path to write to, and commit it as the folder's current version if the block succeeds."""
    commit_log = CommitLog(spark, folder)
    version = new_version_path()
    yield f"{folder}/{version}"
    commit_log.commit({"paths": [version]})


def get_published_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the folder's current version."""
    return f"{folder.rstrip('/')}/{CommitLog(spark, folder).latest()['paths'][0]}"


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths not referenced by the latest commit, for a retention job to expire.

    These include files from in-progress writes, and older files that a reader may still have open.
    """
    active_paths = set(CommitLog(spark, folder).latest()["paths"])
    active_parents = {path.rpartition("/")[0] for path in active_paths}
    paths = []
    for version in (
        f"versions/{name}"
        for name in storage.matching_names(spark, f"{folder}/versions/*")
    ):
        if version in active_parents:
            paths += [
                f"{version}/{name}"
                for name in storage.matching_names(spark, f"{folder}/{version}/*=*")
            ]
        else:
            paths.append(version)
    return [
        f"{folder.rstrip('/')}/{path}" for path in paths if path not in active_paths
    ]
