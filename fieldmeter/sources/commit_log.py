"""A durable commit log that tracks completed writes."""

from pyspark.sql import SparkSession

from fieldmeter import filesystem

# Shard records into subdirectories of this size so that finding the latest one never lists them all.
RECORDS_PER_FOLDER = 500


class CommitLog:
    """A directory of numbered JSON commit records, each written atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def last_id(self) -> int:
        """Return the highest commit ID, or -1 if the log is empty."""
        for subfolder in reversed(
            filesystem.glob_names(self.spark, self.folder, "from-*")
        ):
            if file_names := filesystem.glob_names(
                self.spark, f"{self.folder}/{subfolder}", "*.json"
            ):
                return int(file_names[-1].removesuffix(".json"))
        return -1

    def last(self) -> dict:
        """Return the record with the highest ID, or an empty dict if the log is empty."""
        last_id = self.last_id()
        return self.get(last_id) if last_id >= 0 else {}

    def get(self, commit_id: int) -> dict:
        return filesystem.read_json(self.spark, self._path(commit_id))

    def commit(self, commit_id: int, record: dict) -> None:
        """Write a record atomically. Fails if the ID already exists, which indicates a concurrent writer."""
        filesystem.write_json_atomic(self.spark, self._path(commit_id), record)

    def append(self, record: dict) -> None:
        """Commit a record with the next available ID."""
        self.commit(self.last_id() + 1, record)

    def _path(self, commit_id: int) -> str:
        return f"{self.folder}/from-{commit_id - commit_id % RECORDS_PER_FOLDER:012d}/{commit_id:012d}.json"
