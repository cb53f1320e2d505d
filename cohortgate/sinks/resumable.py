"""Output folders that let an interrupted run be resumed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from cohortgate import files

COMPLETE_MARKER = "_COMPLETE"
RECEIPT_FILE = "_RECEIPT"

Receipt = dict[str, Any]
WriteFn = Callable[[str], Mapping[str, Any] | None]


class AlreadyCompleteError(FileExistsError):
    """Raised when the output folder is already marked complete and must not be written again."""

    def __init__(self, path: str):
        super().__init__(f"{path} is complete and will not be written to again")


def is_complete(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{COMPLETE_MARKER}")


class ResumableRun:
    """One run of a job that writes several parts into a folder.

    Each part is staged under ``_unfinished``, then committed by moving it into place with a
    receipt. Committed parts are never rewritten, and uncommitted files are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        if is_complete(spark, path):
            raise AlreadyCompleteError(path)
        self.spark = spark
        self.path = path
        self.number = len(files.list_names(spark, f"{path}/_runs")) + 1
        run_metadata = {"started_at": datetime.now(timezone.utc).isoformat()}
        files.write_json(spark, f"{path}/_runs/{self.number}", run_metadata)

    def draft(self, part: str, write_fn: WriteFn) -> tuple[str, Receipt]:
        """Stage an uncommitted folder or file with ``write_fn``; return its path and receipt."""
        path = f"{self.path}/_unfinished/{self.number}/{part}"
        return path, {"run": self.number, **(write_fn(path) or {})}

    def produce(self, part: str, write_fn: WriteFn) -> Receipt:
        """Write and commit ``part`` unless it is already committed.

        Return its receipt, which holds the run number and the result of ``write_fn``.
        """
        target = f"{self.path}/{part}"
        if self.number > 1 and files.exists(self.spark, target):
            return files.read_json(self.spark, f"{target}/{RECEIPT_FILE}")
        path, receipt = self.draft(part, write_fn)
        files.write_json(self.spark, f"{path}/{RECEIPT_FILE}", receipt)
        files.move(self.spark, path, target)
        return receipt

    def produce_file(self, part: str, write_fn: WriteFn) -> Receipt:
        """Like :meth:`produce`, for a single-file part. Receipts are stored separately, per run.

        The receipt is written before the file is committed, and no run writes one afterwards, so
        the latest receipt always describes the committed file.
        """
        target = f"{self.path}/{part}"
        receipts_dir = f"{self.path}/_receipts/{part}"
        if self.number > 1 and files.exists(self.spark, target):
            latest_run = max(map(int, files.list_names(self.spark, receipts_dir)))
            return files.read_json(self.spark, f"{receipts_dir}/{latest_run}")
        path, receipt = self.draft(part, write_fn)
        files.write_json(self.spark, f"{receipts_dir}/{self.number}", receipt)
        files.move(self.spark, path, target)
        return receipt

    def mark_complete(self, summary: Any) -> None:
        """Write the completion marker. Readers should ignore a folder without it."""
        files.write_json(self.spark, f"{self.path}/{COMPLETE_MARKER}", summary)
