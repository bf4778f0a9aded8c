"""Publish a finished dataset to a folder that downstream users and jobs read by listing it.

File systems cannot swap two folders atomically, so an intent record is written first and the next run
completes any interrupted replacement:

    <folder>.aside/_pending/<attempt>    intent record with the source and target paths
    <folder>.aside/<attempt>/            backup of the replaced data and, on completion, the intent record

Nothing is deleted. Concurrent replacements of the same target are not supported.
"""

import json
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession

from farewatch.sources.location import Location


@dataclass(frozen=True)
class Replacement:
    """An intent to rename the complete dataset `written` to `target`, backing up any existing data under `aside`.

    `notes` holds metadata for the job that completes the replacement. Every step is idempotent, even on file
    systems that rename a folder one file at a time.
    """

    written: str
    target: str
    aside: str
    notes: dict = field(default_factory=dict)

    def record(self, spark: SparkSession) -> "Replacement":
        """Persist the intent record. Once it is written, this run or a later one will complete the replacement."""
        temp_file = Location(spark, f"{self.aside}/intent.draft")
        temp_file.create(json.dumps(asdict(self)))
        temp_file.rename(self._pending)
        return self

    def vacate(self, spark: SparkSession) -> None:
        """Move any existing target to the backup folder and write a marker file.

        Once the marker exists, anything found at the target belongs to the new dataset.
        """
        target = Location(spark, self.target)
        marker = Location(spark, f"{self.aside}/vacated")
        if not marker.exists():
            if target.exists():
                target.rename(
                    f"{self.aside}/replaced-{uuid4().hex[:8]}/{target.path.getName()}"
                )
            marker.create()

    def complete(self, spark: SparkSession) -> bool:
        """Run the remaining steps, archive the intent record, and return whether the new dataset is in place.

        The staged dataset may have expired in the meantime.
        """
        source = Location(spark, self.written)
        target = Location(spark, self.target)
        if source.exists():
            self.vacate(spark)
            if target.exists():
                for name in sorted(set(source.names()) - set(target.names())):
                    Location(spark, f"{self.written}/{name}").rename(
                        f"{self.target}/{name}"
                    )
            else:
                source.rename(self.target)
        Location(spark, self._pending).rename(f"{self.aside}/intent")
        return target.exists() and Location(spark, f"{self.aside}/vacated").exists()

    @property
    def _pending(self) -> str:
        staging_root, _, attempt_id = self.aside.rpartition("/")
        return f"{staging_root}/_pending/{attempt_id}"


def new_staging_folder(spark: SparkSession, folder: str) -> str:
    """Return a unique staging path next to `folder`, on the same file system but excluded from its listing."""
    return f"{Location(spark, folder).qualified()}.aside/{uuid4().hex[:12]}"


def list_pending_replacements(spark: SparkSession, folder: str) -> list[Replacement]:
    """Return the replacements recorded for `folder` that have not been completed."""
    pending_dir = f"{Location(spark, folder).qualified()}.aside/_pending"
    records = (
        Location(spark, f"{pending_dir}/{name}").read()
        for name in Location(spark, pending_dir).names()
    )
    return [Replacement(**json.loads(record)) for record in records]
