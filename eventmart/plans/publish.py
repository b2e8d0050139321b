"""Publish the fact table and both dimensions atomically, so readers always see a consistent snapshot."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventmart import schemas
from eventmart.sources.locations import CommitLog, Location, TempFolder
from eventmart.sources.parquet import star_table, write_star

StarTables = Mapping[str, DataFrame]

# Returns the number of ``violations`` per ``check_name``, like the audits in ``quality.warehouse``.
QualityChecks = Callable[[StarTables], DataFrame]


class QualityCheckError(ValueError):
    """Raised when a new release fails its quality checks and is not published."""


@dataclass(frozen=True)
class VersionedWarehouse:
    """Immutable table versions with a commit log of releases, each of which references one version per table.

    A release is committed by creating a single small file. Readers resolve it once and keep a consistent
    snapshot, even if newer releases are published in the meantime.
    """

    spark: SparkSession
    root: str

    @property
    def _releases(self) -> CommitLog:
        return CommitLog(Location(self.spark, f"{self.root}/releases"))

    def current_release(self) -> int:
        """Return the current release number, or 0 if nothing has been published."""
        return self._releases.latest()

    def read(self, release: int | None = None) -> dict[str, DataFrame]:
        """Read the three tables of a release, defaulting to the current one."""
        return self._tables(
            self._entry(self.current_release() if release is None else release)[
                "versions"
            ]
        )

    def publish(self, tables: StarTables, checks: QualityChecks | None = None) -> int:
        """Write new versions of ``tables``, validate the written release, commit it, and return its number.

        Omitted tables keep their current versions. If a write fails or ``checks`` finds a violation,
        the new files are deleted and the current release is unchanged.
        """
        previous_release = self.current_release()
        previous_versions = (
            self._entry(previous_release)["versions"] if previous_release else {}
        )
        if missing_tables := set(schemas.STAR) - set(tables) - set(previous_versions):
            raise ValueError(
                f"the first release needs all tables; missing: {sorted(missing_tables)}"
            )
        version_dir = TempFolder(Location(self.spark, f"{self.root}/versions"))
        versions = previous_versions | dict.fromkeys(tables, version_dir.location.name)
        try:
            write_star(tables, str(version_dir.location))
            if checks and (
                violations := dict(
                    checks(self._tables(versions)).filter("violations > 0").collect()
                )
            ):
                raise QualityCheckError(
                    f"refused because of {violations}; release {previous_release} stays current"
                )
        except Exception:
            version_dir.remove()
            raise
        self._releases.commit(
            previous_release + 1, versions=versions, previous=previous_release
        )
        return previous_release + 1

    def roll_back(self) -> int:
        """Restore the previous table versions as a new release, and return its number."""
        current = self.current_release()
        self._releases.commit(
            current + 1, **self._entry(self._entry(current)["previous"])
        )
        return current + 1

    def _entry(self, release: int) -> dict[str, Any]:
        if not 0 < release <= self.current_release():
            raise LookupError(f"{self.root} has no release {release}")
        return self._releases.entry(release)

    def _tables(self, versions: Mapping[str, str]) -> dict[str, DataFrame]:
        version_paths = {
            name: f"{self.root}/versions/{versions[name]}" for name in schemas.STAR
        }
        return {
            name: star_table(self.spark, path, name).read()
            for name, path in version_paths.items()
        }
