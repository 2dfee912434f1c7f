"""Maintain the SCD Type 2 history of the shift roster.

The plant overwrites its roster, so this history cannot be rebuilt and must never be corrupted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from millspark.sources import schemas
from millspark.sources.files import resolve_target
from millspark.sources.plant import Plant
from millspark.sources.publishing import publish_table, publish_view
from millspark.sources.schemas import INT, TEXT, TIME, schema_of
from millspark.sources.tables import StoredTable
from millspark.sources.versioned import VersionedTable
from millspark.warehouse.coils import ATTRIBUTION_TIME, build_attributed_coils
from millspark.warehouse.shifts import (
    EXTRACTED_AT,
    compare_shift_versions,
    build_shift_dimension,
    update_shift_history,
    split_ambiguous,
)

HISTORY_SCHEMA = schema_of(
    shift_id=TEXT,
    shift_start_timestamp_utc=TIME,
    shift_end_timestamp_utc=TIME,
    shift_no=INT,
    group_name=TEXT,
    shift_start_timestamp_local=TIME,
    shift_end_timestamp_local=TIME,
    scd_id=TEXT,
    updated_at=TIME,
    valid_from=TIME,
    valid_to=TIME,
)


class StaleRunError(ValueError):
    """Raised when a snapshot run is older than the latest run applied to the history."""


class ShiftSnapshot:
    """The roster history under `target`, with a quarantine for rows that cannot be versioned."""

    def __init__(self, spark: SparkSession, target: str):
        self.target = target
        self.history = VersionedTable(
            spark, f"{target}/snapshot/snap_shift", HISTORY_SCHEMA
        )
        self.quarantine = StoredTable(
            spark,
            f"{target}/quarantine/ambiguous_shifts",
            schemas.ROSTER_EXTRACTS_SCHEMA,
        )

    def merge(self, extracts: DataFrame) -> None:
        """Apply one or more runs in chronological order. Reapplying the latest run is idempotent.

        Runs older than the latest applied run are rejected, even if that run made no changes.
        """
        self._apply(extracts, _collect_run_times(extracts))

    def catch_up(self, extracts: DataFrame) -> None:
        """Merge any runs in the full extract history that have not been applied yet."""
        if pending_runs := _collect_run_times(extracts) - self._applied_runs():
            self._apply(
                extracts.filter(_format_run_time().isin(sorted(pending_runs))),
                pending_runs,
            )

    def publish_history(self) -> DataFrame:
        return publish_view(self.history.read(), "snapshot", "snap_shift")

    def publish_dimension(self) -> DataFrame:
        return publish_table(
            build_shift_dimension(self.history.read()),
            self.target,
            "marts",
            "dim_shift",
        )

    def _applied_runs(self) -> set[str]:
        return set(self.history.note() or ())

    def _apply(self, extracts: DataFrame, runs: set[str]) -> None:
        applied_runs = self._applied_runs()
        if runs and applied_runs and min(runs) < max(applied_runs):
            raise StaleRunError(
                f"a run of {min(runs)} is older than that of {max(applied_runs)}"
            )
        _, ambiguous = split_ambiguous(extracts)
        # Write the quarantine first: once the history is committed, these runs are not reprocessed.
        self.quarantine.upsert(ambiguous, [EXTRACTED_AT])
        self.history.replace(
            update_shift_history(self.history.read(), extracts),
            sorted(applied_runs | runs),
        )


def _format_run_time() -> Column:
    """Format the run timestamp as a string that sorts chronologically."""
    return col(EXTRACTED_AT).cast("string")


def _collect_run_times(extracts: DataFrame) -> set[str]:
    return {run for (run,) in extracts.select(_format_run_time()).distinct().collect()}


def _backfill_snapshot(plant: Plant, target: str | None) -> ShiftSnapshot:
    snapshot = ShiftSnapshot(plant.spark, resolve_target(plant.spark, target))
    snapshot.catch_up(plant.roster_extracts)
    return snapshot


def run_snapshot_shifts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the roster extracts into the stored history and return every version of every shift."""
    return _backfill_snapshot(Plant(spark, source), target).publish_history()


def run_shift_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the roster history and rebuild the shift dimension from it."""
    return _backfill_snapshot(Plant(spark, source), target).publish_dimension()


def run_lookup_shift_key(spark: SparkSession, source: str) -> DataFrame:
    """Compare each coil's current shift version with the version valid at production time.

    The facts always reference the current version, so a roster correction reattributes past output
    to another crew. The result shows which coils were affected.
    """
    plant = Plant(spark, source)
    coils = build_attributed_coils(plant).select(
        "coil_id", "shift_id", col(ATTRIBUTION_TIME).alias("attribution_time")
    )
    dimension = build_shift_dimension(update_shift_history(None, plant.roster_extracts))
    return compare_shift_versions(coils, dimension, "attribution_time")
