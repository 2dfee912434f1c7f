"""Incrementally refresh the coil fact tables and the hourly report.

This is an alternative to `build_warehouse`. Both write the facts, so give each its own `target`.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from millspark import defaults
from millspark.functions.columns import is_true
from millspark.functions.timestamps import instant
from millspark.operators.intervals import join_intervals
from millspark.operators.joins import matching, null_safe_join
from millspark.operators.keyed import diff_rows
from millspark.plans.coil_records import coil_table
from millspark.plans.shift_snapshot import ShiftSnapshot
from millspark.plans.warehouse_build import publish_dimension
from millspark.sources.files import (
    WorkFolder,
    materialize,
    scratch_folder,
    resolve_target,
)
from millspark.sources.plant import Plant
from millspark.sources.pruning import key_range_predicate
from millspark.sources.schemas import TEXT, TIME, schema_of
from millspark.sources.tables import StoredTable
from millspark.warehouse.marts import (
    COMPLETED_AT,
    FACT_LAYOUT,
    completion_hour,
    hourly_production,
)
from millspark.warehouse.models import CoilModels
from millspark.warehouse.records import COIL_ID, RECORDED_AT
from millspark.warehouse.shifts import EXTRACTED_AT, lookup_shift_key

_START = "shift_start_timestamp_utc"
_END = "shift_end_timestamp_utc"
_CREDITED_PERIODS_SCHEMA = schema_of(shift_key=TEXT, **{_START: TIME, _END: TIME})


def credited_periods(models: CoilModels) -> DataFrame:
    """Return each roster row's period and shift key, the only roster data the facts depend on."""
    return lookup_shift_key(models.stg_shift, models.dim_shift).select(
        *_CREDITED_PERIODS_SCHEMA.names
    )


class StoredMarts:
    """The two coil fact tables and the hourly report under `target`, with schemas from `models`."""

    def __init__(self, spark: SparkSession, target: str, models: CoilModels):
        self.spark = spark
        fact_schema = models.fact_coil_completion.schema
        self.completions, self.rejections = (
            coil_table(
                spark, target, f"marts/{name}", fact_schema, FACT_LAYOUT, "coil_id"
            )
            for name in ("fact_coil_completion", "fact_coil_rejection")
        )
        self.report = StoredTable(
            spark,
            f"{target}/aggregates/agg_hourly_coil_production",
            models.agg_hourly_coil_production.schema,
        )
        # Snapshot of the roster used to build the stored facts.
        self.periods = StoredTable(
            spark, f"{target}/marts/credited_periods", _CREDITED_PERIODS_SCHEMA
        )

    def exist(self) -> bool:
        return self.periods.exists()

    def rebuild(self, models: CoilModels) -> None:
        with scratch_folder(self.spark) as scratch:
            joined = models.joined_once(scratch.keep)
            self.completions.rebuild_indexed(joined.fact_coil_completion)
            self.rejections.rebuild_indexed(joined.fact_coil_rejection)
        self.report.replace(
            hourly_production(self.completions.read(), models.dim_shift)
        )
        self.periods.replace(credited_periods(models))

    def refresh(
        self, models: CoilModels, new_records: DataFrame | None = None
    ) -> DataFrame:
        """Recompute the coils that appear in the raw `new_records` or belong to corrected shifts.

        `models` must cover all records received so far, because a late record affects rows derived
        from earlier ones. Returns the report with a `change_kind` for each hour.
        """
        previous_report = materialize(self.report.recover().read())
        with scratch_folder(self.spark) as scratch:
            stored_periods = self.periods.recover().read()
            periods = credited_periods(models)
            changed_periods = scratch.keep(diff_rows(stored_periods, periods))
            if not changed_periods.isEmpty():
                self._recompute(models, self._coils_made_in(changed_periods), scratch)
                self.periods.replace(periods)
            if new_records is not None:
                self._recompute(models, new_records.select(COIL_ID), scratch)
        return label_changes(self.report.read(), previous_report)

    def _coils_made_in(self, periods: DataFrame) -> DataFrame:
        periods = periods.select(_START, _END).filter(col(_START) < col(_END))
        dates = (col(bound).cast("date").cast("string") for bound in (_START, _END))
        date_ranges = periods.select(*dates).distinct().collect()
        facts = []
        for table in (self.completions.recover(), self.rejections.recover()):
            days = table.folder.names()
            partitions = {
                day
                for day in days
                for start, end in date_ranges
                if f"dt={start}" <= day <= f"dt={end}"
            }
            facts.append(table.read(partitions))
        coils = join_intervals(
            DataFrame.unionByName(*facts), periods, COMPLETED_AT, _START, _END
        )
        return coils.select("coil_id")

    def _recompute(
        self, models: CoilModels, coil_ids: DataFrame, scratch: WorkFolder
    ) -> None:
        """Replace the changed fact rows for `coil_ids` and refresh their old and new report hours.

        Records with a null coil ID are recomputed as one group and rewritten only if they changed.
        """
        affected_ids = scratch.keep(coil_ids.toDF(COIL_ID).distinct())
        coils = affected_ids.toDF("coil_id")
        in_key_range = key_range_predicate(affected_ids, COIL_ID)
        recomputed = replace(
            models,
            raw_conversion=matching(
                models.raw_conversion.filter(in_key_range), affected_ids, [COIL_ID]
            ),
            raw_tracking=matching(
                models.raw_tracking.filter(in_key_range), affected_ids, [COIL_ID]
            ),
        ).joined_once(scratch.keep)
        completions = self.completions
        rejections = self.rejections
        with rejections.replacing(
            rejections.rows_of(coils), recomputed.fact_coil_rejection
        ):
            pass
        stored = completions.rows_of(coils)
        with completions.replacing(stored, recomputed.fact_coil_completion) as change:
            hours = change.differing.select(completion_hour())
            report = hourly_production(change.days_after, models.dim_shift)
            self.report.upsert(
                matching(report, hours, ["hour"]), ["hour"], delete=hours.distinct()
            )


def label_changes(report: DataFrame, previous_report: DataFrame) -> DataFrame:
    """Add each hour's `change_kind` ('new', 'changed' or 'same') relative to `previous_report`."""
    row_struct = struct(*report.columns)
    change_kind = (
        when(col("earlier").isNull(), "new")
        .when(col("earlier") == row_struct, "same")
        .otherwise("changed")
    )
    previous_rows = previous_report.select("hour", row_struct.alias("earlier"))
    joined = null_safe_join(report, previous_rows, ["hour"], "left")
    return joined.select(*report.columns, change_kind.alias("change_kind"))


def run_refresh_marts_incrementally(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = defaults.MARTS_BUILT_UNTIL,
    as_of: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Merge coil records written at or after `since` into the marts and flag the changed hours.

    Records with a null timestamp are also merged. If `target` has no marts yet, they are first
    built from the older records.
    """
    plant = Plant(spark, source)
    target = resolve_target(spark, target)
    models = publish_dimension(plant, target, as_of)
    marts = StoredMarts(spark, target, models)

    is_old = is_true(col(RECORDED_AT) < instant(since))
    if not marts.exist():
        conversion = plant.conversion.filter(is_old)
        tracking = plant.tracking.filter(is_old)
        marts.rebuild(replace(models, raw_conversion=conversion, raw_tracking=tracking))
    new_conversion = plant.conversion.filter(~is_old)
    new_tracking = plant.tracking.filter(~is_old)
    return marts.refresh(
        models, new_conversion.select(COIL_ID).unionByName(new_tracking.select(COIL_ID))
    )


def run_refresh_marts_for_roster(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = defaults.MARTS_BUILT_UNTIL,
    as_of: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Apply roster corrections to the marts and flag the hours whose shift attribution changed.

    If `target` has no marts yet, they are first built from the latest extract before `since`.
    """
    plant = Plant(spark, source)
    target = resolve_target(spark, target)
    marts = StoredMarts(spark, target, CoilModels.of(plant))
    if not marts.exist():
        extracts = plant.roster_extracts.filter(col(EXTRACTED_AT) < instant(since))
        snapshot = ShiftSnapshot(spark, target)
        snapshot.catch_up(extracts)
        latest_run = extracts.agg(F.max(EXTRACTED_AT).alias(EXTRACTED_AT))
        roster = matching(extracts, latest_run, [EXTRACTED_AT])
        dimension = snapshot.publish_dimension()
        marts.rebuild(CoilModels(plant.conversion, plant.tracking, roster, dimension))
    return marts.refresh(publish_dimension(plant, target, as_of))
