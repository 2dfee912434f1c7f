"""Coil warehouse models, defined as lazy DataFrames over one set of raw tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from millspark import defaults
from millspark.sources.plant import Plant
from millspark.warehouse import coils, marts, shifts, staging

_FACT_INPUTS = (
    "coil_id",
    "fm_del_thickness_average",
    "fm_del_width_average",
    "coil_weight_calculated",
    "coil_weight_actual",
    "eject_timestamp_utc",
    "is_rejected",
)


@dataclass(frozen=True)
class CoilModels:
    """Lazily evaluated warehouse models. Nothing is computed or stored until an action runs."""

    raw_conversion: DataFrame
    raw_tracking: DataFrame
    raw_roster: DataFrame
    dim_shift: DataFrame
    stored_join: DataFrame | None = None

    @classmethod
    def of(cls, plant: Plant, as_of: datetime = defaults.RUN_TIME) -> "CoilModels":
        """Create the models for an initial load at `as_of`."""
        history = shifts.update_shift_history(
            None, shifts.with_extract_timestamp(plant.roster, as_of)
        )
        return cls(
            plant.conversion,
            plant.tracking,
            plant.roster,
            shifts.build_shift_dimension(history),
        )

    def joined_once(
        self, materialize: Callable[[DataFrame], DataFrame]
    ) -> "CoilModels":
        """Return a copy of the models with the conversion-to-tracking join materialized.

        This join is the only large shuffle, and five downstream models depend on it.
        """
        return replace(self, stored_join=materialize(self.timed_coils))

    @cached_property
    def timed_coils(self) -> DataFrame:
        if self.stored_join is not None:
            return self.stored_join
        column_mapping = {
            name: staging.CONVERSION_COLUMNS[name] for name in _FACT_INPUTS
        }
        return coils.with_tracking(
            staging.apply_column_mapping(self.raw_conversion, column_mapping),
            self.stg_tracking,
        )

    @cached_property
    def stg_conversion(self) -> DataFrame:
        return staging.stage_conversion(self.raw_conversion)

    @cached_property
    def stg_tracking(self) -> DataFrame:
        return staging.stage_tracking(self.raw_tracking)

    @cached_property
    def stg_shift(self) -> DataFrame:
        return staging.stage_shift(self.raw_roster)

    @cached_property
    def int_coil_length(self) -> DataFrame:
        return coils.coil_length(self.stg_conversion)

    @cached_property
    def int_coil_process_duration(self) -> DataFrame:
        return coils.process_duration(self.stg_tracking)

    @cached_property
    def int_shift_attribution_timestamp(self) -> DataFrame:
        return self.timed_coils.select(*coils.ATTRIBUTION_COLUMNS)

    @cached_property
    def int_coil_shift_attribution(self) -> DataFrame:
        return self.enriched_coils.select("coil_id", "shift_id")

    @cached_property
    def enriched_coils(self) -> DataFrame:
        return coils.with_shift_and_measures(self.timed_coils, self.stg_shift)

    @cached_property
    def fact_coil_completion(self) -> DataFrame:
        return marts.coil_completions(self.enriched_coils, self.dim_shift)

    @cached_property
    def fact_coil_rejection(self) -> DataFrame:
        return marts.coil_rejections(self.enriched_coils, self.dim_shift)

    @cached_property
    def agg_hourly_coil_production(self) -> DataFrame:
        return marts.hourly_production(self.fact_coil_completion, self.dim_shift)
