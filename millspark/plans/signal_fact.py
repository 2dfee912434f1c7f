"""Incrementally sync the signal fact table with the minute table and the signal catalog."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, when
from pyspark.sql.types import BooleanType, StructType

from millspark.functions.timestamps import instant, utc_now
from millspark.operators.checks import validate_primary_key
from millspark.operators.keyed import diff_rows
from millspark.plans.minute_parts import MinutePartialStore
from millspark.signals.minutes import map_signals
from millspark.signals.readings import BUCKET_KEY, SERIES_KEY
from millspark.sources.files import scratch_folder
from millspark.sources.pruning import MAX_BROADCAST_ROWS, find_low_churn_partitions
from millspark.sources.schemas import TEXT, TIME, schema_of
from millspark.sources.tables import StoredTable, empty_dataframe

_MAPPING_SCHEMA = schema_of(
    device_id=TEXT,
    signal_id=TEXT,
    unit=TEXT,
    line_id=TEXT,
    station=TEXT,
    settled=BooleanType(),
)


def _apply_mapping(minutes: DataFrame, mapping: DataFrame) -> DataFrame:
    return map_signals(minutes, mapping, "latest_batch_id")


class SignalFact:
    """The signal fact table, derived from the ingested minute table under the same `target`."""

    def __init__(
        self, spark: SparkSession, target: str, clock: Callable[[], datetime] = utc_now
    ):
        self.spark = spark
        self.clock = clock
        store = MinutePartialStore(spark, target)
        self.minutes = store.minutes
        self.parts = store.parts
        self.loads = store.loads
        mapped_schema = _apply_mapping(
            empty_dataframe(spark, self.minutes.schema),
            empty_dataframe(spark, _MAPPING_SCHEMA),
        ).schema
        schema = StructType([*mapped_schema, *schema_of(updated_at=TIME)])
        self.table = StoredTable(
            spark, f"{target}/marts/fact_signal", schema, store.layout
        )
        # Catalog snapshot used for the stored rows. A null `settled` marks a series being remapped.
        self.mapping = StoredTable(
            spark, f"{target}/marts/fact_signal_mapping", _MAPPING_SCHEMA
        )

    def refresh(self, catalog: DataFrame) -> None:
        """Rewrite the partitions that were changed by ingestion or contain a remapped series.

        Unchanged rows keep their `updated_at`. Progress is committed only after primary key
        validation passes, so the next call retries a failed or interrupted refresh.
        """
        first_load_id = self.loads.read_by("fact")
        with scratch_folder(self.spark) as scratch, self.loads.unread_by(
            "fact"
        ) as pending_loads:
            settled_catalog = catalog.withColumn("settled", lit(True))
            mapping = scratch.keep(settled_catalog.select(_MAPPING_SCHEMA.names))
            stored_mapping = self.mapping.recover().read()
            remapped = scratch.keep(
                diff_rows(stored_mapping, mapping).select(*SERIES_KEY)
            )
            partitions, is_remapping = (
                set().union(*pending_loads),
                not remapped.isEmpty(),
            )
            patchable = set(filter(self.table.folder.exists, partitions))
            if is_remapping:
                validate_primary_key(mapping, "signal_catalog", SERIES_KEY)
            if is_remapping and self.table.exists():
                self.mapping.replace(
                    stored_mapping.unionByName(remapped, allowMissingColumns=True)
                )
                affected = self.minutes.read().join(remapped, SERIES_KEY, "left_semi")
                remapped_partitions = self.table.layout.folders(affected)
                partitions, patchable = (
                    partitions | remapped_partitions,
                    patchable - remapped_partitions,
                )
            if partitions:
                self._rewrite(partitions, patchable, first_load_id, mapping)
            if is_remapping:
                self.mapping.replace(mapping)

    def _rewrite(
        self,
        partitions: set[str],
        patchable: set[str],
        first_load_id: int,
        mapping: DataFrame,
    ) -> None:
        """Rewrite `partitions` and validate their primary key.

        In `patchable` partitions, only buckets from load `first_load_id` onward can be stale.
        """
        low_churn = set()
        if patchable:
            change_counts = self.table.layout.counts(
                self._touched(patchable, first_load_id)
            )
            low_churn = find_low_churn_partitions(
                change_counts, self.table.row_counts(patchable)
            )
        fact = self._derived(partitions - low_churn, mapping)
        if low_churn:
            fact = fact.unionByName(self._patched(low_churn, first_load_id, mapping))
        self.table.rebuild(fact, partitions, gathered=True)
        if low_churn:
            # Patching reuses stored rows, which an interrupted run may have left incomplete.
            actual = self.table.row_counts(low_churn)
            expected = self.minutes.row_counts(low_churn)
            if mismatched := {
                partition
                for partition in low_churn
                if actual.get(partition) != expected.get(partition)
            }:
                self.table.rebuild(
                    self._derived(mismatched, mapping), mismatched, gathered=True
                )
        validate_primary_key(self.table.read(partitions), "fact_signal", BUCKET_KEY)

    def _touched(self, partitions: Collection[str], first_load_id: int) -> DataFrame:
        return (
            self.parts.read(partitions)
            .filter(col("load") >= first_load_id)
            .select(*BUCKET_KEY)
        )

    def _derived(self, partitions: set[str], mapping: DataFrame) -> DataFrame:
        """Recompute all rows in `partitions`, repartitioned for writing.

        New partitions skip change detection because they have no stored rows.
        """
        existing_partitions = set(filter(self.table.folder.exists, partitions))
        new_minutes = self.minutes.read(partitions - existing_partitions)
        can_broadcast = mapping.count() <= MAX_BROADCAST_ROWS
        mapping = broadcast(mapping) if can_broadcast else mapping
        new_rows = _apply_mapping(new_minutes, mapping).withColumn(
            "updated_at", instant(self.clock())
        )
        new_rows = new_rows if can_broadcast else self.table.gather(new_rows)
        if not existing_partitions:
            return new_rows
        recomputed = _apply_mapping(self.minutes.read(existing_partitions), mapping)
        return new_rows.unionByName(
            self._stamped(recomputed, self.table.read(existing_partitions))
        )

    def _patched(
        self, partitions: Collection[str], first_load_id: int, mapping: DataFrame
    ) -> DataFrame:
        """Return all rows in `partitions` ready for writing, recomputing only changed buckets.

        Unchanged buckets are not shuffled.
        """
        changed_keys = broadcast(self._touched(partitions, first_load_id))
        stored = self.table.read(partitions)
        recomputed = _apply_mapping(
            self.minutes.read(partitions).join(changed_keys, BUCKET_KEY, "left_semi"),
            mapping,
        )
        updates = self._stamped(
            recomputed, stored.join(changed_keys, BUCKET_KEY, "left_semi")
        )
        return stored.join(changed_keys, BUCKET_KEY, "left_anti").unionByName(updates)

    def _stamped(self, recomputed: DataFrame, stored: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in recomputed.columns if name not in BUCKET_KEY)
        )
        stored = stored.select(*BUCKET_KEY, value_struct.alias("stored"), "updated_at")
        is_unchanged = col("stored") == value_struct
        updated_at = when(is_unchanged, col("updated_at")).otherwise(
            instant(self.clock())
        )
        fact = recomputed.join(stored, BUCKET_KEY, "left").withColumn(
            "updated_at", updated_at
        )
        return self.table.gather(fact)
