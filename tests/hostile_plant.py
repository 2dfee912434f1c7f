"""Generate a small synthetic plant dataset with a high rate of edge cases.

Timestamps are coarse-grained, so ties and exact threshold values are common. The data is skewed
toward one line and one series, and contains duplicate keys, nulls, NaNs, infinities, extreme dates
and non-ASCII IDs throughout.
"""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from pyspark.sql.types import StructType

from millspark.sources import schemas
from tests.rows import EPOCH, write_plant

# The active periods span midnight boundaries, the jobs' default timestamps and New York's
# spring DST gap.
_START_TIMES = (
    datetime(2024, 2, 4, 23, 20),
    datetime(2024, 2, 20, 5, 0),
    datetime(2024, 2, 29, 23, 20),
    datetime(2024, 3, 3, 23, 10),
    datetime(2024, 3, 10, 1, 40),
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    None,
    EPOCH,
    EPOCH,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2199, 6, 1, 12, 0, 0, 1),
)
_EDGE_CASE_NUMBERS = (
    None,
    None,
    0.0,
    -0.0,
    -3.5,
    0.00004,
    0.00005,
    math.nan,
    math.inf,
    -math.inf,
)
_EDGE_CASE_TIME_STRINGS = (
    None,
    "",
    "20240230120000",
    "20240101235960",
    "00000101000000",
    "20240101120000\n",
)
# The last two sort differently in UTF-8 and UTF-16.
_EDGE_CASE_IDS = (None, None, "", "c001", " C001", "C001 ", "Ｃ", "\U0001d402")
_LINE_IDS = ("L1", "L1", "L1", "L1", "L2", "l1", None)


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def steps(self, max_steps: int, step_seconds: int = 30) -> timedelta:
        return timedelta(seconds=step_seconds * self.randint(0, max_steps))

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 12)
        self.shuffle(rows)
        return rows


def _record(
    rng: _RandomDataGenerator, schema: StructType, time: datetime, **overrides
) -> dict:
    record = {}
    for name in schema.names:
        default, edge_cases, edge_case_rate = {
            "c": (rng.choice("AB"), (None, "", " a ", "b", "疵"), 0.15),
            "f": (
                rng.choice((2.5, 2.52, 10.00005, 1200.0)),
                (*_EDGE_CASE_NUMBERS, 1e8),
                0.1,
            ),
            "i": (rng.randint(1, 2), (None, 0, -1), 0.05),
            "b": (rng.choice((0, 0, 1)), (None, 2, -1), 0.1),
            "gt": (time, _EDGE_CASE_TIMESTAMPS, 0.05),
        }[schemas.column_prefix(name)]
        record[name] = rng.mostly(
            overrides.get(name, default), edge_cases, edge_case_rate
        )
    record["c_coilid"] = rng.mostly(overrides["c_coilid"], _EDGE_CASE_IDS, 0.05)
    record["c_historykeytm"] = rng.mostly(
        f"{time:%Y%m%d%H%M%S}", _EDGE_CASE_TIME_STRINGS, 0.2
    )
    return record


def _generate_coil_tables(rng: _RandomDataGenerator) -> dict:
    conversion, tracking, plans = [], [], []
    for index in range(400):
        coil_id = f"C{index:03}"
        event_time = extracted_at = rng.choice(_START_TIMES) + rng.steps(100)
        tracking_fields = {}
        for on_column, off_column in schemas.STATION_TIMES.values():
            tracking_fields[on_column] = event_time = event_time + rng.mostly(
                rng.steps(6), [timedelta(minutes=-2)], 0.02
            )
            tracking_fields[off_column] = event_time + rng.mostly(
                rng.steps(4), [timedelta(hours=24)], 0.01
            )
        for _ in range(rng.choice((0, 1, 1, 1, 1, 2))):
            tracking_fields |= {
                "c_lineid": rng.choice(_LINE_IDS),
                "gt_fceextracttm": extracted_at,
            }
            recorded_at = event_time + rng.steps(3, 1800)
            tracking.append(
                _record(
                    rng,
                    schemas.TRACKING_SCHEMA,
                    recorded_at,
                    c_coilid=coil_id,
                    **tracking_fields,
                )
            )
        for _ in range(rng.choice((0, 1, 1, 1, 2, 3))):
            weight = rng.uniform(5000, 9000)
            weights = {
                "f_coilcalwt": weight,
                "f_coilactwt": round(weight + rng.gauss(0, 20)),
            }
            recorded_at = event_time + rng.mostly(
                rng.steps(2, 1800), [timedelta(days=12)], 0.2
            )
            conversion.append(
                _record(
                    rng,
                    schemas.CONVERSION_SCHEMA,
                    recorded_at,
                    c_coilid=coil_id,
                    **weights,
                )
            )
        # The first 100 coils form long remake chains; the rest link randomly and can form cycles.
        parent_index = (
            index - 1 if index < 100 else rng.choice((index, index ^ 1, index // 2))
        )
        for _ in range(200 if index == 0 else rng.choice((0, 1, 1, 2, 4))):
            plan_fields = {
                "c_coilid": coil_id,
                "c_plancoilid": f"C{parent_index:03}",
                "f_fmdelwidtarg": 1200.0,
            }
            plans.append(
                _record(
                    rng,
                    schemas.PLANS_SCHEMA,
                    extracted_at - rng.steps(40, 900),
                    **plan_fields,
                )
            )
    tables = {"r_cnvact": conversion, "r_trkact": tracking, "r_pdi": plans}
    return {name: rng.with_repeats(rows) for name, rows in tables.items()}


def _generate_roster(rng: _RandomDataGenerator) -> list[dict]:
    intervals = [
        (start + timedelta(minutes=25 * n), start + timedelta(minutes=25 * n + 25))
        for start in _START_TIMES
        for n in range(8)
    ]
    intervals += [
        (EPOCH, _START_TIMES[0]),
        (_START_TIMES[-1] + timedelta(hours=1), datetime(9999, 12, 31)),
    ]
    shifts = [
        {
            "c_shiftcode": rng.mostly(f"S{index}", (None, "S1", "s1")),
            "gt_starttime": rng.mostly(
                start, (None, end, start - timedelta(minutes=10)), 0.1
            ),
            "gt_endtime": rng.mostly(end, (None, start - timedelta(hours=1))),
            "i_shiftno": rng.mostly(index % 3 + 1, [None]),
            "c_groupname": rng.mostly("ABCD"[index % 4], (None, "a", "A "), 0.2),
            "c_locstarttime": rng.mostly(
                f"{start:%Y%m%d%H%M%S}", _EDGE_CASE_TIME_STRINGS
            ),
            "c_locendtime": rng.mostly(f"{end:%Y%m%d%H%M%S}", _EDGE_CASE_TIME_STRINGS),
        }
        for index, (start, end) in enumerate(intervals)
        if rng.random() < 0.93
    ]
    return rng.with_repeats(shifts)


def _generate_signal_tables(rng: _RandomDataGenerator) -> dict:
    devices = ("mill", "MILL", "coiler", "pump", "Ｃ", "\U0001d402", "", None)
    signals = ("temperature", "pressure", "pressure ", "tension", None)
    series = [(device, signal) for device in devices for signal in signals]
    readings, arrival_times = [], {}
    for device, signal in series:
        is_hot_key = (device, signal) == series[0]
        baseline = rng.choice((0, 50, 1e6))
        amplitude = rng.choice((-4, 0, 4, 4))
        noise_scale = 0 if (device, signal) == ("pump", "tension") else 1
        for start in _START_TIMES:
            event_time, value, flatline_remaining = start, baseline, 0
            while event_time < start + timedelta(minutes=70):
                gap_seconds = rng.mostly(
                    rng.choice((0, 15, 15, 30)), (60, 120, 121, 300, 420), 0.025
                )
                event_time += timedelta(
                    seconds=rng.choice((0, 0.5, 3)) if is_hot_key else gap_seconds
                )
                flatline_remaining = rng.mostly(flatline_remaining - 1, (5, 12), 0.01)
                if flatline_remaining <= 0:
                    wave = amplitude * math.sin(
                        (event_time - start).total_seconds() * math.tau / 600
                    )
                    spike = rng.mostly(0, (-40, 25, 300), 0.01)
                    value = round(
                        baseline + noise_scale * (wave + spike + rng.gauss(0, 1)), 2
                    )
                lateness = timedelta(
                    minutes=rng.mostly(1, (3, 4, 15, 16, 61, 300, 50_000), 0.1)
                )
                arrived_at = event_time.replace(second=0, microsecond=0) + lateness
                batch_id = (arrived_at - EPOCH) // timedelta(minutes=1)
                arrival_times[batch_id] = arrived_at
                reported_time = rng.mostly(event_time, _EDGE_CASE_TIMESTAMPS, 0.003)
                reported_value = rng.mostly(
                    value, (None, math.nan, math.inf, -math.inf, -0.0, 0.0), 0.01
                )
                readings.append(
                    (
                        device,
                        signal,
                        reported_time,
                        reported_value,
                        rng.mostly(batch_id, [None], 0.01),
                    )
                )

    catalog = [(*series[0], "celsius", "L1", "r1_dt", 46.0, 53.0)] + [
        (
            device,
            signal,
            rng.choice(("bar", None)),
            rng.choice(_LINE_IDS),
            rng.choice(("r1_dt", "r1_dt", "fdt", "dc_z", "R1_DT", None)),
            rng.mostly(46.0, _EDGE_CASE_NUMBERS, 0.3),
            rng.mostly(53.0, _EDGE_CASE_NUMBERS, 0.3),
        )
        for device, signal in [*series[1:], ("silent", "flow")]
        if device not in (None, "MILL", "")
        and signal is not None
        and rng.random() < 0.85
    ]

    files, manifest = [], []
    for index, (batch_id, arrived_at) in enumerate(
        rng.with_repeats([*arrival_times.items()])
    ):
        file = {
            "source_file": f"upload-{index}",
            "file_size": rng.mostly(900, (0, 11, 12), 0.3),
            "file_modified_at": arrived_at
            + timedelta(microseconds=rng.choice((0, 0, 1, 40_000_000))),
            "file_hash": rng.mostly(f"{index:x}", (None, "same"), 0.2),
            "batch_id": rng.mostly(batch_id, (None, -1)),
        }
        if rng.random() < 0.95:
            files.append(file)
        if rng.random() < 0.9:
            file_metadata = {
                name: rng.mostly(value, [None], 0.03) for name, value in file.items()
            }
            statuses = (
                "failed",
                "failed",
                "skipped",
                "detected",
                "processing",
                "Loaded",
                None,
            )
            load_metadata = {
                "source_file": file["source_file"],
                "file_hash": rng.mostly(file["file_hash"], ["other"], 0.03),
                "detected_at": rng.mostly(arrived_at, _EDGE_CASE_TIMESTAMPS),
                "started_at": rng.mostly(arrived_at, _EDGE_CASE_TIMESTAMPS),
                "loaded_at": rng.mostly(
                    arrived_at + rng.steps(9, 10), _EDGE_CASE_TIMESTAMPS
                ),
                "status": rng.mostly("loaded", statuses, 0.3),
                "row_count": rng.mostly(rng.randint(0, 9), [None]),
            }
            manifest.append(file_metadata | load_metadata)
    return {
        "signals": rng.with_repeats(readings),
        "signal_catalog": catalog,
        "lake_files": files,
        "file_manifest": manifest,
    }


def write_edge_case_plant(output_dir: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)
    extract_times = [start + timedelta(minutes=50) for start in _START_TIMES]
    extracts = [
        {"extracted_at": ts, **shift}
        for ts in extract_times
        for shift in _generate_roster(rng)
    ]
    return write_plant(
        output_dir,
        r_shift=_generate_roster(rng),
        shift_extracts=extracts,
        product_tolerances=[("A", 0.0, None, float("nan")), (" a ", 2.0, -1.0, 5.0)],
        **_generate_coil_tables(rng),
        **_generate_signal_tables(rng),
    )
