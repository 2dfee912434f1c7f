"""Test cases with hand-computed results, covering each job's boundaries, ties and null handling."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import NamedTuple

from millspark.audits import ingestion, plant_data
from millspark.reports import line_flow, process_control, production, rejects
from millspark.signals import anomalies, coil_conditions, minutes, resampling
from millspark.warehouse import coils, production_plans
from tests.rows import EPOCH, at, make_reading
from tests.small_mill import ROSTER, TABLES, make_coil, make_shift, make_tracking_record

MICROSECOND = timedelta(microseconds=1)
NAN = float("nan")


class JobTestCase(NamedTuple):
    """A job's output, filtered by `where` and projected to `columns`, must equal `expected`."""

    job: Callable
    tables: dict
    columns: str
    expected: list[tuple]
    where: str = "true"


def make_file_arrival(batch_id: int, modified_at: datetime) -> dict:
    return {
        "source_file": f"{batch_id} {modified_at}",
        "file_modified_at": modified_at,
        "batch_id": batch_id,
    }


def logged(source_file: str, status: str = "loaded", **overrides) -> dict:
    return {"source_file": source_file, "status": status, **overrides}


def sensor(device: str = "pump", signal: str = "pressure", **overrides) -> dict:
    return {"device_id": device, "signal_id": signal, **overrides}


def make_line_record(coil_id: str | None, **overrides) -> dict:
    return {"c_coilid": coil_id, "c_lineid": "L1", **overrides}


def make_coiler_arrival(coil_id: str | None, arrived_at: datetime) -> dict:
    return make_line_record(coil_id, gt_dczputm=arrived_at)


def make_rolling_record(coil_id: str, start: datetime, end: datetime) -> dict:
    return make_line_record(coil_id, gt_fceextracttm=start, gt_dczdotm=end)


def plan(coil_id: str, grade: str | None = None, **overrides) -> dict:
    return {"c_coilid": coil_id, "c_gradename": grade, **overrides}


def temperature(event_time: datetime, value: float, batch_id: int = 1) -> tuple:
    return make_reading(event_time, value, batch_id, signal="temperature")


INGESTION_AUDIT_CASES = [
    JobTestCase(
        ingestion.run_late_arrivals,
        {
            "signals": [
                *(make_reading(at(time), None) for time in ("09:57", "09:45")),
                *(
                    make_reading(at(time) - MICROSECOND, None)
                    for time in ("09:57", "09:45")
                ),
                make_reading(at("10:00"), 1, batch=None),
                make_reading(None, 1),
                make_reading(at("10:00:30"), 1, device="fan"),
                make_reading(at("10:00"), 1, batch=7, device="valve"),
            ],
            "lake_files": [
                make_file_arrival(1, at("10:00")),
                make_file_arrival(1, at("23:00")),
            ],
        },
        "device_id reading_count unknown_count late_count beyond_lookback_count max_delay_seconds",
        [
            ("pump", 5, 1, 3, 1, 900.000001),
            ("fan", 1, 0, 0, 0, -30),
            ("valve", 1, 1, 0, 0, None),
        ],
    ),
    JobTestCase(
        ingestion.run_lookback_tuning,
        {
            "signals": [
                make_reading(at("09:55"), 1),
                make_reading(at("09:54:59"), 1),
                make_reading(at("09:54:30"), 1, batch=2),
                make_reading(at("09:00"), 1),
                make_reading(at("01:00"), 1, batch=3),
            ],
            "lake_files": [
                make_file_arrival(1, at("09:59:01")),
                make_file_arrival(2, at("09:55")),
            ],
        },
        "lookback_minutes reading_count missed_readings incomplete_buckets lost_buckets",
        [(5, 4, 2, 2, 1), (15, 4, 1, 1, 1), (60, 4, 0, 0, 0), (240, 4, 0, 0, 0)],
    ),
    JobTestCase(
        ingestion.run_device_clock_faults,
        {
            "signals": [
                make_reading(at("10:05", 9), 1),
                make_reading(at("10:00", 2), 1),
                make_reading(at("10:05:01", 9), 1, device="fast"),
                make_reading(at("10:00", 1), 1, device="slow"),
            ],
            "lake_files": [make_file_arrival(1, at("10:00", 9))],
        },
        "device_id fault offset_seconds",
        [("fast", "ahead", 301), ("slow", "behind", -8 * 86400)],
    ),
    JobTestCase(
        ingestion.run_unmapped_signals,
        {
            "signals": [
                make_reading(at("10:00"), 1),
                make_reading(None, 1, device="undated"),
                *(
                    make_reading(at(t), None, device=" PUMP")
                    for t in ("10:00", "10:00:59", "10:01")
                ),
                make_reading(at("10:02:30"), 1, signal="flow"),
                make_reading(at("10:03"), 1, device="fan"),
            ],
            "signal_catalog": [sensor()],
        },
        "device_id record_count minute_count first_minute last_minute reason",
        [
            (" PUMP", 3, 2, at("10:00"), at("10:01"), "spelling"),
            ("pump", 1, 1, at("10:02"), at("10:02"), "unknown_signal"),
            ("fan", 1, 1, at("10:03"), at("10:03"), "unknown_device"),
        ],
    ),
    JobTestCase(
        ingestion.run_manifest_reconciliation,
        {
            "signals": [make_reading(None, 1), make_reading(None, 1)],
            "file_manifest": [
                logged("a", batch_id=1, row_count=2, file_hash="x"),
                logged("b", batch_id=1, row_count=3, file_hash="x"),
                logged("c"),
                logged("gone", row_count=0),
                logged("A", "failed", file_hash="x"),
            ],
            "lake_files": [{"source_file": file_name} for file_name in "abc"],
        },
        "source_file finding recorded_rows actual_rows",
        [
            ("b", "count_mismatch", 3, 2),
            ("b", "duplicate_content", 3, 2),
            ("c", "count_mismatch", None, 0),
            ("gone", "missing_file", 0, 0),
        ],
    ),
    JobTestCase(
        ingestion.run_ingestion_metrics,
        {
            "file_manifest": [
                *(
                    logged(
                        str(n),
                        detected_at=at("10:00"),
                        started_at=at("10:00"),
                        row_count=2,
                    )
                    | {"loaded_at": at("10:00:42") + timedelta(seconds=n)}
                    for n in range(20)
                ),
                logged("waiting", "detected", detected_at=at("10:59:59")),
                logged("undated", "failed", row_count=5),
            ]
        },
        "*",
        [(at("10:00"), 21, 20, 0, 1, 40, 1, 60), (None, 1, 0, 1, 0, 0, 0, None)],
    ),
]

PLANT_AUDIT_CASES = [
    JobTestCase(
        plant_data.run_source_reconciliation,
        {
            "r_pdi": [plan("C1"), plan("C1"), plan("C2"), plan(None)],
            "r_trkact": [make_line_record(coil_id) for coil_id in ("C1", "C2", "C2")],
            "r_cnvact": [{"c_coilid": coil_id} for coil_id in ("C1", "C2", " c1")],
        },
        "*",
        [("C2", 1, 2, 1, None), (" c1", 0, 0, 1, "C1")],
    ),
    JobTestCase(
        plant_data.run_source_profile,
        {
            "r_cnvact": [
                make_coil(" ", EPOCH, 0, 1, rejected=2),
                make_coil("a", None, 5, 1, rejected=1),
                make_coil("A", None, 5, 1),
            ]
        },
        "column_name row_count null_count placeholder_count distinct_count",
        [
            ("c_coilid", 3, 0, 1, 3),
            ("gt_ejecttm", 3, 2, 1, 1),
            ("f_coilactwt", 3, 0, 1, 2),
            ("b_isrejected", 3, 0, 1, 3),
        ],
        where="placeholder_count > 0",
    ),
    JobTestCase(
        plant_data.run_tracking_order_violations,
        {
            "r_trkact": [
                *[
                    make_line_record(
                        "swapped", gt_t1putm=at("10:00:05"), gt_t1dotm=at("10:00")
                    )
                ]
                * 2,
                make_line_record(
                    None,
                    gt_fceextracttm=at("10:01"),
                    gt_icdputm=EPOCH,
                    gt_t2putm=at("10:00"),
                ),
                make_line_record("equal")
                | dict.fromkeys(("gt_t1putm", "gt_t1dotm", "gt_t2putm"), at("10:00")),
            ]
        },
        "*",
        [("swapped", "t1", "off_before_on", 5), (None, "t2", "out_of_order", 60)],
    ),
    JobTestCase(
        plant_data.run_roster_coverage,
        {
            "r_shift": [
                make_shift("S1", at("00:00"), at("08:00"), "A"),
                make_shift(None, at("07:00"), at("15:00"), "B"),
                make_shift("S3", at("16:00"), at("20:00"), "C"),
                make_shift("inverted", at("23:00"), at("22:00"), "D"),
            ],
            "r_cnvact": [
                make_coil(None, at(time), 1, 1) for time in ("07:00", "08:00", "16:00")
            ],
        },
        "*",
        [
            (at("07:00"), at("08:00"), "overlap", 2, 1),
            (at("15:00"), at("16:00"), "gap", 0, 0),
        ],
    ),
]

LINE_FLOW_CASES = [
    JobTestCase(
        coils.run_station_durations,
        {
            "r_trkact": [
                make_line_record(
                    None, gt_icdputm=at("10:00"), gt_icddotm=at("10:00") + MICROSECOND
                )
                | {"gt_rmentputm": at("10:01"), "gt_rmentdotm": at("10:00")}
                | {"gt_dczputm": at("10:00"), "gt_dczdotm": at("10:00")}
                | {"gt_t1putm": EPOCH, "gt_t1dotm": at("10:00")}
            ]
        },
        "process_duration_name process_duration_seconds",
        [
            ("icd_duration", 1e-6),
            ("rm_ent_duration", -60),
            ("dc_z_duration", 0),
            ("t1_duration", None),
        ],
        where="process_duration_seconds IS NOT NULL OR process_duration_name = 't1_duration'",
    ),
    JobTestCase(
        line_flow.run_line_stoppages,
        {
            "r_trkact": [
                make_coiler_arrival("C1", at("23:40")),
                *(
                    make_coiler_arrival(coil_id, at("23:50"))
                    for coil_id in (None, "C3", "C2")
                ),
                make_coiler_arrival(None, at("00:00", 2) + MICROSECOND),
                make_coiler_arrival("undated", EPOCH),
            ]
        },
        "stopped_at gap_seconds coil_before coil_after",
        [(at("23:50"), 600.000001, "C2", None)],
    ),
    JobTestCase(
        line_flow.run_work_in_progress,
        {
            "r_trkact": [
                make_rolling_record("C1", at("10:00"), at("10:30")),
                make_rolling_record("C2", at("10:30"), at("11:30")),
                make_rolling_record("C3", at("11:15"), at("12:00")),
                make_rolling_record("too long", at("10:00"), at("10:00:01", 2)),
            ]
        },
        "hour coil_count peak_coils mean_coils",
        [(at("10:00"), 2, 1, 1), (at("11:00"), 2, 2, 1.25)],
    ),
    JobTestCase(
        line_flow.run_station_utilization,
        {
            "r_trkact": [
                make_line_record("C1", gt_t1putm=at("23:00"), gt_t1dotm=at("23:40")),
                make_line_record("C2", gt_t1putm=at("23:30"), gt_t1dotm=at("00:10", 2)),
                make_line_record("C3", gt_t2putm=at("23:50"), gt_t2dotm=at("00:10", 2)),
            ]
        },
        "station day(production_date) busy_seconds is_bottleneck",
        [
            ("t1", 1, 3600, True),
            ("t2", 1, 600, False),
            ("t1", 2, 600, True),
            ("t2", 2, 600, True),
        ],
    ),
    JobTestCase(
        line_flow.run_rolling_campaigns,
        {
            "r_trkact": [
                make_coiler_arrival(f"C{n}", at(time))
                for n, time in enumerate(("08:00", "11:00", "11:00", "11:05"))
            ],
            "r_pdi": [
                plan(f"C{n}", grade) for n, grade in enumerate(("A", " a", "", "A"))
            ],
        },
        "campaign_no grade coil_count changeover_seconds",
        [(1, "A", 2, None), (2, "UNKNOWN", 1, 0), (3, "A", 1, 300)],
    ),
    JobTestCase(
        line_flow.run_line_effectiveness,
        {
            "r_shift": [
                make_shift(f"S{n}", at(f"0{n}:00"), at(f"0{n + 1}:00"), "A")
                for n in range(5)
            ],
            "r_trkact": [
                make_coiler_arrival("C1", at("01:57")),
                make_coiler_arrival("C2", at("01:58")),
                make_coiler_arrival("C3", at("03:00")),
            ],
            "r_cnvact": [make_coil("C2", None, 1, 1, rejected=1)],
        },
        "shift_id coil_count running_seconds availability performance quality effectiveness",
        [
            ("S1", 2, 180, 0.05, 330 / 180, 0.5, 165 / 3600),
            ("S2", 0, 0, 0, None, None, 0),
            ("S3", 1, 600, 1 / 6, 0.275, 1, 165 / 3600),
        ],
    ),
]

PROCESS_CONTROL_CASES = [
    JobTestCase(
        process_control.run_grade_yield,
        {
            "r_cnvact": [
                make_coil("C1", None, 0, 90),
                make_coil("C2", None, 80, 0, rejected=1),
                make_coil("C3", None, 0, 0),
            ],
            "r_pdi": [
                plan(coil_id, " a", f_slabwt=100.0) for coil_id in ("C1", "C2", "C3")
            ],
        },
        "*",
        [("A", date(2024, 1, 1), 2, 1, 200, 90, 0.45)],
    ),
    JobTestCase(
        process_control.run_gauge_control_chart,
        {
            "r_cnvact": [
                *(
                    make_coil(f"C{n}", None, 1, 1, f_fmdelthktarg=2.0)
                    for n in range(16)
                ),
                *(
                    make_coil(
                        f"C{n}",
                        None,
                        1,
                        1,
                        f_fmdelthktarg=1.0,
                        gt_historykeytm=at("00:00", 2),
                    )
                    for n in range(16, 20)
                ),
            ],
            "r_trkact": [make_line_record(f"C{n}") for n in range(20)],
        },
        "coil_count mean_ratio center_line lower_limit upper_limit out_of_control",
        [(16, 1, 1.2, 0.9, 1.5, False), (4, 2, 1.2, 0.6, 1.8, True)],
    ),
    JobTestCase(
        process_control.run_standard_time_check,
        {
            "r_trkact": [
                *(
                    make_rolling_record(end, at("10:23"), at(end))
                    for end in ("10:55", "11:01", "11:01:10")
                ),
                make_rolling_record("instant", at("10:00"), at("10:00")),
                make_rolling_record("undated", EPOCH, at("10:00")),
            ]
        },
        "*",
        [("UNKNOWN", 3, 1992, 2280, 2288, 2 / 3, 2)],
    ),
    JobTestCase(
        process_control.run_proxy_attribution_risk,
        {
            "r_shift": ROSTER,
            "r_cnvact": [
                *(
                    make_coil(coil_id, at("08:35"), 1, 1)
                    for coil_id in ("in time", "slow", "placeholder")
                ),
                make_coil("by proxy", EPOCH, 1, 1),
            ],
            "r_trkact": [
                make_tracking_record("in time", at("07:55"), None),
                make_tracking_record("slow", at("07:54:59"), None),
                make_tracking_record("placeholder", EPOCH, None),
                make_tracking_record("by proxy", at("10:00"), None),
            ],
        },
        "shift_id coil_count proxy_count checked_count misplaced_count expected_misplaced",
        [("S2", 4, 1, 2, 1, 0.5)],
    ),
    JobTestCase(
        process_control.run_calibrate_coil_weights,
        {
            "r_cnvact": [
                make_coil(f"C{n}", None, 2 * n + 3, n, i_dcno=1 + (n > 5))
                for n in range(10)
            ],
            "r_trkact": [make_line_record(f"C{n}") for n in range(10)],
        },
        "dc_no coil_count slope intercept rmse weight_ratio",
        [(1, 5, 2, 3, 0, 3), (2, 4, None, None, None, 2.4)],
    ),
]

OUTPUT_AND_REJECT_CASES = [
    JobTestCase(
        rejects.run_reject_pareto,
        {
            "r_cnvact": [
                make_coil(
                    f"C{n}", None, 10 * n, 99, rejected, c_rejectreasoncode=reason_code
                )
                for n, (rejected, reason_code) in enumerate(
                    [(1, None), (1, "z "), (1, "Z"), (1, "B"), (2, "B")]
                )
            ]
        },
        "reason_code coil_count rejected_weight place cumulative_share",
        [("Z", 2, 30, 1, 0.5), ("B", 1, 30, 2, 0.75), ("UNKNOWN", 1, 0, 3, 1)],
    ),
    JobTestCase(
        rejects.run_reject_neighbours,
        {
            "r_cnvact": [
                *(
                    make_coil(coil_id, None, 1, 1, rejected=1)
                    for coil_id in ("R1", "R2")
                ),
                *(
                    make_coil(coil_id, None, 1, 1)
                    for coil_id in ("between", "on the edge", "beyond")
                ),
                make_coil("inspected", None, 1, 1, b_inspectcomp=1),
            ],
            "r_trkact": [
                make_coiler_arrival("R2", at("09:55")),
                *(
                    make_coiler_arrival(coil_id, at("10:00"))
                    for coil_id in ("between", "inspected")
                ),
                make_coiler_arrival("R1", at("10:05")),
                make_coiler_arrival("on the edge", at("10:15")),
                make_coiler_arrival("beyond", at("10:15") + MICROSECOND),
            ],
        },
        "coil_id rejected_nearby nearest_coil_id seconds_apart",
        [("between", 2, "R1", 300), ("on the edge", 1, "R1", 600)],
    ),
    JobTestCase(
        production.run_shift_production,
        TABLES,
        "*",
        [
            ("S1", "A", 1, 0, 5400, None, 0, 0.675),
            ("S2", "B", 2, 1, 3700, None, 1 / 3, 0.4625),
            (None, None, 2, 0, 5400, None, 0, None),
        ],
    ),
    JobTestCase(
        production.run_production_rollup,
        TABLES,
        "rolled_up group_name coil_count coil_weight",
        [(5, "A", 1, 5400), (5, "B", 2, 3700), (5, None, 2, 5400), (7, None, 5, 14500)],
        where="rolled_up IN (5, 7)",
    ),
    JobTestCase(
        production.run_base_shift_spillover,
        TABLES,
        "*",
        [(at("08:00"), "S1", "S2", 1, 2700)],
    ),
    JobTestCase(
        production.run_slowest_coils,
        {
            "r_shift": ROSTER,
            "r_cnvact": [make_coil(f"C{n}", at("08:00"), 1, 1) for n in range(7)],
            "r_trkact": [
                *(
                    make_tracking_record(f"C{n}", at("07:00"), at("07:30"))
                    for n in range(6)
                ),
                make_tracking_record("C5", at("07:00"), at("07:00", 2)),
                make_tracking_record("C6", at("07:00"), at("07:00:01", 2)),
            ],
        },
        "place coil_id seconds_over_standard",
        [
            (1, "C5", 84300),
            (2, "C0", -300),
            (3, "C1", -300),
            (4, "C2", -300),
            (5, "C3", -300),
        ],
    ),
    JobTestCase(
        production_plans.run_plan_history,
        {
            "r_pdi": [
                plan(
                    "C1",
                    grade,
                    gt_historykeytm=at(f"0{hour}:00"),
                    b_errordata=int(grade == "X"),
                )
                for hour, grade in [
                    (1, None),
                    (2, None),
                    (3, "A"),
                    (3, "B"),
                    (4, "X"),
                    (5, "B"),
                ]
            ]
        },
        "version_no grade_name valid_from valid_to",
        [(1, None, at("01:00"), at("03:00")), (2, "B", at("03:00"), None)],
    ),
]

_ROUGHING_TABLES = {
    "r_trkact": [
        make_line_record("C1", gt_r1dtputm=at("10:00"), gt_r1dtdotm=at("10:01")),
        make_line_record("C2", gt_r1dtputm=at("10:00:30"), gt_r1dtdotm=at("10:02")),
        make_line_record("C3", gt_r1dtputm=at("10:01"), gt_r1dtdotm=at("10:02")),
        make_line_record("undated", gt_r1dtputm=EPOCH, gt_r1dtdotm=at("10:02")),
    ],
    "r_pdi": [
        plan(
            coil_id,
            f_rmdeltemptarg=400.0,
            f_rmdeltemptolpos=10.0,
            f_rmdeltemptolneg=5.0,
        )
        for coil_id in ("C1", "C2")
    ],
    "signals": [
        temperature(at(time), value)
        for time, value in [
            ("10:00", 400),
            ("10:00:30", 420),
            ("10:00:40", NAN),
            ("10:01", 460),
        ]
    ],
    "signal_catalog": [sensor(signal="temperature", line_id="L1", station="r1_dt")],
}

SIGNAL_CASES = [
    JobTestCase(
        minutes.run_affected_readings,
        {
            "signals": [
                make_reading(at("10:00:30"), 1, batch=2),
                make_reading(at("10:00"), 2, batch=None),
                make_reading(at("10:01") - MICROSECOND, 3),
                make_reading(at("10:01"), 4),
                make_reading(at("10:00"), 5, device="fan"),
                make_reading(None, 6, batch=2),
            ],
            "file_manifest": [
                logged("a", batch_id=1),
                logged("b", "failed", batch_id=2),
            ],
        },
        "value",
        [(1,), (2,), (3,)],
    ),
    JobTestCase(
        resampling.run_signal_gap_fill,
        {
            "signals": [
                make_reading(at("23:57"), 0),
                make_reading(at("00:03", 2), 6),
                make_reading(at("00:10", 2), 9),
            ]
        },
        "avg_value is_filled",
        [(0, False), *((n, True) for n in range(1, 6)), (6, False), (9, False)],
    ),
    JobTestCase(
        resampling.run_align_signals_asof,
        {
            "signals": [
                *(
                    make_reading(at("09:59:45"), v, batch_id)
                    for v, batch_id in [(9, None), (1, 2), (2, 2)]
                ),
                temperature(at("09:59:45") - MICROSECOND, 10),
                temperature(at("09:59:45"), 11),
                temperature(at("10:00:15"), 12),
                temperature(at("10:00:15") + MICROSECOND, 13),
            ]
        },
        "temperature pressure",
        [(10, None), (11, 2), (12, 2), (13, None)],
    ),
    JobTestCase(
        resampling.run_signal_shift_summary,
        {
            "r_shift": ROSTER,
            "signals": [
                make_reading(at("08:00"), 1),
                make_reading(at("08:29:40"), 5),
                make_reading(at("08:30:15"), 10),
            ],
        },
        "shift_id covered_seconds weighted_mean",
        [("S1", 80, 2), ("S2", 75, 9)],
    ),
    JobTestCase(
        anomalies.run_limit_excursions,
        {
            "signals": [
                make_reading(at("10:14"), 10),
                make_reading(at("10:14:30"), 11),
                make_reading(at("10:15:30"), 12),
                make_reading(at("10:15:30"), 99, batch=0),
                make_reading(at("10:16:30") + MICROSECOND, 13),
                make_reading(at("10:17"), -1),
            ],
            "signal_catalog": [sensor(low_limit=0.0, high_limit=10.0)],
        },
        "side point_count worst_value",
        [("high", 2, 12), ("high", 1, 13), ("low", 1, -1)],
    ),
    JobTestCase(
        coil_conditions.run_coil_signal_features,
        _ROUGHING_TABLES,
        "coil_id reading_count min_value max_value",
        [("C1", 2, 400, 420), ("C2", 2, 420, 460), ("C3", 1, 460, 460)],
    ),
    JobTestCase(
        coil_conditions.run_temperature_compliance,
        _ROUGHING_TABLES,
        "coil_id mean_temperature upper_limit verdict",
        [
            ("C1", 410, 410, "ok"),
            ("C2", 440, 410, "hot"),
            ("C3", 460, None, "no_target"),
        ],
    ),
]

WORKED_CASES = {
    case.job.__name__: case
    for cases in (
        INGESTION_AUDIT_CASES,
        PLANT_AUDIT_CASES,
        LINE_FLOW_CASES,
        PROCESS_CONTROL_CASES,
        OUTPUT_AND_REJECT_CASES,
        SIGNAL_CASES,
    )
    for case in cases
}
