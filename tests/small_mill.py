"""Test dataset of six coils and two shifts, small enough to compute expected results by hand."""

from tests.rows import EPOCH, at


def make_coil(
    coil_id, ejected_at, actual_weight, calculated_weight, rejected=0, **overrides
):
    """Build a measurement record for a strip 2 mm thick and 1000 mm wide (5.4 kg per metre)."""
    return {
        "c_coilid": coil_id,
        "gt_historykeytm": at("20:00"),
        "gt_ejecttm": ejected_at,
        "f_coilactwt": actual_weight,
        "f_coilcalwt": calculated_weight,
        "b_isrejected": rejected,
        "f_fmdelthkave": 2.0,
        "f_fmdelwidave": 1000.0,
        **overrides,
    }


def make_tracking_record(coil_id, furnace_time, coiler_time, **overrides):
    timestamps = {
        "gt_historykeytm": at("20:00"),
        "gt_fceextracttm": furnace_time,
        "gt_dczdotm": coiler_time,
    }
    return {"c_coilid": coil_id, **timestamps, **overrides}


def make_shift(code, start, end, crew):
    return {
        "c_shiftcode": code,
        "gt_starttime": start,
        "gt_endtime": end,
        "c_groupname": crew,
    }


CONVERSION = [
    make_coil("C1", at("08:10"), 5400, 5300),
    make_coil("C2", at("08:30"), 0, 2700, rejected=None),
    make_coil("C3", EPOCH, 1000, 0, rejected=2),
    make_coil("C4", at("09:20"), 0, 5400, rejected=1),
    make_coil("C5", at("16:30"), 0, 0),
    make_coil("C6", EPOCH, 5400, 0),
]

TRACKING = [
    make_tracking_record("C1", at("07:35"), at("08:09:30.5")),
    make_tracking_record("C2", at("07:55"), at("08:29")),
    make_tracking_record("C3", at("08:40"), EPOCH),
    make_tracking_record("C4", at("08:45"), at("09:19")),
    make_tracking_record("C5", at("15:55"), at("16:29")),
]

ROSTER = [
    make_shift("S1", at("00:30"), at("08:30"), "A"),
    make_shift("S2", at("08:30"), at("16:30"), "B"),
]

TABLES = {"r_cnvact": CONVERSION, "r_trkact": TRACKING, "r_shift": ROSTER}
