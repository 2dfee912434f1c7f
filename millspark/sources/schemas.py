"""Declared schemas of the plant's tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()

# The plant systems encode a column's type in the prefix of its name.
_PREFIX_TYPES = {"c": TEXT, "f": NUMBER, "i": INT, "b": INT, "gt": TIME}

# The stations of a rolling line, in processing order.
STATIONS = (
    "icd",
    "rm_ent",
    "r1_first",
    "r1_last",
    "r1_dt",
    "fet",
    "t1",
    "t2",
    "fsb",
    "mfg",
    "fdt",
    "dc_z",
    "spz",
    "sdz",
)

# The arrival and departure timestamp columns for each station in the tracking table.
STATION_TIMES = {
    station: (
        f"gt_{station.replace('_', '')}putm",
        f"gt_{station.replace('_', '')}dotm",
    )
    for station in STATIONS
}


def schema_of(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def column_prefix(name: str) -> str:
    return name.partition("_")[0]


def _schema_from_prefixes(column_names: str) -> StructType:
    return schema_of(
        **{name: _PREFIX_TYPES[column_prefix(name)] for name in column_names.split()}
    )


CONVERSION_SCHEMA = _schema_from_prefixes("""
    c_coilid c_piecename c_historykeytm gt_historykeytm c_palletno i_dcno
    f_fmdelthktarg f_fmdelwidtarg f_fmdelthkave f_fmdelwidave f_coildiainner f_coildiaouter
    b_weightopeflag gt_weighttm f_coilcalwt f_coilactwt i_routingcode
    c_coilshape c_coilshapereason c_stripsurface c_stripsurfacereason gt_ejecttm
    b_isrejected c_rejectarea c_rejectreasoncode c_rejectreason gt_rejecttm
    b_inspectcomp b_holdmove b_insprequest i_strapnumber
""")

TRACKING_SCHEMA = _schema_from_prefixes(f"""
    c_coilid c_piecename c_historykeytm gt_historykeytm c_slabid c_lineid
    i_fceno i_dcno i_reheattime i_r1passno gt_fceextracttm
    {" ".join(column for pair in STATION_TIMES.values() for column in pair)}
""")

PLANS_SCHEMA = _schema_from_prefixes("""
    c_coilid c_piecename c_historykeytm gt_historykeytm c_slabid b_errordata gt_expiretm
    c_gradename f_slabthkcold f_slablencold f_slabwidcold f_slabwt
    f_rmdelthktarg f_rmdeltemptarg f_rmdeltemptolpos f_rmdeltemptolneg f_fmenttemptarg
    b_recharged f_fmdelthktarg f_fmdelwidtarg c_producttype i_routingcode c_plancoilid
""")

PRODUCT_TOLERANCES_SCHEMA = schema_of(
    product_type=TEXT, thickness_percent=NUMBER, width_under=NUMBER, width_over=NUMBER
)

ROSTER_SCHEMA = _schema_from_prefixes("""
    c_shiftcode gt_starttime gt_endtime i_shiftno c_groupname c_locstarttime c_locendtime
""")

ROSTER_EXTRACTS_SCHEMA = StructType([StructField("extracted_at", TIME), *ROSTER_SCHEMA])

SIGNALS_SCHEMA = schema_of(
    device_id=TEXT, signal_id=TEXT, event_timestamp=TIME, value=NUMBER, batch_id=LONG
)

SIGNAL_CATALOG_SCHEMA = schema_of(
    device_id=TEXT,
    signal_id=TEXT,
    unit=TEXT,
    line_id=TEXT,
    station=TEXT,
    low_limit=NUMBER,
    high_limit=NUMBER,
)

LAKE_FILES_SCHEMA = schema_of(
    source_file=TEXT,
    file_size=LONG,
    file_modified_at=TIME,
    file_hash=TEXT,
    batch_id=LONG,
)

MANIFEST_SCHEMA = schema_of(
    source_file=TEXT,
    file_size=LONG,
    file_modified_at=TIME,
    file_hash=TEXT,
    detected_at=TIME,
    started_at=TIME,
    loaded_at=TIME,
    batch_id=LONG,
    status=TEXT,
    row_count=LONG,
    error_message=TEXT,
)
