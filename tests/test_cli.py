import pytest

from millspark import cli
from millspark.sources.schemas import SIGNALS_SCHEMA
from millspark.streaming.signal_intake import cleaned_lake
from tests.rows import at, to_multiset, make_reading, write_file, write_plant
from tests.small_mill import TABLES
from tests.stated_jobs import REFERENCE_SQL_BY_JOB


def test_discovers_all_jobs_and_prints_help(capsys):
    assert set(REFERENCE_SQL_BY_JOB) <= set(cli.find_jobs().values())
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "hourly_production" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, tmp_path, target):
    period_args = ["--start", "2024-01-01T17:00+09:00", "--end", "2024-01-01 11:00"]
    source = write_plant(tmp_path, **TABLES)
    assert (
        cli.main(["hourly_trend", "--source", source, "--output", target, *period_args])
        == 0
    )
    counts = to_multiset(spark.read.parquet(target), "hour", "coil_count")
    assert counts == to_multiset([(at("08:00"), 2), (at("09:00"), 1), (at("10:00"), 0)])


def test_strict_mode_exits_with_error_on_failed_quality_checks(spark, tmp_path):
    source = write_plant(tmp_path, **TABLES)
    assert cli.main(["quality_report", "--source", source, "--strict"]) == 1


def test_streaming_job_processes_available_data_and_exits(spark, tmp_path, target):
    input_dir = write_file(
        tmp_path / "in" / "a.parquet",
        SIGNALS_SCHEMA,
        [make_reading(at("10:00"), 1)] * 2,
    ).parent
    options = ["--signals", str(input_dir), "--target", target, "--max-files", "5"]
    assert cli.main(["start_reading_deduplication", *options]) == 0
    assert cleaned_lake(spark, target).read().count() == 1
