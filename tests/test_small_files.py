"""Tests for incrementally ingesting many small files without collecting their paths on the driver."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chargelake.errors import MissingInputError
from chargelake.streaming.solar_lake import SolarLakeIngest
from tests.builders import at
from tests.compare import assert_same_rows


def test_ingests_completed_files_from_any_writer_without_checkpointing_paths(
    spark, tmp_path
):
    def write_file(system_id, filename, measures, **options):
        path = (
            tmp_path / f"lake/system_id={system_id}/year=2024/month=3/day=1/{filename}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"measured_at": [at()], "loaded_at": [at(days=1)], **measures}),
            path,
            **options,
        )
        return path

    write_file(1, "a.parquet", {"ac_power_kw": [4.0], "remark": ["extra"]}).with_name(
        "empty.parquet"
    ).touch()
    write_file(
        2, "no_suffix", {"AC_Power_kW": [8.0]}, use_deprecated_int96_timestamps=True
    )
    write_file(3, "a.parquet", {})
    for temp_filename in ("_temporary/a.parquet", ".a.parquet", "a.parquet._COPYING_"):
        write_file(4, temp_filename, {"ac_power_kw": [16.0]})

    job = SolarLakeIngest(spark, str(tmp_path / "store"))
    day = date(2024, 3, 1)
    assert_same_rows(job.ingest(str(tmp_path / "lake")), [(day, day, 3, 3, 0, 3.0)])
    assert_same_rows(
        job.readings.read().select("system_id", "ac_power_kw"),
        [(1, 4.0), (2, 8.0), (3, None)],
    )
    checkpoint_contents = [
        path.read_bytes()
        for path in Path(job.output_dir, "checkpoint").rglob("*")
        if path.is_file()
    ]
    assert checkpoint_contents and not any(
        b"system_id=" in content for content in checkpoint_contents
    )


def test_ingest_fails_when_checkpoint_exists_without_file_listing(spark, tmp_path):
    (tmp_path / "store/checkpoint").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="land twice"):
        SolarLakeIngest(spark, str(tmp_path / "store")).ingest(str(tmp_path))
