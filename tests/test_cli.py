"""The command line writes a job's result and leaves an existing output alone by default."""

import pytest

from tickflow.__main__ import main


def test_command_line_writes_and_refuses_to_clobber(spark, small, tmp_path):
    out = str(tmp_path / "gaps")
    main(["batch.hourly_gap_report", small, out])
    first = spark.read.parquet(out).count()
    assert first > 0
    with pytest.raises(Exception):
        main(["batch.hourly_gap_report", small, out])
    main(["batch.hourly_gap_report", small, out, "--mode", "overwrite"])
    assert spark.read.parquet(out).count() == first
