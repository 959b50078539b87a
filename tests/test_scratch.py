"""Tests for the storage of intermediate tables."""

from __future__ import annotations

from carryover.runtime.scratch import materialize
from carryover.runtime.session import measured_broadcasts


def test_scratch_tables_use_zstd_only_when_file_size_does_not_affect_broadcasts(spark):
    def get_written_codecs() -> set[str]:
        return {
            file.split(".")[-2] for file in materialize(spark.range(100)).inputFiles()
        }

    with measured_broadcasts(spark):
        assert get_written_codecs() == {"zstd"}
    assert get_written_codecs() == {"snappy"}
