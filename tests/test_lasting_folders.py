"""Jobs that add to a catalog add nothing when they run again on the same tables."""

import os

import pytest

from colscope import jobs
from colscope.session import CATALOG_DIR, kept_folder

JOBS = [
    jobs.refresh_catalog, jobs.column_profile_history, jobs.load_metadata_catalog, jobs.upsert_column_records,
    jobs.stream_catalog_load, jobs.stream_pattern_search, jobs.recent_column_profile, jobs.document_chosen_tables,
]


def stored_rows(spark, folder):
    """Rows of every Parquet table below ``folder`` but for current catalogs, written whole, and outcomes, one per document written."""
    found = {}
    for path, _, names in os.walk(folder):
        if any(n.endswith(".parquet") for n in names) and "/current/" not in path and not path.endswith("/outcomes"):
            found[path] = spark.read.parquet(path).count()
    return found


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_second_run_adds_nothing(spark, small_dir, tmp_path, job):
    assert kept_folder(spark, "x") != kept_folder(spark, "x")
    spark.conf.set(CATALOG_DIR, str(tmp_path))
    try:
        first = sorted(map(str, job(spark, small_dir).collect()))
        before = stored_rows(spark, tmp_path)
        assert first and (before or job is jobs.upsert_column_records)
        assert sorted(map(str, job(spark, small_dir).collect())) == first
        after = stored_rows(spark, tmp_path)
        assert sum(after.values()) == sum(before.values())
    finally:
        spark.conf.unset(CATALOG_DIR)
