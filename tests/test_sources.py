"""CSV inputs, SQL views over the lake, join strategies and partition selection."""

from pathlib import Path

import pytest
from metrolake.plans import ingest as I
from metrolake.plans import jobs
from metrolake.sources.lake import (Lake, current_folders, earlier_versions,
                                    storage_profile, write_table)
from metrolake.sources.raw import load_raw


def test_unknown_format_is_an_error(spark):
    with pytest.raises(ValueError):
        load_raw(spark, "/nowhere", "orc")


def test_sql_views_over_the_lake(spark, sf001):
    names = I.register_views(spark, jobs.ingested_lake(spark, sf001))
    assert "integrated_taxi_trips" in names and "silver_taxi_zones" in names
    n = spark.sql("SELECT count(*) FROM integrated_taxi_trips").first()[0]
    assert n == jobs.gold(spark, sf001).count()


def test_storage_profile_counts_only_data_files(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, 2024), (2, 2024), (3, 2025)], "v int, y int")
    write_table(df, path, ("y",))
    write_table(df, path, ("y",))  # the first version no longer counts
    assert len(earlier_versions(spark, path)) == 1
    folder = Path(*current_folders(spark, path))
    (folder / "y=2024" / ".hidden").write_text("x")
    (folder / "y=2024" / "_notes").write_text("x")
    data_files = [p for p in folder.rglob("*.parquet") if not p.name.startswith(".")]
    row = storage_profile(spark, {"t": path}).first()
    assert row.file_count == len(data_files)
    assert row.total_bytes == sum(p.stat().st_size for p in data_files)


def test_zone_id_must_be_a_whole_number(spark):
    from metrolake.operators.transforms import transform_taxi_zones
    df = spark.createDataFrame([(" 12 ",), ("1.5",), ("x",), ("+7",)], "location_id string")
    got = [r.location_id for r in transform_taxi_zones(df).collect()]
    assert got == [12, None, None, 7]


def test_trusting_a_finished_lake_skips_the_input_listing(spark, sf001, monkeypatch):
    jobs.ingested_lake(spark, sf001)  # make sure it is built
    listed = []
    real = jobs.input_fingerprint
    monkeypatch.setattr(jobs, "input_fingerprint", lambda *a: listed.append(a) or real(*a))
    spark.conf.set(jobs.CHECK_INPUTS_SETTING, "false")
    try:
        jobs.ingested_lake(spark, sf001)
        assert not listed
    finally:
        spark.conf.unset(jobs.CHECK_INPUTS_SETTING)
    jobs.ingested_lake(spark, sf001)
    assert listed


def test_concurrent_jobs_share_one_build(spark, sf0001):
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=3) as pool:
        counts = list(pool.map(lambda _: jobs.join_coverage_audit(spark, sf0001).first(), range(3)))
    assert len({tuple(c) for c in counts}) == 1
