from dataclasses import replace

import pytest

from metrolake.contracts import AIR_QUALITY, TAXI_TRIPS, TAXI_ZONES
from metrolake.operators.transforms import AIR_QUALITY_RAW_COLUMNS
from metrolake.plans import corrections, ingest
from metrolake.sources.lake import Lake, table_exists


def air_quality_lake(spark, scratch, readings):
    """A lake with these (site, measurement, date of the last change) readings of one hour."""
    fixed = {"state_code": "36", "county_code": "061", "parameter_code": "88101", "poc": "1", "date_local": "2024-05-01",
             "time_local": "10:00", "parameter_name": "PM2.5"}
    rows = [tuple({**fixed, "site_num": site, "sample_measurement": value, "date_of_last_change": changed}.get(c)
                  for c in AIR_QUALITY_RAW_COLUMNS) for site, value, changed in readings]
    schema = ", ".join(f"{c} string" for c in AIR_QUALITY_RAW_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/air_quality.parquet")
    lake = Lake(f"{scratch}/lake")
    ingest.ingest_dataset(spark, AIR_QUALITY, scratch, lake)
    return lake


def test_restores_one_copy_of_the_latest_version(spark, scratch):
    lake = air_quality_lake(spark, scratch, [
        ("1", "5.0", None),
        ("2", "6.0", "2024-06-01"), ("2", "6.0", "2024-06-01"), ("2", "6.0", "2024-06-01"),
        ("3", "7.0", "2024-06-01"), ("3", "7.5", "2024-07-01"),
        ("4", "8.0", "2024-06-01"), ("4", "8.5", "2024-06-01"),
        ("5", "9.0", "soon"), ("5", "9.5", "2001-01-01"),
        ("6", None, None), ("6", None, None),
        (None, "1.0", None), (None, "1.0", None)])
    assert corrections.restore_repeated(spark, lake, AIR_QUALITY) == ("air_quality", 11, 4, 5, 9)
    silver = ingest.silver_table(spark, lake, AIR_QUALITY)
    assert {(r.site_num, r.sample_measurement) for r in silver.collect()} == {("1", 5.0), ("2", 6.0), ("3", 7.5), ("5", 9.5), ("6", None)}
    left = ingest.rejected_table(spark, lake, AIR_QUALITY).groupBy("site_num").count().collect()
    assert {r.site_num: r["count"] for r in left} == {"2": 2, "3": 1, "4": 2, "5": 1, "6": 1, None: 2}
    assert corrections.restore_repeated(spark, lake, AIR_QUALITY)[2:] == (0, 5, 9)


def test_restoring_joins_only_silver_rows_that_may_hold_a_restored_key(spark, scratch):
    lake = air_quality_lake(spark, scratch, [("1", "5.0", None), ("2", "6.0", None), ("2", "6.0", None), ("3", "7.0", None)])
    looked_up = []

    def counted(*given):
        parts = ingest.by_code(*given)
        looked_up.extend(part.count() for part in parts)
        return parts

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corrections, "by_code", counted)
        assert corrections.restore_repeated(spark, lake, AIR_QUALITY) == ("air_quality", 2, 1, 3, 1)
    assert looked_up == [0, 2]


def test_deliveries_with_other_columns_are_one_dataset(spark, scratch):
    spark.sql("select '1' LocationID, 'A' Borough, 'x' Zone, 'y' service_zone").write.parquet(f"{scratch}/zones-1.parquet")
    spark.sql("select 'B' borough, 2L LocationID, 'x' Zone, 'y' service_zone, 'new' area").write.parquet(f"{scratch}/zones-2.parquet")
    lake, contract = Lake(f"{scratch}/lake"), replace(TAXI_ZONES, source="zones-*.parquet")
    assert ingest.ingest_dataset(spark, contract, scratch, lake)["valid_records"] == 2
    rows = ingest.silver_table(spark, lake, contract).orderBy("location_id").collect()
    assert [tuple(r) for r in rows] == [(1, "A", "x", "y", None), (2, "B", "x", "y", "new")]


def test_one_delivery_without_a_required_column_stops_all(spark, scratch):
    spark.sql("select '1' LocationID, 'A' Borough, 'x' Zone, 'y' service_zone").write.parquet(f"{scratch}/zones-1.parquet")
    spark.sql("select '2' LocationID, 'B' Borough, 'x' Zone").write.parquet(f"{scratch}/zones-2.parquet")
    lake = Lake(f"{scratch}/lake")
    with pytest.raises(ValueError, match="service_zone"):
        ingest.ingest_dataset(spark, replace(TAXI_ZONES, source="zones-*.parquet"), scratch, lake)
    assert not table_exists(spark, lake.bronze("taxi_zones"))
