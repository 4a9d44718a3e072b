from metrolake.sources.lake import (current_folders, current_version, earlier_versions, first_partition, partition_folder, read_table,
                                    restore_version, update_table, write_table)


def rows(spark, text, columns="id long, y int, m int"):
    return spark.createDataFrame([tuple(map(int, row.split())) for row in text.split(",")], columns)


def test_an_update_keeps_the_other_partitions(spark, scratch):
    path = f"{scratch}/table"
    write_table(rows(spark, "1 2024 1,2 2024 2,3 2023 12"), path, ("y", "m"))
    first, held = current_version(spark, path), read_table(spark, path)
    kept = {f.path: f.modificationTime for f in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).collect()}

    update_table(rows(spark, "4 2024 2,5 2024 3"), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [1, 2, 3, 4, 5]
    assert earlier_versions(spark, path) == []
    update_table(rows(spark, "6 2024 2 9", "id long, y int, m int, added int"), path, [partition_folder(("y", "m"), (2024, 2))])
    table = read_table(spark, path)
    assert table.columns == ["id", "y", "m", "added"]
    assert sorted((r.id, r.added) for r in table.collect()) == [(1, None), (3, None), (5, None), (6, 9)]
    assert [r.id for r in table.where("y = 2023").collect()] == [3]
    assert first_partition(spark, path, ("y", "m")) == (2023, 12) and len(current_folders(spark, path)) == 4

    now = {f.path: f.modificationTime for f in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).collect()}
    assert kept.items() <= now.items() and sorted(r.id for r in held.collect()) == [1, 2, 3]
    restore_version(spark, path, first)
    assert read_table(spark, path).columns == ["id", "y", "m"] and read_table(spark, path).count() == 3


def test_updates_of_a_table_without_partitions_or_rows(spark, scratch):
    path, empty = f"{scratch}/table", f"{scratch}/empty"
    write_table(spark.range(3), path)
    update_table(spark.range(3, 5), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [0, 1, 2, 3, 4]
    write_table(rows(spark, "1 2024 1").limit(0), empty, ("y", "m"))
    assert read_table(spark, empty).count() == 0 and first_partition(spark, empty, ("y", "m")) is None
    update_table(rows(spark, "1 2024 1"), empty)
    assert [tuple(r) for r in read_table(spark, empty).collect()] == [(1, 2024, 1)]
    update_table(rows(spark, "1 2024 1").limit(0), empty, ["y=2024/m=1"])
    assert read_table(spark, empty).columns == ["id", "y", "m"] and read_table(spark, empty).count() == 0
