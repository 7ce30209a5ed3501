"""Test that publishing is atomic: after any interruption, results are all old or all new."""

from itertools import count

import pytest
from pyspark.sql.functions import assert_true, col, lit

from remitweave.sources import filesystem, releases
from remitweave.sources.releases import Release, complete_releases, resolve_result_paths
from remitweave.sources.sinks import read_report, write_json, write_table


def rows(spark, status):
    return spark.range(3, numPartitions=2).select(lit(status).alias("status"))


def publish(spark, output_dir, status):
    with Release(spark, output_dir) as release:
        release.json("report", rows(spark, status))
        release.table("quarantine/files", rows(spark, status))
        release.extend("records", rows(spark, status))


def published(spark, output_dir):
    names = ("quarantine/files", "records")
    dfs = [
        spark.read.schema("status string").parquet(
            *resolve_result_paths(spark, output_dir, n)
        )
        for n in names
    ]
    dfs.insert(0, read_report(spark, f"{output_dir}/report"))
    return ["".join(sorted(row.status for row in df.collect())) for df in dfs]


@pytest.mark.parametrize("write", [write_table, write_json])
def test_failed_write_leaves_existing_files_unchanged(spark, tmp_path, write):
    def snapshot_files():
        return {
            file.name: file.read_bytes() for file in (tmp_path / "result").iterdir()
        }

    write(spark.range(5), str(tmp_path / "result"))
    before = snapshot_files()
    failing_df = spark.range(9000).select(
        assert_true(col("id") < 8999, "stopped on purpose")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        write(
            failing_df.select(failing_df[0].cast("string").alias("id")),
            str(tmp_path / "result"),
        )
    assert snapshot_files() == before


def test_publish_is_atomic_when_interrupted_before_marker_or_between_renames(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def rename_then_interrupt(*args):
        filesystem.rename(*args)
        interrupt()

    output_dir = str(tmp_path / "out 100%")
    publish(spark, output_dir, "a")
    for step, status in (("create_marker", "x"), ("rename", "b")):
        assert published(spark, output_dir) == ["aaa"] * 3
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(releases, step, interrupt)
            publish(spark, output_dir, status)

    monkeypatch.setattr(releases, "rename", rename_then_interrupt)
    for rename_count in count():
        assert published(spark, output_dir) == ["bbb", "bbb", "aaabbb"]
        try:
            complete_releases(spark, output_dir)
        except InterruptedError:
            continue
        break
    assert rename_count == 7 and resolve_result_paths(spark, output_dir, "records") == [
        f"{output_dir}/records"
    ]
    old_report_df = spark.read.json(f"{output_dir}/_releases/*/old/report")
    assert [row.status for row in old_report_df.collect()] == ["a"] * 3
