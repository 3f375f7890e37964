"""The command line lists every job and runs one."""
from __future__ import annotations

from deliverylens.__main__ import job_table, main


def test_lists_the_jobs(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "seller_scorecard" in out and "yearly_performance" in out
    assert all(doc for doc in (fn.__doc__ for fn in job_table().values()))


def test_runs_and_writes_a_job(spark, small_dir, tmp_path):
    main(["run", "state_pareto", "--data", small_dir, "--out", str(tmp_path / "out"), "--format", "json"])
    assert spark.read.json(str(tmp_path / "out")).count() == 1


def test_imports_csv_exports_then_runs_on_them(spark, small_dir, tmp_path):
    from helpers import RAW_TABLES
    from deliverylens import jobs
    from deliverylens.sources.csv_files import write_csv
    from deliverylens.sources.raw import read_table
    from helpers import assert_same_rows

    args = []
    for t in RAW_TABLES:
        write_csv(read_table(spark, small_dir, t), str(tmp_path / "exports" / t))
        args += ["--table", f"{t}={tmp_path / 'exports' / t}"]
    main(["import-csv", "--out", str(tmp_path / "tables"), *args])
    for t in RAW_TABLES:
        assert_same_rows(read_table(spark, str(tmp_path / "tables"), t).collect(), read_table(spark, small_dir, t).collect())
    got = jobs.yearly_performance(spark, str(tmp_path / "tables")).collect()
    assert_same_rows(got, jobs.yearly_performance(spark, small_dir).collect())


def test_partition_settings_follow_the_input_size(spark, small_dir):
    from deliverylens import settings

    size = settings.input_bytes(spark, small_dir)
    assert size > 0
    small = settings.recommended_conf(size)
    big = settings.recommended_conf(100 * (1 << 40))
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) * settings.SHUFFLE_EXPANSION // (128 << 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    main(["run", "state_pareto", "--data", small_dir, "--size-to-input", "--show", "1"])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    spark.conf.set("spark.sql.shuffle.partitions", before)
