"""The submittable jobs run from their command lines and write new tables."""

from __future__ import annotations

import os

import pytest

from retarget.config import load_table
from retarget.plans import incremental
from tests.conftest import data_dir


def _t(name: str) -> str:
    return os.path.join(data_dir("sf0.001"), f"{name}.parquet")


SIZED = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes"]


def test_job_command_lines(spark, scratch_dir):
    saved = {k: spark.conf.get(k) for k in SIZED}
    try:
        _run_jobs(spark, scratch_dir)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def _run_jobs(spark, scratch_dir):
    from retarget.plans import batch_job, dimension_jobs, incremental, maintenance
    out = os.path.join(scratch_dir, "jobs")
    batch_job.main(["--activity", _t("activity"), "--stored", _t("stored_searches"), "--out", f"{out}/batch"])
    incremental.main(["lists", "--lists", _t("search_lists"), "--activity", _t("activity"), "--out", f"{out}/lists"])
    maintenance.main(["retract", "--stored", _t("stored_searches"), "--activity", _t("activity"),
                      "--out", f"{out}/retracted"])
    maintenance.main(["delete", "--stored", _t("stored_searches"), "--deletions", _t("deletions"),
                      "--out", f"{out}/deleted"])
    maintenance.main(["compact", "--stored", _t("stored_searches"), "--out", f"{out}/compacted"])
    dimension_jobs.main(["users", "--lines", _t("name_lines"), "--blocklist", _t("blocklist"),
                         "--out", f"{out}/users"])
    dimension_jobs.main(["legacy", "--lines", _t("legacy_lines"), "--out", f"{out}/legacy"])
    lines = spark.createDataFrame([("2026-03-01 10:00:00,ann,1,1110,1,search",), ("2026-03-01 11:00:00,ann,1,2220,2,search",),
                                   ("2026-03-01 12:00:00,ann,1,2220,2,buy",), ("broken",)], "value string")
    lines.write.text(f"{out}/lines")
    stored = spark.read.parquet(_t("stored_searches")).select("user_id", "category_id", "event_time").distinct().count()
    for form in ("csv", "archive"):
        args = ["--format", form, "--activity", f"{out}/lines", "--stored", _t("stored_searches"), "--out", f"{out}/{form}"]
        batch_job.main(args)
        assert spark.read.parquet(f"{out}/{form}/searches").count() == stored + 1
        assert [r.value for r in spark.read.text(f"{out}/{form}/rejects").collect()] == ["broken"]
        with pytest.raises(FileExistsError):
            batch_job.main(args)
    for table in ("batch/searches", "batch/purchase_counts", "lists", "retracted", "deleted", "compacted",
                  "users", "legacy"):
        assert spark.read.parquet(f"{out}/{table}").count() > 0, table


def test_refresh_resumes_after_the_last_committed_group(spark, scratch_dir, monkeypatch):
    root, out = data_dir("sf0.001"), os.path.join(scratch_dir, "resumed")
    stored, activity = (load_table(spark, root, name) for name in ("stored_searches", "activity"))
    written = []

    def stop_in_second_group(base, rows, pending, folder, write=incremental._write_versions):
        if written:
            raise RuntimeError("stopped")
        written.extend(pending)
        write(base, rows, pending, folder)

    with monkeypatch.context() as m:
        m.setattr(incremental, "_write_versions", stop_in_second_group)
        with pytest.raises(RuntimeError):
            incremental.refresh_by_batch(spark, stored, activity, out, group=14)
    assert len([d for d in os.listdir(out) if d.startswith("version=")]) == len(written) == 14
    resumed = spark.read.parquet(incremental.refresh_by_batch(spark, stored, activity, out, group=14))
    whole = spark.read.parquet(incremental.refresh_by_batch(spark, stored, activity, out + "-whole", group=28))
    assert resumed.count() > 0
    assert resumed.exceptAll(whole).isEmpty() and whole.exceptAll(resumed).isEmpty()
