"""The command-line entry lists runnable jobs and runs one."""

from __future__ import annotations

import os
import tempfile

from tarmac import __main__ as cli


def test_lists_only_jobs_of_a_tables_folder():
    jobs = cli.jobs()
    assert "enrich_irops_events" in jobs and "disruption_flow_end_to_end" in jobs
    assert "ingest" not in jobs and "write_enriched_table" not in jobs


def test_runs_a_job_into_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "status")
    assert cli.main(["flight_latest_status", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
