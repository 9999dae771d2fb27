"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from gondola.__main__ import available_jobs, main


def test_cli_lists_and_runs(spark, sf0001, scratch, capsys):
    assert "basket_comparison" in available_jobs()
    assert main(["--list"]) == 0
    assert "chain_min_prices" in capsys.readouterr().out
    out = os.path.join(scratch, "cpc")
    assert main(["chain_product_counts", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
