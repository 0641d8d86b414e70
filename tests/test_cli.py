"""The command line runs the chain and the reports through the same functions."""

import os

from epitally.__main__ import main


def test_cli_chain_and_report(spark, data_root, scratch, capsys):
    d = f"{data_root}/sf0.001"
    src = f"{d}/case_reports.parquet"
    assert main(["filter", "--input", src, "--output", f"{scratch}/filtered"]) == 0
    assert main(["compare", "--input", f"{scratch}/filtered", "--output", f"{scratch}/agg"]) == 0
    assert spark.read.parquet(f"{scratch}/agg").columns[:2] == ["year", "month"]
    assert main(["ingest", "--url", "file://" + os.path.abspath(src), "--output", f"{scratch}/raw"]) == 0
    assert spark.read.parquet(f"{scratch}/raw").count() == spark.read.parquet(src).count()
    assert main(["report", "monthly_country_totals", "--tables", d, "--output", f"{scratch}/rep"]) == 0
    assert "wrote" in capsys.readouterr().out
