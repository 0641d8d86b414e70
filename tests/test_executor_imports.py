"""Functions shipped to Python workers run where this package cannot be imported."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    from epitally.plans import estimates, timeseries
    d = {tables!r}
    assert timeseries.absorb_negative_corrections(spark, d).count() > 0
    assert estimates.sample_reports_per_country(spark, d, fraction=0.5).count() > 0
    print("worker-side functions ran")
    spark.stop()
    """
)


def test_worker_functions_need_no_package(data_root):
    work = tempfile.mkdtemp(prefix="run-")
    script = os.path.join(work, "probe.py")
    with open(script, "w") as fh:
        fh.write(SCRIPT.format(repo=REPO, tables=f"{data_root}/sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, script], cwd=work, env=env, capture_output=True, text=True, timeout=600
    )
    assert "worker-side functions ran" in done.stdout, done.stderr[-3000:]
