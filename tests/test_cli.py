"""The command-line entry runs a job and writes its result."""

import os
import tempfile

from clickhaven.__main__ import main


def test_cli_writes_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["plans.orders:orders_by_pay_type", sf001, "--output", out])
    assert spark.read.parquet(out).count() > 0
