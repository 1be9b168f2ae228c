import os

from tessera.__main__ import _jobs, main


def test_every_job_is_listed():
    jobs = _jobs()
    for name in ("customer_spend", "shop_load", "validate_database", "ticket_sales_stream",
                 "ticketing_reseed", "shop_normalize"):
        assert name in jobs


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = os.path.join(tmp_path, "spend")
    assert main(["run", "customer_spend", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
