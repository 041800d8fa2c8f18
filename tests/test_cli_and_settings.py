"""Command-line runner and session settings helpers."""

import os

from gensight import settings
from gensight.__main__ import main
from tests.conftest import data_dir


def test_cli_writes_the_result(spark, out):
    target = os.path.join(out, "result")
    main(["plans.reports:city_daily_active", "--base", data_dir("sf0.001"), "--result", target])
    assert spark.read.parquet(target).count() > 0


def test_recommended_conf_scales_shuffle_partitions():
    small = settings.recommended_conf()
    big = settings.recommended_conf(100 * 2**40)
    assert small["spark.sql.adaptive.enabled"] == "true" and "spark.sql.shuffle.partitions" not in small
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_fresh_run_dirs_differ(spark):
    a, b = settings.fresh_run_dir(spark, "job"), settings.fresh_run_dir(spark, "job")
    assert a != b and a.startswith(settings.store_root(spark))
