"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

import pytest

from pixelmill.__main__ import find_job, main, parse_params
from pixelmill.plans import scores


def test_find_job_and_params():
    assert find_job("scores.discriminator_loss") is scores.discriminator_loss
    with pytest.raises(SystemExit):
        find_job("scores.nothing_here")
    assert parse_params(["n=5", "name=lsun", "flag=true", "size=[64, 64]"]) == \
        {"n": 5, "name": "lsun", "flag": True, "size": [64, 64]}


def test_run_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "out")
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    main(["labelled.class_counts", "--tables", tables, "--out", out, "--param", "num_labeled=50"])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.take <= 5 for r in rows)


def test_bad_arguments_are_refused():
    with pytest.raises(SystemExit):
        parse_params(["no_equals_sign"])
    with pytest.raises(SystemExit):
        find_job("discriminator_loss")
    with pytest.raises(SystemExit):
        find_job("scores._nothing")
