"""Tests for the command-line interface."""

import json

import pytest

from hfc_analytics.catalog import JOBS
from hfc_analytics.cli import build_parser, main
from hfc_analytics.schemas import NODE_MAP, READINGS, STATUS
from tests.support import assert_rows_equal, jan, make_source, make_reading


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for args in [[], *([job] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert capsys.readouterr().out.count("usage:") == len(JOBS) + 1


def test_options_and_rule_overrides_are_passed_to_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hfc_analytics.cli.build_session", lambda: spark)
    source = make_source(
        tmp_path / "source",
        {
            READINGS: [make_reading("a", ptime=jan(9), cer_max=0.2)],
            STATUS: [(jan(9), "c", "a", 96, 0)],
            NODE_MAP: [("c", "us1", "n")],
        },
    )
    options = [
        "--last-day",
        "2024-01-09",
        "--warning-cer",
        "0.1",
        "--resume",
        "--save",
        f"{tmp_path}/result",
    ]
    main(["node_health_backfill", "--source", source, *options])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result").select("ptime", "warning"),
        [(jan(9), 1)],
    )
