"""Tests for disk usage when writing and comparing large reports. All test data is synthetic."""

import random

import pytest

from doublebill.cli import main
from doublebill.operators.histories import user_histories
from doublebill.operators.pairs import pair_histories
from doublebill.plans import report
from doublebill.sources.tables import save_histories
from tests.helpers import (
    make_histories_df,
    rows,
    get_shuffle_metric,
    read_gzip_output,
    write_logs,
)


def test_report_from_histories_does_not_shuffle_pair_rows(spark, tmp_path, monkeypatch):
    history = " ".join(f"{10_000_000 + n}:{n % 9}" for n in range(300))
    captured_dfs = []
    save_histories(make_histories_df(spark, ann=history), f"{tmp_path}/histories")
    monkeypatch.setattr(
        report, "write_lines", lambda lines, *_, **__: captured_dfs.append(lines)
    )
    report.report_from_histories(spark, f"{tmp_path}/histories", f"{tmp_path}/report")
    assert get_shuffle_metric(captured_dfs[0], "dataSize") < 3 * (300 * 299 // 2)


def test_gzip_report_decompresses_to_expected_output(spark, tmp_path):
    logs = write_logs(tmp_path / "logs", log="U::A::1\nU::B::2\nU::C::3")
    lines = ["(B,C)\t[(U,2,3)]", "(A,C)\t[(U,1,3)]", "(A,B)\t[(U,1,2)]"]
    main(["report", logs, f"{tmp_path}/out", "--gzip"], spark)
    assert read_gzip_output(tmp_path / "out/report") == "".join(
        f"{line}\n" for line in lines
    )
    assert rows(report.read_report(spark, f"{tmp_path}/out/report")) == list(
        enumerate(lines, 1)
    )


def test_compare_reports_shuffles_under_twelve_bytes_per_line(spark, tmp_path):
    lines = [
        f"({1000 + n // 100},{2000 + n % 100})\t[({n},1,2)]\n" for n in range(10_000)
    ]
    reports_dir = write_logs(tmp_path, old="".join(lines[1:]), new="".join(lines))
    diff_df = report.compare_reports(spark, f"{reports_dir}/old", f"{reports_dir}/new")
    assert get_shuffle_metric(diff_df, "dataSize") < 12 * 2 * len(lines)
    assert rows(diff_df) == [("(1000,2000)", "added", 0, 1)]
