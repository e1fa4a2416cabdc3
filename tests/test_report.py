"""End-to-end tests of the job from log files to the text report. All test data is synthetic."""

import pytest
from pyspark.errors import PySparkException

from doublebill import (
    OnMalformed,
    pair_histories,
    pair_ratings,
    read_report,
    report_ratings,
    run_report,
    write_report,
)
from doublebill.cli import main
from doublebill.plans.report import (
    compare_reports,
    export_histories,
    import_report,
    report_from_histories,
)
from doublebill.sources.tables import load_histories, save_histories
from tests.helpers import (
    make_histories_df,
    make_ratings_df,
    rows,
    read_text_output,
    parse_rating_tuples,
    write_logs,
)

# Sample input with five users and three movies, and its exact expected report.
SAMPLE_RATINGS = {
    "U1": "M1:2",
    "U2": "M2:3 M3:1",
    "U3": "M1:4",
    "U4": "M2:5",
    "U5": "M2:3 M1:1 M3:3",
}
SAMPLE_LOG = "\n".join(
    f"{u}::{m}::{r}::11111111" for u, m, r in parse_rating_tuples(**SAMPLE_RATINGS)
)
SAMPLE_REPORT = (
    "(M2,M3)\t[(U2,3,1),(U5,3,3)]\n(M1,M3)\t[(U5,1,3)]\n(M1,M2)\t[(U5,1,3)]\n"
)


def test_report_command_writes_expected_output(spark, tmp_path):
    main(
        ["report", write_logs(tmp_path / "logs", sample=SAMPLE_LOG), f"{tmp_path}/out"],
        spark,
    )
    assert read_text_output(tmp_path / "out/report") == SAMPLE_REPORT
    assert load_histories(spark, f"{tmp_path}/out/histories").count() == len(
        SAMPLE_RATINGS
    )


def test_rerun_overwrites_output_and_preserves_unrelated_files(spark, tmp_path, caplog):
    logs = write_logs(tmp_path / "logs", good="U::A::1\nU::B::2", bad="U::A::9\noops")
    output = write_logs(tmp_path / "out", notes="keep me")
    write_logs(tmp_path / "out/report", **{"part-99999": "left by a stopped run"})

    run_report(spark, logs, output)
    assert read_text_output(f"{output}/report") == "(A,B)\t[(U,1,2)]\n"
    assert "Refused for malformed lines: bad" in caplog.text

    run_report(spark, logs, output, OnMalformed.SKIP_LINE)
    assert read_text_output(f"{output}/report") == "(A,B)\t[(U,9,2)]\n"
    assert rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("bad", "oops", "short")
    ]
    assert (tmp_path / "out/notes").read_text() == "keep me"


def test_fail_mode_raises_and_writes_only_quarantine(spark, tmp_path):
    logs = write_logs(tmp_path / "logs", sample=f"{SAMPLE_LOG}\nU9::M1::3.5")
    with pytest.raises(
        PySparkException, match="Malformed line .* in sample: U9::M1::3.5"
    ):
        run_report(spark, logs, f"{tmp_path}/out", OnMalformed.FAIL)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["quarantine"]


@pytest.mark.parametrize("log", ["", "U::A::1\nU::A::2\nV::B::1", "only a header"])
def test_input_without_pairs_produces_empty_report(spark, tmp_path, log):
    run_report(spark, write_logs(tmp_path / "logs", log=log), f"{tmp_path}/out")
    assert read_text_output(tmp_path / "out/report") == ""
    assert read_report(spark, f"{tmp_path}/out/report").isEmpty()


@pytest.mark.parametrize(
    ("logs", "output"),
    [
        ("data/logs", "data/logs"),
        ("data/logs/sample", "data"),
        ("d*/logs/s*", "data/logs/"),
        ("data/logs", "data/other/.."),
        ("data/logs", "link"),
        ("data/logs", "data/logs/out"),
    ],
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, logs, output):
    write_logs(tmp_path / "data/logs", sample=SAMPLE_LOG)
    (tmp_path / "link").symlink_to(tmp_path / "data")
    with pytest.raises(ValueError, match="overlaps the input"):
        run_report(spark, f"{tmp_path}/{logs}", f"file:{tmp_path}/{output}")
    assert read_text_output(tmp_path / "data/logs") == SAMPLE_LOG


def test_report_is_sorted_descending_across_part_files(spark, tmp_path):
    movies = [str(n) for n in range(40)]
    histories = make_histories_df(spark, u=" ".join(f"{movie}:1" for movie in movies))
    write_report(pair_histories(histories), f"{tmp_path}/report")
    pairs = sorted(((a, b) for a in movies for b in movies if a < b), reverse=True)
    expected = [f"({a},{b})\t[(u,1,1)]" for a, b in pairs]
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    assert read_text_output(tmp_path / "report").splitlines() == expected
    assert rows(read_report(spark, f"{tmp_path}/report")) == list(
        enumerate(expected, start=1)
    )


def test_sinks_do_not_overwrite_by_default(spark, tmp_path):
    existing_dir = write_logs(tmp_path / "existing", earlier="result")
    histories = make_histories_df(spark, **SAMPLE_RATINGS)
    with pytest.raises(PySparkException, match="already exists"):
        save_histories(histories, existing_dir)
    with pytest.raises(PySparkException, match="already exists"):
        write_report(pair_histories(histories), existing_dir)
    assert read_text_output(existing_dir) == "result"


@pytest.mark.parametrize("target", ["home", "home/notes"])
def test_overwrite_rejects_files_not_written_by_a_job(spark, tmp_path, target):
    home_dir = write_logs(tmp_path / "home", notes="keep me")
    with pytest.raises(ValueError, match="no job wrote"):
        save_histories(
            make_histories_df(spark, **SAMPLE_RATINGS),
            f"{tmp_path}/{target}",
            "overwrite",
        )
    assert read_text_output(home_dir) == "keep me"


def test_import_quarantines_ambiguous_lines_and_overwrites_previous_import(
    spark, tmp_path
):
    # Synthetic lines, deliberately malformed.
    invalid_lines = [
        "(A,B,C)\t[(u,1,2)]",
        "(A,B)\t[(u\t,1,2)]",
        "(A,B)\t[(u),(v,1,2)]",
        "(A,B)\t[(1,2)]",
    ]
    invalid_lines += ["(A,B)\t[(u,1,2147483648)]", "(A,B)\t[(u, 1,2)]", "(A,B)\t[]", ""]
    valid_line = "(,B))\t[(a,(b),-1,2),(,3,4),(,3,4)]"
    for text in (SAMPLE_REPORT, "\n".join([*invalid_lines, valid_line])):
        imported_df = import_report(
            spark, write_logs(tmp_path / "report", part=text), f"{tmp_path}/out"
        )
    assert rows(imported_df) == [("", "B)", [("a,(b)", -1, 2), ("", 3, 4), ("", 3, 4)])]
    assert rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == sorted(
        zip(invalid_lines)
    )


def test_every_rejected_file_is_recorded_in_quarantine(spark, tmp_path, caplog):
    logs = write_logs(tmp_path / "logs", **{f"log{n}": "oops" for n in range(120)})
    main(["histories", logs, f"{tmp_path}/histories"], spark)
    assert f"{tmp_path}/histories_quarantine" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/histories_quarantine").count() == 120


def test_sampled_range_partitioning_balances_part_files(spark, tmp_path):
    users = {
        f"u{n}": " ".join(f"m{m}:1" for m in range(n, 9 * n)) for n in range(1, 12)
    }
    save_histories(make_histories_df(spark, **users), f"{tmp_path}/histories")
    report_from_histories(spark, f"{tmp_path}/histories", f"{tmp_path}/report")
    entry_counts = [
        part.read_text().count("(u") for part in (tmp_path / "report").glob("part-*")
    ]
    assert len(entry_counts) == 8 and max(entry_counts) < 1.5 * min(entry_counts)


def test_report_ratings_computes_pairs_once_and_balances_part_files(
    spark, tmp_path, monkeypatch
):
    users = {
        f"u{n}": " ".join(f"m{m}:{m % 7}" for m in range(n, 9 * n))
        for n in range(1, 12)
    }
    users |= {f"v{n}": f"m{n % 90}:1 m{n % 90}:2 x{n}:3" for n in range(3000)}
    ratings = make_ratings_df(spark, **users).checkpoint()
    pair_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            pair_counter.add(len(batch))
            yield batch

    pairs = pair_ratings(ratings)
    instrumented_pairs = pairs.mapInArrow(count_rows, pairs.schema)
    monkeypatch.setattr(
        "doublebill.plans.report.pair_ratings", lambda _: instrumented_pairs
    )
    report_ratings(ratings, f"{tmp_path}/report")
    assert pair_counter.value == pairs.count()

    write_report(pairs, f"{tmp_path}/from_pairs")
    assert read_text_output(tmp_path / "report") == read_text_output(
        tmp_path / "from_pairs"
    )
    parts = [part.read_text() for part in (tmp_path / "report").glob("part-*")]
    entry_counts = [part.count("(u") + part.count("(v") for part in parts]
    assert len(entry_counts) == 8 and max(entry_counts) < 1.5 * sum(entry_counts) / 8


@pytest.mark.parametrize(
    "users, report", [(SAMPLE_RATINGS, SAMPLE_REPORT), ({"U": "A:1"}, ""), ({}, "")]
)
def test_report_ratings_writes_expected_output_for_small_inputs(
    spark, tmp_path, users, report
):
    report_ratings(make_ratings_df(spark, **users).checkpoint(), f"{tmp_path}/report")
    assert read_text_output(tmp_path / "report") == report


def test_compare_reports_ignores_rater_order(spark, tmp_path):
    old_report = (
        "(A,B)\t[(v,1,2),(u,3,4)]\n(A,C)\t[(u,1,1),(u,1,1)]\n(B,C)\t[(u,1,1)]\n"
    )
    new_report = "(A,B)\t[(u,3,4),(v,1,2)]\n(A,C)\t[(u,1,1)]\n(C,D)\t[(u,1,1)]\n"
    reports_dir = write_logs(tmp_path, old=old_report, new=new_report)
    assert rows(compare_reports(spark, f"{reports_dir}/old", f"{reports_dir}/new")) == [
        ("(A,C)", "changed", 2, 1),
        ("(B,C)", "removed", 1, 0),
        ("(C,D)", "added", 0, 1),
    ]


def test_report_and_export_do_not_modify_histories(spark, tmp_path):
    histories_dir = tmp_path / "histories"
    save_histories(make_histories_df(spark, **SAMPLE_RATINGS), str(histories_dir))
    original_contents = {path: path.read_bytes() for path in histories_dir.iterdir()}
    report_from_histories(spark, str(histories_dir), f"{tmp_path}/report")
    export_histories(spark, str(histories_dir), f"{tmp_path}/text")
    assert read_text_output(tmp_path / "report") == SAMPLE_REPORT
    assert "U5\t M2,3 M1,1 M3,3\n" in read_text_output(tmp_path / "text")
    assert {
        path: path.read_bytes() for path in histories_dir.iterdir()
    } == original_contents


def test_validate_command_reports_file_name_and_line_number(spark, tmp_path, capsys):
    logs = write_logs(tmp_path, good=SAMPLE_LOG)
    main(["validate", logs], spark)
    write_logs(tmp_path, broken=f"{SAMPLE_LOG}\noops\nU::M::1")
    with pytest.raises(SystemExit, match="malformed lines: 1"):
        main(["validate", logs], spark)
    assert "|broken|10|1|0|0|9|false|" in capsys.readouterr().out.replace(" ", "")
