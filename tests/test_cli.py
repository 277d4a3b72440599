"""End-to-end CLI tests, from arguments to stored results. The truncated line is synthetic test data."""

from __future__ import annotations

import pytest

from findspot import cli
from findspot.schemas import RADIUS_SEARCH
from findspot.sources.store import Store
from tests.support import assert_rows_equal, make_delivery_line, write_parquet


def test_cli_imports_and_searches_catalog(spark, tmp_path, capsys):
    (tmp_path / "records.txt").write_text(
        "\n".join([make_delivery_line(id=7, lat=-10), make_delivery_line(id=8), "cut"])
    )
    catalog = f"{tmp_path}/catalog"
    output_dir = f"{tmp_path}/found"
    cli.main(
        [
            "import-catalog",
            f"{tmp_path}/records.txt",
            catalog,
            "--on-error",
            "quarantine",
        ]
    )
    assert "stored: 2\nrejected: 1\nlocation: 10.5,-20.25" in capsys.readouterr().out

    cli.main(
        [
            "--output",
            output_dir,
            "search-catalog",
            catalog,
            "--center",
            "-10, -20",
            "--distance-km",
            "50",
        ]
    )
    assert_rows_equal(spark.read.parquet(output_dir).select("id"), [(7,)])
    cli.main(
        [
            "query-catalog",
            catalog,
            "--statement",
            "SELECT sum(id) AS total FROM entries",
        ]
    )
    assert "15" in capsys.readouterr().out


def test_options_are_parsed_using_job_parameter_types():
    args = cli.build_parser().parse_args(
        "choose-smoothing catalog --smoothings 1 2.5 --folds 3".split()
    )
    assert (args.smoothings, args.folds) == ([1.0, 2.5], 3)


def test_saved_model_classifies_text_file_stream(spark, tmp_path, capsys):
    rows = [{"recclass": "A", "fall": "Fell"}, {"recclass": "B", "fall": "Found"}]
    catalog = write_parquet(tmp_path / "c.parquet", rows)
    model_dir = f"{tmp_path}/model"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(make_delivery_line(id=5, fall="Found"))
    cli.main(["train-class-model", catalog, model_dir, "--features", "fall"])
    cli.main(
        [
            "run-stream",
            "classify",
            str(input_dir),
            f"{tmp_path}/store",
            "--model",
            model_dir,
        ]
    )
    assert capsys.readouterr().out.split() == ["result:", "2", "result:", "1"]
    assert_rows_equal(
        Store(spark, f"{tmp_path}/store").read("predictions").select("id", "predicted"),
        [(5, "B")],
    )


def test_distance_jobs_apply_cli_options(spark, tmp_path):
    catalog = write_parquet(
        tmp_path / "c.parquet", [{"lat": 0, "lon": 0.1}, {"lat": 0, "lon": 0}]
    )
    radius_search = {"center": {"lat": 0, "lon": 0}, "distance_km": 20}
    requests = write_parquet(tmp_path / "r.parquet", [radius_search], RADIUS_SEARCH)
    cli.main(
        [
            "--output",
            f"{tmp_path}/nearest",
            "find-nearest",
            catalog,
            requests,
            "--count",
            "1",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/nearest"), [(1, 1, 2, 0.0)])
    cli.main(
        ["--output", f"{tmp_path}/density", "measure-density", catalog, "--km", "12"]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/density").select("near_points"), [(1,), (1,)]
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command",
    ["run-query nothing data", "run-stream nothing in out", "run-stream alerts in out"],
)
def test_cli_rejects_unknown_names_and_missing_inputs(command):
    with pytest.raises(ValueError):
        cli.main(command.split())
