"""End-to-end CLI tests, from CSV ingestion to forecasts."""

import pytest

from quartercast.cli import main
from quartercast.jobs.ingest import CsvTables
from quartercast.jobs.outputs import Outputs
from quartercast.operators.report import compact
from quartercast.plans import dashboard_sql, feeds_sql, forecasts_sql
from quartercast.plans.catalog import named_queries
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows

FAST_MODEL_ARGS = ["--trees", "1", "--max-depth", "2"]


@pytest.fixture
def csv_options(tmp_path, small_dir):
    """Write the sample CSV lines to files and return the CLI options for their directories."""
    files_sql = """
        SELECT feed, replace(file_name, '/', '-'), string_agg(line, chr(10) ORDER BY line_no)
        FROM csv_lines GROUP BY feed, file_name"""
    for feed, file_name, text in fetch_sql_rows(small_dir, files_sql):
        (tmp_path / feed).mkdir(exist_ok=True)
        (tmp_path / feed / file_name).write_text(text, encoding="utf-8")
    return [
        "--eps",
        f"{tmp_path}/eps_history",
        "--income",
        f"{tmp_path}/income_statement",
    ]


def test_each_csv_refresh_appends_its_report(spark, tmp_path, small_dir, csv_options):
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        main(
            ["refresh-csv", *csv_options, "--output-dir", output_dir, *FAST_MODEL_ARGS]
        )
    loaded_df = (
        CsvTables(spark, output_dir).typed["income_statement"].read().drop("line_id")
    )
    assert_same_rows(
        loaded_df,
        [row[1:] for row in fetch_sql_rows(small_dir, feeds_sql.SCAN_INCOME_CSV)],
    )
    copies_df = (
        compact(Outputs(spark, output_dir).report.read()).select("copies").distinct()
    )
    assert_same_rows(copies_df, [(2,)])


def test_ingest_picks_up_only_new_files(spark, tmp_path, small_dir, csv_options):
    output_dir = str(tmp_path / "out")
    main(["ingest-csv", *csv_options, "--output-dir", output_dir])
    (tmp_path / "eps_history" / "a-correction.csv").write_text(
        "reported,act_symbol\n2.5,LATE\n"
    )
    main(["ingest-csv", *csv_options, "--output-dir", output_dir])
    loaded_rows = sorted(
        CsvTables(spark, output_dir).typed["eps_history"].read().collect()
    )
    expected = fetch_sql_rows(small_dir, feeds_sql.SCAN_EPS_CSV)
    assert_same_rows(
        [row[1:] for row in loaded_rows[:-1]], [row[1:] for row in expected]
    )
    assert loaded_rows[-1][1:] == ("LATE", None, 2.5, None)


def test_forecast_requires_prior_refresh(spark, tmp_path, small_dir):
    dir_args = ["--data-dir", small_dir, "--output-dir", str(tmp_path)]
    with pytest.raises(FileNotFoundError):
        main(["forecast", *dir_args])
    main(["refresh", *dir_args, *FAST_MODEL_ARGS])
    main(["forecast", *dir_args])
    forecasts_df = (
        Outputs(spark, str(tmp_path)).forecasts.read().select("scenario_id", "date")
    )
    expected_sql = f"SELECT scenario_id, date FROM ({forecasts_sql.SCENARIO_FORECAST})"
    assert_matches_sql(forecasts_df, small_dir, expected_sql)


def test_named_query_result_can_be_saved(spark, tmp_path, small_dir):
    output_path = str(tmp_path / "companies")
    main(["query", "list_companies", "--data-dir", small_dir, "--save", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), small_dir, dashboard_sql.LIST_COMPANIES
    )


def test_query_filters_served_report_by_company(spark, tmp_path, awkward_dir):
    dir_args = ["--data-dir", awkward_dir, "--output-dir", str(tmp_path / "out")]
    main(["serve", *dir_args])
    main(
        [
            "query",
            "latest_row",
            *dir_args,
            "--companies",
            "HOT",
            "--save",
            str(tmp_path / "hot"),
        ]
    )
    report_df = Outputs(spark, dir_args[-1]).report.read()
    latest_date_df = report_df.filter("company_symbol = 'HOT'").agg({"date": "max"})
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "hot")).select("date"), latest_date_df
    )
    with pytest.raises(SystemExit, match="takes no companies"):
        main(["query", "peer_ranking", *dir_args, "--companies", "HOT"])


def test_list_command_describes_every_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == list(named_queries())
