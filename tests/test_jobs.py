from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from patronage.cli import COMMANDS, build_parser, main
from patronage.jobs.profiling import profile_customers
from patronage.jobs.refresh import run_refresh
from patronage.plans import campaigns_sql, profile_sql, segments_sql
from patronage.plans.catalogue import QUERIES
from patronage.plans.inputs import ANALYSIS_DATE
from patronage.plans.inputs_sql import PREPARED_CTE
from patronage.schema import SUMMARY_COLUMNS
from patronage.sources.stored import StoredTable
from tests import brute_force
from tests.builders import HEADER, csv_line, customer, table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.interruptions import stopped_before_commit


@pytest.fixture
def inbox(small_dir, tmp_path):
    """Write the small customer table as CSV with unparseable values nulled, plus one corrupt line."""
    folder = tmp_path / "inbox"
    folder.mkdir()
    sql = f"WITH {PREPARED_CTE} SELECT {', '.join(SUMMARY_COLUMNS)} FROM prepared"
    run_sql(sql, small_dir).df().to_csv(folder / "customers.csv", index=False)
    (folder / "damaged.csv").write_text(f"{HEADER}\n{csv_line('made-up', '?')}\n")
    return folder


def stored(spark, output_dir, name):
    return StoredTable(spark, output_dir, name).read()


def test_cli_explore_writes_distribution_tables(spark, small_dir, inbox, output_dir):
    main(["explore", f"--input={inbox}", f"--output={output_dir}"])
    expected = {
        "percentiles": f"FROM ({profile_sql.NUMERIC_PERCENTILES}) WHERE column_name != 'recency'",
        "spend_histogram": profile_sql.ONLINE_SPEND_HISTOGRAM,
        "spend_box": profile_sql.ONLINE_SPEND_BOX_SUMMARY,
    }
    for name, sql in expected.items():
        assert_matches_sql(stored(spark, output_dir, name), sql, small_dir)


def test_cli_segment_writes_rfm_tables(spark, small_dir, inbox, output_dir, capsys):
    main(
        [
            "segment",
            f"--input={inbox}",
            f"--output={output_dir}",
            "--analysis-date=2021-06-01",
        ]
    )
    assert "champions" in capsys.readouterr().out
    rfm = stored(spark, output_dir, "rfm").drop("interested_in_categories_12")
    assert_matches_sql(rfm, segments_sql.RFM_SEGMENTS, small_dir)
    cells = stored(spark, output_dir, "rf_cells")
    assert_matches_sql(cells, segments_sql.RF_CELL_COUNTS, small_dir)
    assert stored(spark, output_dir, "score_bands").count() == 15


def test_cli_value_writes_clv_tables(spark, small_dir, inbox, output_dir):
    main(
        [
            "value",
            f"--input={inbox}",
            f"--output={output_dir}",
            "--analysis-date=2021-06-01",
        ]
    )
    rows = brute_force.load_features(small_dir)
    purchases = brute_force.fit_purchases(rows)
    spend = brute_force.fit_spend(rows)
    clv = stored(spark, output_dir, "clv").toPandas().sort_values("customer_id")
    assert list(clv.customer_id) == list(rows.customer_id)
    assert list(clv.clv) == pytest.approx(
        brute_force.lifetime_value(rows, purchases, spend), 1e-3
    )
    assert list(clv.tier) == list(pd.qcut(clv.clv, 4, labels=list("DCBA")))
    assert_same_rows(
        stored(spark, output_dir, "model_parameters"),
        zip(["r", "alpha", "a", "b", "p", "q", "v"], [*purchases, *spend], [True] * 7),
        tolerance=1e-4,
    )
    row_counts = {"top_customers": 20, "tier_summary": 4, "calibration": 7}
    assert {
        name: stored(spark, output_dir, name).count() for name in row_counts
    } == row_counts


def test_interrupted_refresh_resumes_without_rerunning_completed_stages(
    spark, small_dir, inbox, output_dir
):
    def refresh():
        return dict(run_refresh(spark, str(inbox), output_dir, ANALYSIS_DATE).collect())

    def list_part_files():
        return {
            name: sorted(Path(output_dir, name).rglob("part-*")) for name in expected
        }

    expected = {
        "customers": 400,
        "rejected_lines": 1,
        "rfm": 400,
        "loyal_women": len(
            run_sql(campaigns_sql.LOYAL_WOMEN_EXPORT_JOB, small_dir).fetchall()
        ),
        "men_children": len(
            run_sql(campaigns_sql.MEN_CHILDREN_AUDIENCE_JOB, small_dir).fetchall()
        ),
        "clv": len(brute_force.load_features(small_dir)),
    }
    with stopped_before_commit("men_children"):
        refresh()
    files_before_resume = list_part_files()
    assert files_before_resume.pop("men_children") == []

    assert refresh() == expected
    files_after_resume = list_part_files()
    assert all(
        files_after_resume[name] == files_before_resume[name]
        for name in files_before_resume
    )
    assert refresh() == expected and list_part_files() == files_after_resume

    (inbox / "more.csv").write_text(f"{HEADER}\n{csv_line('made-up')}\n")
    with stopped_before_commit("customers", version=2):
        refresh()


def test_changed_argument_reruns_only_affected_stages(
    spark, small_dir, inbox, output_dir
):
    (inbox / "noted.csv").write_text(f"{HEADER},note\n{csv_line('made-up')},hello\n")
    base_args = [
        "refresh",
        f"--input={inbox}",
        f"--output={output_dir}",
        "--extra-columns",
    ]
    main([*base_args, "--analysis-date=2021-06-01"])
    six_months = (
        stored(spark, output_dir, "clv").where("customer_id = 'made-up'").first()
    )
    main(
        [
            *base_args,
            "--analysis-date=2021-06-01",
            "--months=12",
            "--spend-penalty=0.001",
        ]
    )
    twelve_months = (
        stored(spark, output_dir, "clv").where("customer_id = 'made-up'").first()
    )

    assert twelve_months.clv > 1.5 * six_months.clv and twelve_months.extras == {
        "note": "hello"
    }
    assert stored(spark, output_dir, "model_fit").first().spend_penalty == 0.001
    assert StoredTable(spark, output_dir, "rfm").versions() == ["v00000001"]


def test_profile_job_writes_table_shape_and_head_and_tail(spark, output_dir):
    customers = table(spark, "customer_summary", [customer(key) for key in "abc"])
    assert profile_customers(customers, output_dir, preview_rows=1).count() == 9
    assert_same_rows(stored(spark, output_dir, "table_shape"), [(3, 9)])
    preview = stored(spark, output_dir, "head_and_tail").select(
        "table_end", "master_id"
    )
    assert_same_rows(preview, [("head", "a"), ("tail", "c")])


def test_cli_query_writes_result(spark, small_dir, output_dir):
    main(["query", "table_shape", "--data", small_dir, "--output", output_dir])
    assert_same_rows(stored(spark, output_dir, "table_shape"), [(400, 11)])


def test_cli_stream_writes_result(spark, small_dir, output_dir):
    main(["stream", "reactivations", "--data", small_dir, "--output", output_dir])
    assert stored(spark, output_dir, "reactivations").count() > 0


def test_cli_list_prints_every_query_with_description(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_cli_parses_dates_and_rejects_missing_options():
    argv = "backfill --data d --output o --since 2021-01-01 --until 2021-02-01".split()
    assert build_parser().parse_args(argv).since == date(2021, 1, 1)
    for command in COMMANDS:
        with pytest.raises(SystemExit):
            build_parser().parse_args([command])
