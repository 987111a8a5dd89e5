"""Tests for CSV ingestion. The input lines are synthetic, and many are intentionally malformed."""

import gzip
from collections import Counter
from datetime import date

import pytest

from patronage.jobs.loading import load_customers
from patronage.operators import ingest
from patronage.operators.ingest import (
    Intake,
    infer_column_types,
    count_outcomes_by_file,
)
from patronage.session import BROADCAST_MAX_ROWS
from patronage.sources.deliveries import (
    read_archived_lines,
    fingerprint,
    read_csv,
    read_lines,
)
from patronage.sources.stored import StoredTable
from patronage.sources.tables import SCHEMAS
from tests.builders import HEADER, csv_line, frame
from tests.compare import assert_same_rows, sum_plan_metric, count_shuffled_rows
from tests.odd_rows import FILES

EXPECTED_TYPED_VALUES = (
    "web",
    date(2020, 1, 1),
    date(2021, 1, 1),
    2.0,
    1.0,
    10.5,
    20.0,
    "[ERKEK, KADIN]",
)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_edge_case_lines_are_loaded_or_quarantined(
    spark, inbox, output_dir, configure, broadcast_rows
):
    configure(BROADCAST_MAX_ROWS.key, broadcast_rows)
    for name, lines in FILES.items():
        (inbox / name).write_text("".join(f"{line}\n" for line in lines))
    customers = load_customers(spark, str(inbox), output_dir)
    typed_rows = [
        (key, *EXPECTED_TYPED_VALUES)
        for key in ("twice", "bad-once", 'say "hi", go', " spaced ")
    ]
    assert_same_rows(customers, [*typed_rows, ("gaps", *[None] * 8)])
    rejected = StoredTable(spark, output_dir, "rejected_lines").read().collect()
    assert Counter(row.reason for row in rejected) == {
        "bad_header": 5,
        "bad_shape": 5,
        "no_id": 1,
        "bad_number": 9,
        "bad_date": 3,
        "conflict": 2,
    }
    assert all(row.line_text in FILES[row.file_name] for row in rejected)


def test_columns_are_resolved_by_name_per_file(spark, inbox, output_dir):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    line = '"[ERKEK, KADIN]",20,10.5,1,2,2021-01-01,2020-01-01,web,b'
    (inbox / "north").mkdir()
    (inbox / "north" / "x.csv").write_bytes(
        f"{HEADER}\r\n{csv_line('a')}\r\n".encode("utf-8-sig")
    )
    (inbox / "x.csv").write_text(f"{reversed_header}\n{line}")
    (inbox / "y.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{csv_line('c')}\n".encode())
    )
    assert_same_rows(
        load_customers(spark, str(inbox), output_dir),
        [(k, *EXPECTED_TYPED_VALUES) for k in "abc"],
    )


def test_file_split_across_partitions_has_single_header(
    spark, inbox, output_dir, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    lines = [HEADER if i % 10 == 0 else csv_line(str(i)) for i in range(300)]
    (inbox / "large.csv").write_text("\n".join(lines))
    assert load_customers(spark, str(inbox), output_dir).count() == 270
    assert StoredTable(spark, output_dir, "rejected_lines").read().count() == 29


def test_reports_match_between_raw_files_and_archived_lines(spark, inbox):
    for name, lines in FILES.items():
        (inbox / name).write_text("".join(f"{line}\n" for line in lines))
    rows = [
        (name, *numbered_line)
        for name in FILES
        for numbered_line in enumerate(FILES[name], start=1)
    ]
    archive_df = read_archived_lines(frame(spark, SCHEMAS["summary_csv_lines"], rows))
    raw_df = read_lines(spark, str(inbox))
    assert_same_rows(infer_column_types(raw_df), infer_column_types(archive_df))
    assert_same_rows(
        *(
            count_outcomes_by_file(Intake.of(lines).lines)
            for lines in (raw_df, archive_df)
        )
    )


def test_valid_line_text_is_not_sorted_or_shuffled(spark, inbox, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = (
        [csv_line(str(n)) for n in range(500)]
        + [csv_line("")] * 300
        + [csv_line("7", "9")]
    )
    (inbox / "a.csv").write_text("\n".join([HEADER, *lines]))
    raw_df = read_lines(spark, str(inbox))
    intake = Intake.of(raw_df)
    assert count_shuffled_rows(intake.lines, "line_text") == 2
    assert intake.failed_lines.count() == 303
    layouts = ingest._resolve_file_layouts(raw_df, extra_columns=False)
    assert sum_plan_metric(layouts, "HashAggregate", "numOutputRows", "read_order") == 2


def test_hidden_files_are_reported_as_skipped(spark, inbox, output_dir):
    (inbox / "deep [1]").mkdir()
    before = fingerprint(spark, str(inbox))
    for name in ("_north.csv", "deep [1]/.south.csv", "_SUCCESS"):
        (inbox / name).write_text(f"{HEADER}\n{csv_line('a')}")
    assert load_customers(spark, str(inbox), output_dir).isEmpty()
    skipped = StoredTable(spark, output_dir, "skipped_files").read()
    assert_same_rows(skipped, [("_north.csv",), ("deep [1]/.south.csv",)])
    assert fingerprint(spark, str(inbox)) != before


def test_extra_columns_are_preserved_with_exact_names(spark, inbox, output_dir):
    lines = [
        f"{HEADER},note,Note,,note",
        csv_line("a") + ',z," x ",lost,y',
        csv_line("b") + ",,,,",
    ]
    (inbox / "a.csv").write_text("\n".join(lines))
    (inbox / "b.csv").write_text("\n".join([f"a.b,{HEADER}", f"007,{csv_line('a')}"]))
    (inbox / "c.csv").write_text("\n".join([HEADER, csv_line("c")]))
    customers = load_customers(spark, str(inbox), output_dir, extra_columns=True)
    assert dict(customers.select("master_id", "extras").collect()) == {
        "a": {"note": "y", "Note": " x ", "a.b": "007"},
        "b": {"note": None, "Note": None},
        "c": None,
    }


def test_empty_folder_returns_empty_table(spark, inbox, output_dir):
    assert load_customers(spark, str(inbox), output_dir).count() == 0


def test_fingerprint_changes_when_files_change(spark, inbox):
    (inbox / "a.csv").write_text(HEADER)
    before = fingerprint(spark, str(inbox))
    assert fingerprint(spark, str(inbox)) == before
    (inbox / "a.csv").write_text(HEADER + "\n")
    assert fingerprint(spark, str(inbox)) != before


def test_read_csv_infers_numeric_types_but_keeps_dates_as_strings(spark, inbox):
    line = '1,1.5,2021-01-01,2021-01-01 10:00:00,"[A, B]"'
    (inbox / "a.csv").write_text(f"n,x,day,time,tags\n{line}\n")
    df = read_csv(spark, str(inbox))
    assert_same_rows(df, [(1, 1.5, "2021-01-01", "2021-01-01 10:00:00", "[A, B]")])
