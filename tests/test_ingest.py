"""Tests for CSV parsing and staging. The malformed lines are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest

from forecourt.plans.ingest import staging
from forecourt.plans.ingest.records import parse_lines
from forecourt.sources.files import find_hidden_paths
from forecourt.tables import FEED_COLUMNS
from tests.support import (
    HEADER,
    SAMPLE_SALES,
    create_csv_lines_df,
    collect_sorted_rows,
    staged,
)


def parse_fields_reference(line):
    """Split a line into raw fields character by character, or return None if quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
            continue
        if (state, character == '"') in {("plain", True), ("closed", False)}:
            return None
        if character == '"':
            state = "closed" if state == "quoted" else "quoted"
        elif state == "start":
            state = "plain"
        fields[-1] += character
    return None if state == "quoted" else fields


def test_quote_handling_matches_reference_parser(spark):
    rng = random.Random(4)
    tokens = ['"', '"', '""', ",", "a", " ", "null", "é", "\\", "\r"]
    auto_values = {
        "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)
    }
    lines = [f"1,{value},1,1,2022-01-01,b,c,0,d" for value in sorted(auto_values)]
    parsed_df = parse_lines(create_csv_lines_df(spark, {"f": lines})).select(
        "line_text", "reason", "auto"
    )

    for line, reason, auto in parsed_df.collect():
        fields = parse_fields_reference(line)
        if fields is None or len(fields) != 9:
            assert reason == ("field_count" if fields else "quoting"), line
        elif fields[1].startswith('"'):
            assert (reason, auto) == (None, fields[1][1:-1].replace('""', '"')), line
        else:
            assert (reason, auto) == (
                None,
                None if fields[1] == "null" else fields[1],
            ), line


@pytest.mark.parametrize(
    ("column", "good", "bad"),
    [
        (
            "id",
            {"-7": -7, '"7"': 7, str(2**63 - 1): 2**63 - 1},
            ["", " 7", "7.0", "7L", "٧", '"null"', "NULL", str(2**63)],
        ),
        (
            "price",
            {
                "null": None,
                "-0.00005": Decimal("-0.0001"),
                "1." + "4" * 60: Decimal("1.4444"),
            },
            ["", ".", "1 ", "1e3", "NaN", '"1,000"', "10%", "1" + "0" * 14, "9" * 60],
        ),
        (
            "sale_date",
            {"null": None, "2024-02-29": date(2024, 2, 29)},
            [
                "",
                "2023-02-29",
                "2022-1-01",
                "2022-01-01T00",
                "2022",
                "0000-01-01",
                "today",
            ],
        ),
    ],
)
def test_parser_enforces_strict_types_and_formats(spark, column, good, bad):
    defaults = dict(zip(FEED_COLUMNS, "1,a,1,1,2022-01-01,b,c,0,d".split(",")))
    lines = [",".join({**defaults, column: text}.values()) for text in [*good, *bad]]
    parsed_rows = collect_sorted_rows(
        parse_lines(create_csv_lines_df(spark, {"f": lines})),
        "line_id",
        "reason",
        column,
    )
    expected = [(None, value) for value in good.values()] + [("bad_value", None)] * len(
        bad
    )
    assert [row[1:] for row in parsed_rows] == expected


def test_file_loads_are_atomic_and_idempotent(spark, layer, tmp_path):
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    files = {
        "1.csv": SAMPLE_SALES[:2],
        "2.csv": [SAMPLE_SALES[2], SAMPLE_SALES[3].replace("32000.00", "oops")],
        "3.csv": [SAMPLE_SALES[4], SAMPLE_SALES[4]],
        "4.csv": [SAMPLE_SALES[0].replace("8100", "1"), SAMPLE_SALES[5]],
    }

    def write_and_stage():
        for name, lines in files.items():
            (input_dir / name).write_text("\n".join([HEADER, *lines]) + "\n")
        staging.stage_files(str(input_dir), layer)
        return collect_sorted_rows(layer.reopen()["raw_sales"], *FEED_COLUMNS)

    first_run = write_and_stage()
    assert first_run == collect_sorted_rows(
        staged(spark, [*SAMPLE_SALES[:2], SAMPLE_SALES[5]]), *FEED_COLUMNS
    )
    rejected = [
        (name[-5:], *rest)
        for name, *rest in collect_sorted_rows(layer[staging.REJECTED_FILES])
    ]
    assert rejected == [("2.csv", "bad_value", 1), ("3.csv", "repeated_id", 1)]
    assert write_and_stage() == first_run

    files.update({"2.csv": SAMPLE_SALES[2:4], "3.csv": [SAMPLE_SALES[4]]})
    assert write_and_stage() == collect_sorted_rows(
        staged(spark, SAMPLE_SALES), *FEED_COLUMNS
    )
    assert layer[staging.REJECTED_FILES].isEmpty()


def test_upsert_applies_latest_correction_and_is_idempotent(spark, layer):
    existing_df = staged(spark, SAMPLE_SALES[:3])
    corrected_line = SAMPLE_SALES[0].replace("8100.00", "null")
    lines_df = create_csv_lines_df(
        spark,
        {
            "f": [
                SAMPLE_SALES[0],
                corrected_line,
                SAMPLE_SALES[1],
                "broken",
                SAMPLE_SALES[3],
            ]
        },
    )

    staging.upsert_lines(lines_df, existing_df, layer)
    merged_rows = collect_sorted_rows(layer["raw_sales"])
    expected_df = staged(spark, [corrected_line, *SAMPLE_SALES[1:4]])
    assert [row[:-1] for row in merged_rows] == collect_sorted_rows(
        expected_df, *FEED_COLUMNS
    )
    assert collect_sorted_rows(layer[staging.CHANGES], "id", "action") == [
        (1, "updated"),
        (4, "inserted"),
    ]
    assert collect_sorted_rows(layer[staging.BAD_LINES], "line_text", "reason") == [
        ("broken", "field_count")
    ]

    staging.upsert_lines(lines_df, existing_df, layer)
    assert collect_sorted_rows(layer.reopen()["raw_sales"]) == merged_rows
    assert layer[staging.CHANGES].isEmpty()

    staging.upsert_lines(
        create_csv_lines_df(spark, {"g": SAMPLE_SALES[4:]}), existing_df, layer
    )
    assert collect_sorted_rows(layer[staging.BAD_LINES], "file_name", "line_text") == [
        ("f", "broken")
    ]


def test_loads_nested_files_and_reports_hidden_paths(spark, layer, tmp_path):
    input_dir = tmp_path / "csv"
    names = [
        "a.csv",
        "2024/b.csv",
        "year=2025/march/c.csv",
        "_d.csv",
        "2024/.e.csv",
        "_old/f.csv",
    ]
    for name, line in zip(names, SAMPLE_SALES):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(f"{HEADER}\n{line}")
    (input_dir / "_SUCCESS").touch()
    staging.stage_files(str(input_dir), layer)

    assert collect_sorted_rows(layer["raw_sales"], "id") == [(1,), (2,), (3,)]
    rejected = [
        (name.split("/csv/")[1], reason)
        for name, reason, _ in collect_sorted_rows(layer[staging.REJECTED_FILES])
    ]
    assert rejected == [
        (name, "hidden_name") for name in ("2024/.e.csv", "_d.csv", "_old")
    ]
    assert find_hidden_paths(spark, f"{input_dir}/*.csv") == [
        f"file:{input_dir}/_d.csv"
    ]


def test_file_summary_distinguishes_corrections_from_resends(spark):
    corrected_line = SAMPLE_SALES[0].replace("8100.00", "999")
    files = {
        "a": SAMPLE_SALES[:2],
        "b": [SAMPLE_SALES[0].replace("8100.00", "8100"), SAMPLE_SALES[1]],
        "c": [corrected_line, SAMPLE_SALES[1]],
        "d": [corrected_line],
        "e": [SAMPLE_SALES[2], "broken"],
        "f": [],
        "g": [SAMPLE_SALES[2], SAMPLE_SALES[1].replace("Germany", "null")],
    }
    assert collect_sorted_rows(
        staging.summarize_files(create_csv_lines_df(spark, files))
    ) == [
        ("a", 2, 0, 2, 0, "loaded"),
        ("b", 2, 0, 0, 0, "resent"),
        ("c", 2, 0, 0, 1, "correcting"),
        ("d", 1, 0, 0, 0, "resent"),
        ("e", 2, 1, 0, 0, "rejected"),
        ("f", 0, 0, 0, 0, "empty"),
        ("g", 2, 0, 1, 1, "loaded"),
    ]
