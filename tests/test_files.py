"""Tests for reading CSV files directly from a directory, using synthetic data."""

from __future__ import annotations

import gzip
from dataclasses import replace
from pathlib import Path

from tests.made_up import make_csv_rows
from tests.support import (
    assert_same_rows,
    configured,
    run_sql_definition,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tillhouse import Run
from tillhouse.plans.file_load import load_files
from tillhouse.sources.files import read_lines
from tillhouse.sources.lookups import STAFF
from tillhouse.sources.tables import LOOKUP_LINES

PAYOUT_LINE_TEMPLATE = "p,{note},a.shops.example,,2025-06-15 10:00:00 UTC,,,{sale}"


def write(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def group_lines_by_file(lines_df) -> dict[str, list[str]]:
    lines_by_file = {}
    for file_name, line_no, line in collect_sorted_rows(
        lines_df, "file_name", "line_no", "line"
    ):
        lines_by_file.setdefault(file_name, []).append(line)
        assert line_no == len(lines_by_file[file_name])
    return lines_by_file


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "may 1+2.csv": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "june.csv": ["é"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        table = read_lines(spark, str(tmp_path)).toArrow()
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert collect_sorted_rows(table, "file_name", "line_no", "line") == sorted(
        expected
    )
    assert len(table["line_id"].unique()) == len(expected)


def test_lookup_is_loaded_from_csv_file(spark, tmp_path):
    (tmp_path / "staff_subdomains.csv").write_text("shop_subdomain\n ours \n\ntheirs\n")
    run = Run(
        spark, "unused", given={LOOKUP_LINES.name: read_lines(spark, str(tmp_path))}
    )
    assert collect_sorted_rows(run.read(STAFF), "line_no", "shop_subdomain") == [
        (2, "ours"),
        (4, "theirs"),
    ]


def test_files_are_read_once_regardless_of_name_prefix(spark, tmp_path):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_d=1.csv",
        ".e=2",
        "_metadata",
        "_é [1]%20*{a,b}$.csv",
    ]
    lines = [f"line {n}" for n in range(1000)]
    content = "\n".join(lines).encode()
    files = dict.fromkeys([*names, "_f.csv._COPYING_", "g.csv._COPYING_"], content)
    input_dir = write(
        tmp_path, files | {"_h.csv.gz": gzip.compress(content), "_SUCCESS": b""}
    )
    write(tmp_path / "_temporary", {"part.csv": content})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines_by_file = group_lines_by_file(read_lines(spark, input_dir))
    assert lines_by_file == dict.fromkeys([*names, "_h.csv.gz"], lines)


def test_crlf_line_endings_are_detected_from_first_line(spark, tmp_path):
    files = {
        "unix.csv": b'head\na\rb\n"c\r"\r\n\r\nlast',
        "windows.csv": b"\xef\xbb\xbfhead\r\na\rb\r\nc\r\r\n\r\nbare\nlast",
    }
    assert group_lines_by_file(read_lines(spark, write(tmp_path, files))) == {
        "unix.csv": ["head", "a\rb", '"c\r"\r', "\r", "last"],
        "windows.csv": ["head", "a\rb", "c\r", "", "bare", "last"],
    }


def test_line_separator_is_configurable(spark, tmp_path, settings):
    lookup_dir = write(
        tmp_path / "lists", {"staff_subdomains.csv": b"shop_subdomain\rours\rtheirs"}
    )
    run = Run(spark, "unused", replace(settings, lookup_dir=lookup_dir, line_end="\r"))
    assert collect_sorted_rows(run.read(STAFF), "shop_subdomain") == [
        ("ours",),
        ("theirs",),
    ]


def test_lines_are_numbered_without_shuffling_them(spark, tmp_path):
    input_dir = write(tmp_path, {"large.csv": b"line\n" * 50_000})
    assert (
        count_shuffled_rows(spark, lambda: read_lines(spark, input_dir).toArrow()) < 10
    )


def test_directory_load_matches_line_table_load(spark, tmp_path, tables, settings):
    sales = [
        PAYOUT_LINE_TEMPLATE.format(note='"one\rtwo"', sale=1.5),
        "\r",
        PAYOUT_LINE_TEMPLATE.format(note="", sale="2\r"),
    ]
    payouts = {"a": sales, "_b": sales[:1], ".c": sales[:1]}
    lookups = {"funnel_steps": ['"Up\rdown", event, 1, flow\r'], "_unknown": ["x"]}
    data_dir = tables(
        payout_lines=make_csv_rows(**payouts), lookup_lines=make_csv_rows(**lookups)
    )

    def write_csv_dir(dir_name: str, files: dict[str, list[str]]) -> str:
        contents = {
            f"{file}.csv": "\n".join(["header", *lines, ""])
            for file, lines in files.items()
        }
        return write(
            tmp_path / dir_name,
            {file: text.encode() for file, text in contents.items()},
        )

    input_dirs = {
        "payout_dir": write_csv_dir("sales", payouts),
        "lookup_dir": write_csv_dir("lists", lookups),
    }
    summary_df = load_files(spark, "unused", replace(settings, **input_dirs))
    assert collect_sorted_rows(summary_df) == [
        ("lookups", "funnel_steps.csv", 1, 4, 0, 1, None, None),
        ("payouts", ".c.csv", 1, 3, 0, 1, None, 1.5),
        ("payouts", "_b.csv", 1, 3, 0, 1, None, 1.5),
        ("payouts", "a.csv", 1, 3, 1, 2, 4, 1.5),
    ]
    assert collect_sorted_rows(spark.table("funnel_steps"), "step_name", "source") == [
        ("Up\rdown", "flow")
    ]
    assert_same_rows(summary_df, load_files(spark, data_dir))
    assert_same_rows(summary_df, run_sql_definition("load_files", data_dir))
