"""Tests for CSV round trips, consistency between split and whole-file reads, and type inference over all values."""

from datetime import date
from decimal import Decimal

import pytest

from martwright.sources.csv_files import (
    profile_columns,
    read_csv,
    with_inferred_types,
    write_csv,
)
from tests.awkward import TEXTS
from tests.support import sort_rows, collect_sorted_rows, override_spark_conf


@pytest.mark.parametrize("sep", [",", ";", "\t"])
def test_round_trip_preserves_text(spark, table, tmp_path, sep):
    write_csv(
        table(enumerate(TEXTS), "position int, text string"), str(tmp_path / "out"), sep
    )
    actual_df = read_csv(
        spark,
        str(tmp_path / "out"),
        sep,
        schema="position int, text string",
        multiline=True,
    )
    assert collect_sorted_rows(actual_df) == [
        (position, text or None) for position, text in enumerate(TEXTS)
    ]


@pytest.mark.parametrize(
    ("text", "is_split"),
    [('a "quoted", text', True), ("two\nlines", False), ("a\rb", False)],
)
def test_file_is_split_into_partitions_unless_multiline(
    spark, table, tmp_path, text, is_split
):
    write_csv(
        table([(text, "x")] * 1000, "text string, other string").repartition(1),
        str(tmp_path / "out"),
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        actual_df = read_csv(spark, str(tmp_path / "out"), multiline=not is_split)
        assert (actual_df.rdd.getNumPartitions() > 1) == is_split
        assert collect_sorted_rows(actual_df) == [(text, "x")] * 1000


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    ("sep", "header", "lines", "records"),
    [
        (
            "\t",
            "a\tb",
            ["\t", " \t ", "", " ", 'x\t5" CD'],
            [(None, None), (" ", " "), (" ", None), ("x", '5" CD')],
        ),
        (
            ",",
            "a,b",
            [",", " ,", "", " ", "\t", "x"],
            [(None, None), (" ", None), ("x", None)],
        ),
        (",", "a", ["", " ", "x"], [(" ",), ("x",)]),
    ],
)
def test_blank_records_are_consistent_across_split_and_whole_file_reads(
    spark, tmp_path, multiline, sep, header, lines, records
):
    (tmp_path / "rows.csv").write_text("\n".join([header, *lines * 300]) + "\n")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual_df = read_csv(spark, str(tmp_path), sep, multiline=multiline)
        assert (
            collect_sorted_rows(actual_df) == sort_rows(records * 300)
            and actual_df.count() == len(records) * 300
        )


def test_headerless_read_parses_every_line_into_positional_string_columns(
    spark, tmp_path
):
    (tmp_path / "first.csv").write_text('id,name\n007,"Ann, B"\n')
    (tmp_path / "second.csv").write_text("id,name\n8,\n")
    actual_df = read_csv(spark, str(tmp_path), header=False)
    assert actual_df.dtypes == [("_c0", "string"), ("_c1", "string")]
    assert collect_sorted_rows(actual_df) == [
        ("007", "Ann, B"),
        ("8", None),
        ("id", "name"),
        ("id", "name"),
    ]


def test_profile_columns_selects_first_type_matching_all_values(table):
    rows = [
        ("-7", "1", "2024-02-29", "2024-02-30", None),
        (str(2**63 - 1), ".5e1", "", "1", ""),
    ]
    strings_df = table(rows, "a string, b string, c string, d string, e string")
    assert collect_sorted_rows(profile_columns(strings_df)) == [
        ("a", "integer", "bigint", 2),
        ("b", "number", "double", 2),
        ("c", "date", "date", 1),
        ("d", "text", "string", 2),
        ("e", "text", "string", 0),
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("name,job\nAnn,cook\n")
    (tmp_path / "second.csv").write_text("job,name\ncook,Bo\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_inferred_types_fit_all_column_values(spark, tmp_path):
    lines = [
        "small,wide,number,day,loose_day,mixed,blank",
        f"+1,{10**19},1,2024-02-29,2024-2-29,1,",
        "-2,,1e-1,,,2024-01-01,",
    ]
    (tmp_path / "values.csv").write_bytes("\r\n".join(lines).encode())
    typed_df = with_inferred_types(read_csv(spark, str(tmp_path)))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "decimal(38,0)",
        "double",
        "date",
        *["string"] * 3,
    ]
    assert collect_sorted_rows(typed_df) == [
        (-2, None, 0.1, None, None, "2024-01-01", None),
        (1, Decimal(10**19), 1.0, date(2024, 2, 29), "2024-2-29", "1", None),
    ]
