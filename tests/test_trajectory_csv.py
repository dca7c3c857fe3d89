"""Test trajectory CSV export and import."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error, spark_partition_id

from roadtick.schemas import OBSERVATION, TRAJECTORY
from roadtick.sources.trajectory_csv import (
    export_csv,
    parse_csv_lines,
    read_csv,
    read_csv_lines,
)
from tests.building import NAN, create_df
from tests.comparing import assert_same_rows, collect_rows

_TEXT = st.none() | st.text(min_size=1) | st.text(' ,"\\\r\n\t\0#a', min_size=1)
_NUMBER = st.none() | st.floats()
_ID = st.integers(-(2**63), 2**63 - 1)
_ROWS = st.tuples(
    _ID, _ID, st.none(), _TEXT, _TEXT, _NUMBER, _TEXT, _NUMBER, _NUMBER, _NUMBER
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(_ROWS, min_size=30, max_size=50))
def test_trajectories_round_trip_through_csv(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("export"))
    export_csv(create_df(spark, TRAJECTORY, rows), folder)
    assert sorted(map(repr, collect_rows(read_csv(spark, folder)))) == sorted(
        map(repr, rows)
    )


def test_export_overwrites_previous_export(spark, folder):
    for run_id in (1, 2):
        export_csv(
            create_df(spark, TRAJECTORY, [{"run_id": run_id}]), f"{folder}/new/export"
        )
    assert collect_rows(read_csv(spark, f"{folder}/new/export").select("run_id")) == [
        (2,)
    ]
    assert os.listdir(f"{folder}/new/export") == ["export-000002"]


def test_export_from_another_session_is_superseded_but_not_deleted(spark, tmp_path):
    export_csv(
        create_df(spark.newSession(), TRAJECTORY, [{"run_id": 1}]), str(tmp_path)
    )
    [obsolete_path] = export_csv(
        create_df(spark, TRAJECTORY, [{"run_id": 2}]), str(tmp_path)
    )
    assert collect_rows(read_csv(spark, str(tmp_path)).select("run_id")) == [(2,)]
    assert collect_rows(read_csv(spark, obsolete_path).select("run_id")) == [(1,)]


def test_failed_export_preserves_previous_export(spark, folder):
    df = create_df(spark, TRAJECTORY, [{"run_id": 1}])
    export_csv(df, folder)
    with pytest.raises(Exception, match="disk is gone"):
        failing_column = raise_error("disk is gone").cast("string")
        export_csv(df.repartition(1).withColumn("link", failing_column), folder)
    assert collect_rows(read_csv(spark, folder).select("run_id")) == [(1,)]


def test_empty_export_overwrites_previous_export(spark, folder):
    for rows in ([{"run_id": 1}], []):
        export_csv(create_df(spark, TRAJECTORY, rows).repartition(2), folder)
    assert read_csv(spark, folder).isEmpty()


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_csv(create_df(spark, TRAJECTORY, []), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "run.csv").write_text(
        "v,remark,t,name,link\n7.5,fine,5,1,AB\nerr,,10.0,2,\n"
    )
    assert collect_rows(read_csv(spark, str(tmp_path), OBSERVATION)) == [
        (1, None, None, 5.0, "AB", None, None, 7.5),
        (2, None, None, 10.0, None, None, None, None),
    ]


def test_large_file_is_split_into_multiple_partitions(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 2000)
    (tmp_path / "run.csv").write_text(
        "link,name\n" + "".join(f'"A,B",{n}\n' for n in range(1000))
    )
    df = read_csv(spark, str(tmp_path / "run.csv"))
    assert_same_rows(df.select("link", "name"), [("A,B", name) for name in range(1000)])
    assert df.select(spark_partition_id()).distinct().count() > 3


def test_multi_line_option_reads_quoted_newlines(spark, tmp_path):
    (tmp_path / "run.csv").write_text('link,name\n"A\nB",1\n')
    df = read_csv(spark, str(tmp_path), multi_line=True)
    assert collect_rows(df.select("link", "name")) == [("A\nB", 1)]


def test_header_mismatch_raises_instead_of_swapping_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,v\n1,2\n")
    (tmp_path / "b.csv").write_text("v,x\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 500)
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name} line {n}\r\n" for n in range(200))
        )
    lines = collect_rows(read_csv_lines(spark, str(tmp_path)))
    assert len(lines) == 400
    assert all(text == f"{file[-1]} line {line_no}" for file, line_no, text in lines)


def test_malformed_lines_are_flagged_and_valid_fields_are_kept(spark):
    # These lines are synthetic, and most are intentionally malformed.
    header = "link,name,v"
    raw_lines = [
        header,
        '" A, ""B""",1,NaN',
        "",
        "AB,1.0,2",
        "AB,1",
        "AB,1,2,3",
        ",,",
        header,
    ]
    lines = create_df(
        spark,
        "trajectory_csv_lines",
        [(1, n + 5, text) for n, text in enumerate(raw_lines)],
    )
    assert_same_rows(
        parse_csv_lines(lines).select("line_no", "link", "name", "v", "s", "damaged"),
        [
            (6, ' A, "B"', 1, NAN, None, False),
            (8, "AB", None, 2.0, None, True),
            (9, "AB", 1, None, None, True),
            (10, "AB", 1, 2.0, None, True),
            (11, None, None, None, None, False),
            (12, "link", None, None, None, True),
        ],
    )
