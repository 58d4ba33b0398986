"""Tests for table storage and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from tests.support.builders import make_df, nth_monday
from tests.support.compare import assert_same_rows
from weekglass.sources.scratch import new_scratch_path, get_checkpoint_dir
from weekglass.sources.store import Table

SCHEMA = "week_start date, name string, value bigint"


def make_row(week, name="a", value=0):
    return {"week_start": nth_monday(week), "name": name, "value": value}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), "weeks", SCHEMA, ("week_start",))


def test_missing_table_reads_as_empty(table):
    assert table.read().dtypes == [
        ("week_start", "date"),
        ("name", "string"),
        ("value", "bigint"),
    ]
    assert table.read().isEmpty()
    assert table.read_partitions([nth_monday(0)]).isEmpty()


def test_replace_partitions_clears_partitions_without_new_rows(spark, table):
    table.replace(make_df(spark, SCHEMA, [make_row(0), make_row(1), make_row(2)]))
    table.replace_partitions(
        make_df(spark, SCHEMA, [make_row(1, "new")]),
        [nth_monday(1), nth_monday(2), nth_monday(3)],
    )
    assert_same_rows(table.read(), [make_row(0), make_row(1, "new")])


def test_upsert_preserves_unmatched_rows(spark, table):
    table.upsert_rows(
        make_df(spark, SCHEMA, [make_row(0, "a"), make_row(0, "b"), make_row(1, "c")]),
        ["name"],
    )
    table.upsert_rows(
        make_df(spark, SCHEMA, [make_row(0, "a", 1), make_row(2, "d")]), ["name"]
    )
    assert_same_rows(
        table.read(),
        [make_row(0, "a", 1), make_row(0, "b"), make_row(1, "c"), make_row(2, "d")],
    )


def test_replace_preserves_unrelated_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table.replace(make_df(spark, SCHEMA, [make_row(0)]))
    table.replace(make_df(spark, SCHEMA, [make_row(1)]))
    assert_same_rows(table.read(), [make_row(1)])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_csv_round_trips_special_characters(spark, tmp_path):
    names = [
        ' padded, "quoted" ',
        "two\nlines",
        "carriage\r\nreturn",
        "back\\slash\\",
        "#hash",
        "é\U0001f600",
        '""',
        None,
    ]
    rows = [make_row(0, name) for name in names]
    csv_table = Table(spark, str(tmp_path), "texts", SCHEMA, file_format="csv")
    csv_table.replace(make_df(spark, SCHEMA, rows))
    assert_same_rows(csv_table.read(), rows)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
