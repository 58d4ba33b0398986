"""Test that upserts are atomic and that their cost scales with batch size."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from weekglass.sources.ledger import Layer, UpsertTable, _push_layer
from weekglass.sources.store import Table


@pytest.fixture
def ledger(spark, tmp_path):
    return UpsertTable(
        spark,
        str(tmp_path),
        "totals",
        "id bigint, total bigint, block bigint",
        ["id"],
        ["block"],
    )


def make_unit_totals_df(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", "1 AS total", "id DIV 100 AS block"
    )


def added(rows):
    return rows.groupBy("id", "block").agg(F.sum("total").alias("total"))


def test_rows_read_per_upsert_stay_bounded_over_thirty_batches(
    spark, ledger, monkeypatch
):
    files_per_batch = []
    original_read_folders = Table.read_folders

    def read_folders_spy(table, partitions):
        df = original_read_folders(table, partitions)
        files_per_batch[-1].update(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read_folders", read_folders_spy)
    for batch_id in range(30):
        files_per_batch.append(set())
        ledger.upsert(
            make_unit_totals_df(spark, 50 * batch_id, 50 * batch_id + 60),
            batch_id,
            added,
        )
    rows_read = [
        sum(pq.read_metadata(urlsplit(file).path).num_rows for file in files)
        for files in files_per_batch
    ]
    assert 0 < max(rows_read[5:]) <= max(rows_read[:5])
    totals = dict(ledger.read().select("id", "total").collect())
    assert totals == {
        key: 1 + (50 <= key < 1500 and key % 50 < 10) for key in range(1510)
    }


def test_compaction_bounds_layer_count_and_write_amplification_for_hot_partition():
    stack, rows_rewritten = [], 0
    for batch_id in range(1024):
        rows_rewritten += sum(
            layer.rows for layer in _push_layer(stack, Layer((0,), batch_id, 1))
        )
        assert len(stack) <= 10
    assert rows_rewritten <= 10 * 1024


def test_uncommitted_batch_is_invisible_and_only_committed_batches_can_be_replayed(
    spark, ledger, monkeypatch
):
    ledger.upsert(make_unit_totals_df(spark, 0, 10), 1, added)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "_commit", lambda *_: 1 / 0)
        ledger.upsert(make_unit_totals_df(spark, 0, 10), 2, added)
    ledger.upsert(make_unit_totals_df(spark, 0, 3), 3, added)
    ledger.upsert(make_unit_totals_df(spark, 0, 1), 4, added)
    ledger.upsert(make_unit_totals_df(spark, 0, 10), 1, added)
    assert [row.total for row in ledger.read().orderBy("id").collect()] == [3, 2, 2] + [
        1
    ] * 7
    with pytest.raises(ValueError, match="can't follow"):
        ledger.upsert(make_unit_totals_df(spark, 0, 10), 2, added)


def test_precombined_batch_is_combined_only_in_existing_partitions(spark, ledger):
    combined_ids = []

    def combine_spy(rows):
        combined_ids.append(sorted(row.id for row in rows.collect()))
        return added(rows)

    ledger.upsert(make_unit_totals_df(spark, 90, 100), 1, combine_spy, precombined=True)
    ledger.upsert(make_unit_totals_df(spark, 98, 150), 2, combine_spy, precombined=True)
    assert combined_ids == [[], [98, 98, 99, 99]]
    totals = dict(ledger.read().select("id", "total").collect())
    assert totals == {key: 1 + (key in (98, 99)) for key in range(90, 150)}


def test_reads_three_layers_with_one_null_safe_join(spark, ledger, capsys):
    for batch_id, end in ((1, 90), (2, 20), (3, 3)):
        ledger.upsert(
            make_unit_totals_df(spark, 0, end).withColumns(
                {"id": F.nullifzero("id"), "total": F.lit(batch_id)}
            ),
            batch_id,
        )
    ledger.read().explain()
    assert capsys.readouterr().out.count("Join") == 1
    expected = [(key or None, 1 + (key < 20) + (key < 3)) for key in range(90)]
    assert ledger.read().orderBy("id").select("id", "total").collect() == expected


def test_reading_changed_rows_does_not_rescan_table(spark, ledger, tmp_path):
    ledger.upsert(make_unit_totals_df(spark, 0, 90), 1, added)
    before_df, after_df = ledger.upsert(make_unit_totals_df(spark, 5, 6), 2, added)
    assert (before_df.collect(), after_df.select("id", "total").collect()) == (
        [(5, 1, 0)],
        [(5, 2)],
    )
    assert not [
        file
        for file in before_df.inputFiles() + after_df.inputFiles()
        if str(tmp_path) in file
    ]
