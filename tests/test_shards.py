"""Tests for export shards, which are identified by full path. Lines are synthetic, some deliberately malformed."""

import json

from tests.support.builders import make_event
from weekglass.jobs.ingest import ShardLoader
from weekglass.sources.shards import read_shard_files


def test_similar_file_names_do_not_collide_and_reload_is_idempotent(spark, tmp_path):
    names = [
        "events.20201102.json",
        "events.20201103.json",
        "day 4/part.json",
        "day 5/part.json",
    ]
    loader = ShardLoader(spark, str(tmp_path / "data"))
    for day, name in enumerate(names):
        file = tmp_path / "inbox" / name
        file.parent.mkdir(exist_ok=True)
        file.write_text(f"{json.dumps(make_event(day=day))}\nnot json\n")
        loader.load(read_shard_files(spark, str(file)))
    loader.load(read_shard_files(spark, str(tmp_path / "inbox")))
    assert sorted(row.event_date for row in loader.events.read().collect()) == [
        f"2020110{day}" for day in range(2, 6)
    ]
    assert [row.line_id for row in loader.quarantine.read().collect()] == [2] * 4


def test_line_id_matches_line_number_across_file_splits(spark, tmp_path):
    for name in ("a.json", "b.json"):
        (tmp_path / name).write_text(
            "".join(f"{line_number}\n" for line_number in range(1, 3001))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    lines = read_shard_files(session, str(tmp_path)).collect()
    assert len(lines) == 6000
    assert all(line.line_id == int(line.raw_line) for line in lines)
