"""Arriving data: streams and incremental loads end where the batch jobs are, across restarts."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F

from benchmart import tables
from benchmart.operators import model, ranking, reports
from benchmart.sources.result_files import ingest_results
from benchmart.streaming import incremental, leaderboard, snapshots
from tests.conftest import sample


def _write_file(df, path):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(df.toArrow(), path)


def _split(df, folder, table, parts, order):
    """Write a table as a folder of Parquet files, in the given arrival order."""
    numbered = df.withColumn("_part", (F.abs(F.xxhash64(*df.columns)) % parts).cast("int"))
    for i in order:
        _write_file(numbered.filter(F.col("_part") == i).drop("_part"), f"{folder}/{table}.parquet/{i:03d}.parquet")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("sample_name", ["sf0.01", "odd"])
def test_leaderboard_stream_survives_restart_and_counts_late_rows(spark, scratch_dir, sample_name):
    folder = sample(sample_name)
    records = tables.proof_records(spark, folder).orderBy(F.col("submitted_at").desc())
    source, state = f"{scratch_dir}/in", f"{scratch_dir}/state"
    _split(records, source, "proof_records", 4, [0, 1])
    schema = records.schema
    stream = leaderboard.record_stream(spark, source, "proof_records", schema, max_files=1)
    leaderboard.start_leaderboard_stream(spark, stream, state).awaitTermination()
    partial = leaderboard.current_leaderboard(spark, state).count()
    assert partial > 0
    _split(records, source, "proof_records", 4, [2, 3])
    stream = leaderboard.record_stream(spark, source, "proof_records", schema, max_files=1)
    leaderboard.start_leaderboard_stream(spark, stream, state).awaitTermination()
    expected = reports.plan_leaderboard(model.fact_rows(model.normalize_staging(tables.proof_records(spark, folder))))
    assert _rows(leaderboard.current_leaderboard(spark, state)) == _rows(expected)


def test_changed_groups_are_gathered_every_few_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(snapshots, "FULL_EVERY", 3)
    path = f"{scratch_dir}/deltas"
    write = snapshots.delta_sink(path, ["name"])
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [(None, 1)], [("b", 5)], [("c", 1)], [("a", 9)], [("c", 2)]]
    current: dict = {}
    for number, changed in enumerate(batches):
        rows = spark.createDataFrame(changed, "name string, count bigint").coalesce(1)
        for _ in range(2):  # a stopped batch runs again
            write(rows, number)
        current |= dict(changed)
        found = snapshots.latest_values(spark, path, ["name"])
        assert dict(map(tuple, found.collect())) == current
    read = {file.split(scratch_dir)[1].rsplit("/", 1)[0] for file in found.inputFiles()}
    assert read == {"/deltas-full/batch=5", "/deltas/batch=6"}


@pytest.mark.parametrize("full_every", [16, 3])
def test_incremental_load_equals_full_load_after_a_crash_and_repeats(spark, scratch_dir, monkeypatch, full_every):
    monkeypatch.setattr(incremental, "FULL_EVERY", full_every)
    folder = sample("sf0.01")
    files = tables.result_files(spark, folder)
    root = f"{scratch_dir}/inc"
    month = F.date_trunc("quarter", "modified_at")
    periods = [r[0] for r in files.select(month).distinct().orderBy(month).collect()]
    first, rest = periods[: len(periods) // 2], periods[len(periods) // 2:]
    for start in first:
        incremental.load_batch(spark, files.filter(month == F.lit(start)), root)

    def stop(*_args):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(incremental, "commit", stop)
    with pytest.raises(RuntimeError):
        incremental.load_batch(spark, files.filter(month == F.lit(rest[0])), root)
    monkeypatch.undo()
    monkeypatch.setattr(incremental, "FULL_EVERY", full_every)

    for start in rest:
        incremental.load_batch(spark, files.filter(month == F.lit(start)), root)
    incremental.load_batch(spark, files, root)  # every path offered again
    fact = model.fact_rows(model.normalize_staging(ingest_results(files)))
    expected = ranking.rank_writeback(fact, ranking.rank_bucketed(fact))
    assert _rows(incremental.ranked_fact(spark, root)) == _rows(expected)
    log = incremental.commit_log(spark, root)
    assert log[0][1] and (full_every > len(log) or any(full for _, full in log[1:]))


def test_streams_read_tables_of_part_files_and_ignore_similar_names(spark, scratch_dir):
    records = tables.proof_records(spark, sample("sf0.001"))
    records.repartition(5).write.parquet(f"{scratch_dir}/in/proof_records.parquet")
    records.limit(50).write.parquet(f"{scratch_dir}/in/proof_records_old.parquet")
    stream = leaderboard.record_stream(spark, f"{scratch_dir}/in", "proof_records", records.schema, max_files=2)
    leaderboard.start_leaderboard_stream(spark, stream, f"{scratch_dir}/state").awaitTermination()
    found = leaderboard.current_leaderboard(spark, f"{scratch_dir}/state")
    expected = leaderboard.rank_totals(leaderboard.leaderboard_totals(records))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
