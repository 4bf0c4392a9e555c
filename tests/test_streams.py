"""Tests that streams reach the same final state regardless of input batching or restarts."""

import json
import os
import random

import pytest

from ingestlens.jobs.dispatch import Outbox, dispatch
from ingestlens.plans.inputs import stream_reports
from ingestlens.session import SHUFFLE_PARTITIONS_KEY
from ingestlens.sources.tables import read_table, stream_table
from ingestlens.streaming.dashboard import (
    BacklogAlerts,
    LiveFeed,
    MetricsRelay,
    TickCounts,
)
from ingestlens.streaming.dispatcher import start_dispatcher
from ingestlens.streaming.runner import start_stream
from ingestlens.streaming.traffic import WorkerSessions
from tests.captures import add_rows, at, make_user, write_capture
from tests.compare import assert_matches_sql, collect_sorted

LOG_TABLES = ["ingest_notices", "metric_messages"]


def make_live_table_runner(live_table_cls):
    def run(spark, capture, folder, tables):
        streams = [
            (
                stream_reports(spark, capture)
                if table == "metric_messages"
                else stream_table(spark, capture, table)
            )
            for table in tables
        ]
        live_table_cls(folder).start(*streams).awaitTermination()
        return live_table_cls(folder).read(spark)

    return run


def run_metrics_relay(spark, capture, folder, tables):
    MetricsRelay(folder).start(stream_table(spark, capture, *tables)).awaitTermination()
    return MetricsRelay(folder).reports.read(spark)


def run_dispatcher(spark, capture, folder, tables):
    files_df = stream_table(spark, capture, *tables)
    lines_df = read_table(spark, capture, "shard_lines")
    outbox = Outbox(folder, id_type="bigint")

    def dispatch_batch(shards_df, key):
        dispatch(shards_df, lines_df, outbox, key=key)

    start_dispatcher(
        files_df, dispatch_batch, f"{folder}/checkpoint"
    ).awaitTermination()
    return outbox.summary(spark)


def remove_last_checkpoint_commit(folder):
    """Delete the last commit to simulate a crash just after a micro-batch wrote its output."""
    (commits_dir,) = folder.glob("*checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_missing_consumer_report_raises_alert_and_late_report_clears_it(
    spark, tmp_path
):
    capture = write_capture(tmp_path / "in", ingest_notices=[(1, at(3), 10_001, [])])

    def run_and_collect_alerts():
        return collect_sorted(
            make_live_table_runner(BacklogAlerts)(
                spark, capture, str(tmp_path / "out"), LOG_TABLES
            )
        )

    assert (
        run_and_collect_alerts()
        == run_and_collect_alerts()
        == [(at(0), 10_001, 0, 10_001)]
    )
    add_rows(tmp_path / "in", "metric_messages", [(1, at(9), b'{"count":1}')])
    assert run_and_collect_alerts() == []


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    capture = write_capture(tmp_path / "in", ingest_notices=[(1, at(0), 5, [])])
    tick_counts = TickCounts(str(tmp_path / "out"))
    tick_counts.start(stream_table(spark, capture, "ingest_notices")).awaitTermination()
    add_rows(tmp_path / "in", "ingest_notices", [(2, at(0), 7, [])])
    os.utime(tmp_path / "in" / "ingest_notices.parquet" / "part-1.parquet", (1e9, 1e9))
    tick_counts.start(stream_table(spark, capture, "ingest_notices")).awaitTermination()
    assert collect_sorted(tick_counts.read(spark)) == [(at(0), 2, 12)]


def test_tick_counts_include_arbitrarily_late_notices(spark, tmp_path):
    capture = write_capture(tmp_path / "in")
    tick_counts = TickCounts(str(tmp_path / "out"))
    for seconds in ([0, 590], [600_000], [0, 590]):
        add_rows(
            tmp_path / "in",
            "ingest_notices",
            [(0, at(second), 5, []) for second in seconds],
        )
        tick_counts.start(
            stream_table(spark, capture, "ingest_notices")
        ).awaitTermination()
    assert collect_sorted(tick_counts.read(spark)) == [
        (at(0), 2, 10),
        (at(590), 2, 10),
        (at(600_000), 1, 5),
    ]


def test_local_mode_defaults_to_one_state_store_per_core(
    spark, awkward_capture, tmp_path
):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    notices_df = stream_table(session, awkward_capture, "ingest_notices")
    query = TickCounts(str(tmp_path)).start(notices_df)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numStateStoreInstances == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None


def test_late_request_merges_two_sessions(spark, tmp_path):
    def make_request(second):
        return (second, 1, at(second), None, None, "[]", True)

    def run_and_collect_sessions():
        run = make_live_table_runner(WorkerSessions)
        return collect_sorted(
            run(spark, capture, str(tmp_path / "out"), ["gateway_requests"])
        )

    capture = write_capture(
        tmp_path / "in", gateway_requests=[make_request(0), make_request(130)]
    )
    assert len(run_and_collect_sessions()) == 2
    add_rows(tmp_path / "in", "gateway_requests", [make_request(65)])
    assert run_and_collect_sessions() == [(1, at(0), at(130), 3, 6, 0)]


def test_late_samples_backfill_tick_at_feed_cutoff(spark, tmp_path):
    notices = [(n, at(n / 140), 1, [make_user(n)]) for n in range(140)]
    random.Random(6).shuffle(notices)
    capture = write_capture(tmp_path / "in")
    for batch in (notices[:90], notices[90:120], notices[120:]):
        add_rows(tmp_path / "in", "ingest_notices", batch)
        feed_df = make_live_table_runner(LiveFeed)(
            spark, capture, str(tmp_path / "out"), ["ingest_notices"]
        )
        assert_matches_sql(feed_df, "live_feed_stream", capture)
    stored_df = spark.read.parquet(str(tmp_path / "out" / "version=2"))
    assert not {"email", "password"} & set(stored_df.columns)


def test_invalid_reports_are_quarantined_unchanged(spark, tmp_path):
    # Synthetic malformed messages.
    invalid_messages = [
        (1, at(0), None),
        (2, at(1), b"\xff"),
        (3, at(2), b'{"count":"7"}'),
    ]
    valid_message = (4, at(3), b'{"count":7}')
    capture = write_capture(
        tmp_path / "in", metric_messages=[*invalid_messages, valid_message]
    )
    relayed_df = run_metrics_relay(
        spark, capture, str(tmp_path / "out"), ["metric_messages"]
    )
    assert collect_sorted(relayed_df) == [(4, at(3), 7, None, None, None, None)]
    assert (
        collect_sorted(MetricsRelay(str(tmp_path / "out")).invalid.read(spark))
        == invalid_messages
    )


@pytest.mark.parametrize("name", ["plain", "odd [name]"])
def test_partitioned_table_stream_matches_batch_read(
    spark, awkward_capture, tmp_path, name
):
    capture = f"{tmp_path}/{name}"
    messages_df = read_table(spark, awkward_capture, "user_messages")
    messages_df.write.partitionBy("partition_id").parquet(
        f"{capture}/user_messages.parquet"
    )
    streamed_rows = []
    start_stream(
        stream_table(spark, capture, "user_messages"),
        lambda batch_df, _: streamed_rows.extend(collect_sorted(batch_df)),
        f"{tmp_path}/checkpoint",
        every=None,
    ).awaitTermination()
    assert (
        streamed_rows
        == collect_sorted(read_table(spark, capture, "user_messages"))
        == collect_sorted(messages_df)
    )


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ingest_notices"):
        stream_table(spark, str(tmp_path), "ingest_notices")
