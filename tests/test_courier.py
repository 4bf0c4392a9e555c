"""Test streaming delivery of shards. All users and malformed lines here are synthetic."""

import json
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from ingestlens.jobs.dispatch import Outbox
from ingestlens.plans.sending import deliver_shards_stream
from ingestlens.sources.outputs import AppendOnlyLog
from ingestlens.streaming.courier import EnvelopeSender
from tests.captures import format_wire_time
from tests.compare import query_rows, collect_sorted
from tests.test_sending import shard, write_files


@pytest.fixture
def courier(tmp_path):
    def fake_post(envelope):
        with (tmp_path / "posts").open("a") as posts:
            posts.write(f"{json.dumps([envelope['request_id'], envelope['body']])}\n")
        if '"User_1"' in envelope["body"]:
            raise TimeoutError("too slow")
        return 200

    return EnvelopeSender(Outbox(f"{tmp_path}/outbox"), fake_post, size=2)


def read_posts(tmp_path):
    return [json.loads(line) for line in (tmp_path / "posts").read_text().splitlines()]


def test_each_envelope_has_one_outcome_and_its_own_send_time(spark, capture):
    query = """
        SELECT file_id, chunk_no, min(line_no), count(*),
            CASE WHEN (file_id + chunk_no) % 8 = 0 THEN 500
                WHEN (file_id + chunk_no) % 9 != 0 THEN 200 END
        FROM (
            SELECT *,
                (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1) // 500 AS chunk_no
            FROM shard_records
        )
        GROUP BY file_id, chunk_no"""
    started_at = datetime.now(UTC)
    outcomes = collect_sorted(deliver_shards_stream(spark, capture))
    assert [row[:5] for row in outcomes] == query_rows(capture, query)
    send_times_by_file = defaultdict(list)
    for file_id, *_, sent_at in outcomes:
        assert started_at < sent_at < datetime.now(UTC)
        send_times_by_file[file_id].append(sent_at)
    assert all(
        len(set(times)) > 1 for times in send_times_by_file.values() if len(times) > 1
    )


def test_sending_sets_sent_at_and_preserves_other_fields(spark, tmp_path, courier):
    lines = '{"sent_at":1,"n":1e400,"in":{"sent_at":"x"}}\nbroken\n{}\n{"a":0.10}'
    files = {"_SUCCESS": "", "part-0": lines, "part-1.gz": "not gzip"}
    courier.watch(spark, write_files(tmp_path / "volume", files))
    outcomes = courier.outcomes.read(spark).select("chunk_no", "sent_at")
    first, second = (
        f'"sent_at":"{format_wire_time(sent_at)}"}}'
        for _, sent_at in collect_sorted(outcomes)
    )
    assert first != second
    assert [body for _, body in sorted(read_posts(tmp_path))] == [
        f'[{{"n":1e400,"in":{{"sent_at":"x"}},{first},{{{first}]',
        f'[{{"a":0.10,{second}]',
    ]
    assert collect_sorted(courier.outbox.rejected_lines.read(spark).select("line")) == [
        ("broken",)
    ]
    assert courier.outbox.unreadable_shards.read(spark).count() == 1


def test_restart_skips_envelopes_with_recorded_outcomes(
    spark, tmp_path, courier, monkeypatch
):
    def crash_after_outcomes(log, rows, key=None, original_append=AppendOnlyLog.append):
        original_append(log, rows, key)
        if log == courier.outcomes:
            raise OSError("power cut")

    files = {"a/_SUCCESS": "", "a/part-0": shard(1, 2, 3), "b/part-0": shard(4)}
    root = write_files(tmp_path / "volume", files)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendOnlyLog, "append", crash_after_outcomes)
        courier.watch(spark, root)
    assert len(read_posts(tmp_path)) == 2

    write_files(tmp_path / "volume", {"b/_SUCCESS": ""})
    for _ in range(2):
        courier.watch(spark, root)
    outcomes = collect_sorted(courier.outcomes.read(spark).select("status", "error"))
    assert outcomes == [(None, "Request failed: too slow"), (200, None), (200, None)]
    assert (
        len(read_posts(tmp_path))
        == len({request_id for request_id, _ in read_posts(tmp_path)})
        == 3
    )
