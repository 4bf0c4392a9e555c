"""Tests for generation, dispatch and delivery. All users and malformed lines are synthetic."""

import gzip
import json
import random
import re
import threading
import time
import urllib.error
import urllib.request
from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ingestlens.jobs.dispatch import (
    Outbox,
    dispatch_folder,
    dispatch_listed,
    generate_shards,
)
from ingestlens.operators.generator import generate_users
from ingestlens.operators.reuse import materialize
from ingestlens.operators.shards import assign_envelope_slots, filter_committed_shards
from ingestlens.plans.sending import generate_user_shards
from ingestlens.schemas import AGES, CITIES
from ingestlens.sources import volume
from ingestlens.sources.delivery import HttpTransport, deliver
from ingestlens.streaming.dispatcher import dispatch_new_shards
from tests.captures import START, make_user, format_wire_time
from tests.compare import query_rows, collect_sorted

UUID4_PATTERN = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def shard(*user_ids: int) -> str:
    return "".join(f"{json.dumps(make_user(user_id))}\n" for user_id in user_ids)


def get_sent_user_ids(spark, outbox: Outbox) -> list[list[int]]:
    """Return the user IDs in each envelope, ordered by file and chunk."""
    bodies = collect_sorted(
        outbox.envelopes.read(spark).select("file_id", "chunk_no", "body")
    )
    return [
        [int(record["name"].removeprefix("User_")) for record in json.loads(body)]
        for _, _, body in bodies
    ]


def listed(spark, root: str, short_bytes: int | None):
    return filter_committed_shards(
        volume.list_files(
            spark, volume.list_committed_folders(spark, root), short_bytes
        )
    )


def as_bytes(df):
    """Cast string columns to binary so that invalid UTF-8 can also be compared."""
    string_columns = (name for name, data_type in df.dtypes if data_type == "string")
    return df.withColumns({name: col(name).cast("binary") for name in string_columns})


@pytest.fixture
def outbox(tmp_path):
    return Outbox(f"{tmp_path}/outbox")


def test_generated_users_are_well_formed(spark, capture):
    ((message_count,),) = query_rows(capture, "SELECT count(*) FROM user_messages")
    users = collect_sorted(generate_user_shards(spark, capture))
    assert [name for name, *_ in users] == sorted(
        f"User_{n}" for n in range(message_count)
    )
    assert len({password for _, _, _, password, _ in users}) == message_count
    for name, age, email, password, city in users:
        assert email == f"{name}@example.com" and age in AGES and city in CITIES
        assert UUID4_PATTERN.fullmatch(password)


def test_age_and_city_are_uniform_and_independent(spark):
    num_cells = len(AGES) * len(CITIES)
    counts = collect_sorted(
        generate_users(spark, 1000 * num_cells, 4).groupBy("age", "city").count()
    )
    chi_square = sum((count - 1000) ** 2 / 1000 for _, _, count in counts)
    assert len(counts) == num_cells
    assert abs(chi_square - num_cells) < 4 * (2 * num_cells) ** 0.5


def test_generated_users_depend_on_seed_but_not_shard_count(spark):
    users = collect_sorted(generate_users(spark, 50, 1, seed=3))
    assert users == collect_sorted(generate_users(spark, 50, 7, seed=3))
    assert not set(users) & set(collect_sorted(generate_users(spark, 50, 1, seed=4)))


def test_generates_balanced_contiguous_shards_with_success_marker(
    spark, tmp_path, outbox
):
    assert generate_shards(spark, f"{tmp_path}/volume", rows=10, shards=3).count() == 10
    prefixes = sorted(path.name[:5] for path in (tmp_path / "volume").glob("[!.]*"))
    assert prefixes == ["_SUCC", "part-", "part-", "part-"]
    dispatch_folder(spark, f"{tmp_path}/volume", outbox)
    assert get_sent_user_ids(spark, outbox) == [[0, 1, 2], [3, 4, 5], [6, 7, 8, 9]]


def test_generate_shards_rejects_non_empty_folder(spark, tmp_path):
    generate_shards(spark, str(tmp_path), rows=100, shards=2)
    with pytest.raises(FileExistsError, match="empty folder"):
        generate_shards(spark, str(tmp_path), rows=40, shards=2)
    assert spark.read.json(str(tmp_path)).count() == 100


@pytest.mark.parametrize("short_bytes", [0, None])
def test_dispatches_committed_folder_regardless_of_name(
    spark, tmp_path, outbox, short_bytes
):
    names = ["version=1", "version=2", "_run3", "run4", "run4/.hidden/x", "part-folder"]
    files = {f"{name}/part-0": shard(n) for n, name in enumerate(names)}
    root = write_files(
        tmp_path / "volume", files | {f"{name}/_SUCCESS": "" for name in names}
    )
    dispatch_listed(spark, listed(spark, root, short_bytes), outbox)
    assert sorted(get_sent_user_ids(spark, outbox)) == [[n] for n in range(6)]


@pytest.mark.parametrize("spelling", ["file://{}/", "{}/é/.."])
def test_dispatch_accepts_file_uris_and_unnormalized_paths(
    spark, tmp_path, outbox, spelling
):
    root = write_files(tmp_path / "volume", {"é/_SUCCESS": "", "é/part-0": shard(1)})
    dispatch_folder(spark, spelling.format(root), outbox)
    assert get_sent_user_ids(spark, outbox) == [[1]]


@pytest.mark.parametrize("short_bytes", [0, 10**9])
def test_truncated_gzip_shard_is_reported_and_skipped(
    spark, tmp_path, outbox, short_bytes
):
    compressed = gzip.compress(shard(*range(20_000)).encode())
    files = {"a b/_SUCCESS": "", "a b/part-0.gz": gzip.compress(shard(1).encode())}
    files |= {
        "a b/part-1.gz": compressed[: len(compressed) // 2],
        "a b/part-2 %.gz": compressed[:-40],
    }
    root = write_files(
        tmp_path / "volume", files | {"a b/open/part-3.gz": compressed[:999]}
    )
    dispatch_listed(spark, listed(spark, root, short_bytes), outbox)
    assert get_sent_user_ids(spark, outbox) == [[1]]
    assert outbox.rejected_lines.read(spark).isEmpty()
    unreadable_df = outbox.unreadable_shards.read(spark).select("file_name")
    assert collect_sorted(unreadable_df) == [("part-1.gz",), ("part-2 %.gz",)]


def test_sent_at_advances_across_envelopes_of_one_shard(spark, tmp_path, outbox):
    generate_shards(spark, f"{tmp_path}/volume", rows=30_000, shards=1)
    dispatch_folder(spark, f"{tmp_path}/volume", outbox)
    envelopes = collect_sorted(
        outbox.envelopes.read(spark).select("chunk_no", "sent_at", "body")
    )
    assert envelopes[0][1] < envelopes[-1][1]
    assert all(
        {r["sent_at"] for r in json.loads(body)} == {sent_at}
        for _, sent_at, body in envelopes
    )


def test_dispatches_only_shards_in_folders_with_success_marker(spark, tmp_path, outbox):
    files = {
        "a 100% [x]+/_SUCCESS": "",
        "a 100% [x]+/part-0": shard(1),
        "a 100% [x]+/Part-1": shard(2),
        "a 100% [x]+/part-empty": "",
        "a 100% [x]+/inner/part-0": shard(3),
        "b/_success": "",
        "b/part-0": shard(4),
        "b/c/d/e/f/_SUCCESS": "",
        "b/c/d/e/f/part-0": shard(5),
        "b/c/d/e/f/g/_SUCCESS": "",
        "b/c/d/e/f/g/part-0": shard(6),
    }
    root = write_files(tmp_path / "volume", files)
    dispatch_folder(spark, root, outbox)
    assert sorted(get_sent_user_ids(spark, outbox)) == [[1], [5], [6]]
    assert outbox.unreadable_shards.read(spark).isEmpty()
    assert {name: (Path(root) / name).read_text() for name in files} == files


@pytest.mark.parametrize("dispatch", [dispatch_folder, dispatch_new_shards])
@pytest.mark.parametrize("files", [{}, {"part-0": shard(1)}, {"_SUCCESS": ""}])
def test_dispatches_nothing_without_committed_shards(
    spark, tmp_path, outbox, dispatch, files
):
    dispatch(spark, write_files(tmp_path / "volume", files), outbox)
    assert outbox.summary(spark).isEmpty()


def test_invalid_lines_and_unreadable_shards_are_reported_and_skipped(
    spark, tmp_path, outbox
):
    timestamped_line = json.dumps(make_user(2, sent_at="old", extra={"sent_at": None}))
    lines = (
        f'{shard(1)}\n[1]\n{timestamped_line}\r\n{{"a":1}} x\n{shard(3)}'.encode()
        + b'{"a":"\xff"}'
    )
    files = {"_SUCCESS": "", "part-0": lines, "part-1.gz": "not gzip"}
    dispatch_folder(
        spark, write_files(tmp_path / "volume", files), outbox, 2, lit(START)
    )

    sent_at = format_wire_time(START)
    envelopes = collect_sorted(outbox.envelopes.read(spark).drop("file_id"))
    assert [row[:5] for row in envelopes] == [
        (0, 2, 1, 4, sent_at),
        (1, 1, 6, 6, sent_at),
    ]
    assert json.loads(envelopes[0][5])[1] == make_user(
        2, sent_at=sent_at, extra={"sent_at": None}
    )
    rejected = collect_sorted(
        outbox.rejected_lines.read(spark).select("line_no", "reason")
    )
    assert rejected == [
        (2, "blank"),
        (3, "not_object"),
        (5, "not_json"),
        (7, "not_json"),
    ]
    assert collect_sorted(outbox.unreadable_shards.read(spark).select("file_name")) == [
        ("part-1.gz",)
    ]


@pytest.mark.parametrize("short_bytes", [0, None])
def test_preserves_shard_order_for_single_and_multi_task_reads(
    spark, tmp_path, outbox, short_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    root = write_files(
        tmp_path / "volume", {"_SUCCESS": "", "part-0": shard(*range(1001))}
    )
    dispatch_listed(session, listed(session, root, short_bytes), outbox)
    assert get_sent_user_ids(spark, outbox) == [
        [*range(500)],
        [*range(500, 1000)],
        [1000],
    ]


def test_short_and_long_shard_readers_produce_same_output(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        b"{}",
        b'{"a":"\xc3\xa9"}',
        b'{"a":"\xff"}',
        b"7",
        b" ",
        b"\r",
        b"\r\n",
        *[b"\n"] * 4,
    ]
    files = {
        f"part-{n}": b"".join(rng.choices(fragments, k=1 + n % 20)) for n in range(120)
    }
    files |= {"part-bom": "\ufeff{}\n{}", "part-bad.gz": "not gzip", "_SUCCESS": ""}
    files |= {"part-good.gz": gzip.compress(shard(1, 2, 3).encode())}
    root = write_files(tmp_path / "volume", files)

    def dispatch_and_collect(short_bytes):
        outbox = Outbox(f"{tmp_path}/outbox-{short_bytes}")
        dispatch_listed(
            spark, listed(spark, root, short_bytes), outbox, 2, col("modified_at")
        )
        logs = (outbox.envelopes, outbox.rejected_lines, outbox.unreadable_shards)
        return [collect_sorted(as_bytes(log.read(spark))) for log in logs]

    long_shard_outputs = dispatch_and_collect(0)
    assert all(long_shard_outputs)
    assert (
        dispatch_and_collect(25) == dispatch_and_collect(10_000) == long_shard_outputs
    )


@pytest.mark.parametrize("short_bytes", [0, 10_000])
@pytest.mark.parametrize(
    "left", [shard(2, 3)[:-2], shard(2), ""], ids=["most", "half", "none"]
)
def test_shard_truncated_after_listing_is_reported(
    spark, tmp_path, outbox, short_bytes, left
):
    files = {"_SUCCESS": "", "part-0": shard(1), "part-1": shard(2, 3)}
    shards_df = materialize(
        listed(spark, write_files(tmp_path / "volume", files), short_bytes)
    )
    write_files(tmp_path / "volume", {"part-1": left})
    dispatch_listed(spark, shards_df, outbox)
    assert get_sent_user_ids(spark, outbox) == [[1]]
    assert collect_sorted(outbox.unreadable_shards.read(spark).select("file_name")) == [
        ("part-1",)
    ]


def test_each_poll_dispatches_only_newly_committed_shards(spark, tmp_path, outbox):
    root = tmp_path / "volume"
    write_files(root, {"a/_SUCCESS": "", "a/part-0": shard(1), "b/part-0": shard(2)})
    dispatch_new_shards(spark, str(root), outbox)
    assert get_sent_user_ids(spark, outbox) == [[1]]
    write_files(root, {"b/_SUCCESS": "", "a/part-1": shard(3)})
    for _ in range(2):
        dispatch_new_shards(spark, str(root), outbox)
    assert get_sent_user_ids(spark, outbox) == [[1], [3], [2]]


@pytest.mark.parametrize("later_limit", [0, 10_000])
def test_crash_recovery_is_exactly_once_when_short_shard_limit_changes(
    spark, tmp_path, outbox, monkeypatch, later_limit
):
    def raise_memory_error(*args):
        raise MemoryError("made up for the test")

    files = {"_SUCCESS": "", "part-0": shard(1), "part-1": shard(2, 3)}
    root = write_files(tmp_path / "volume", files)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(volume, "short_limit", lambda spark: len(shard(1)))
        patch.setattr(volume, "read_long_shards", raise_memory_error)
        dispatch_new_shards(spark, root, outbox)
    monkeypatch.setattr(volume, "short_limit", lambda spark: later_limit)
    dispatch_new_shards(spark, root, outbox)
    assert get_sent_user_ids(spark, outbox) == [[1], [2, 3]]


def test_only_last_envelope_of_each_shard_can_be_partial(spark):
    shard_specs = [(size, step) for size in (1, 500, 501, 1000) for step in (1, 333)]
    positions = [
        (file_id, n, step)
        for file_id, (size, step) in enumerate(shard_specs)
        for n in range(size)
    ]
    rows = [(file_id, 1 + step * n) for file_id, n, step in positions]
    slots = collect_sorted(
        assign_envelope_slots(
            spark.createDataFrame(rows, "file_id bigint, line_no bigint")
        )
    )
    assert [row[2:] for row in slots] == [divmod(n, 500) for _, n, _ in positions]


def envelopes(spark, count):
    return spark.range(count, numPartitions=1).select(
        col("id").alias("request_id"), lit("[]").alias("body")
    )


def test_deliver_respects_concurrency_limit(spark, tmp_path):
    in_flight = set()

    def count_in_flight(envelope):
        in_flight.add(threading.get_ident())
        time.sleep(0.05)
        num_in_flight = len(in_flight)
        in_flight.discard(threading.get_ident())
        return num_in_flight

    outcomes_df = deliver(
        envelopes(spark, 30), count_in_flight, str(tmp_path), concurrency=3
    )
    assert outcomes_df.agg(F.max("status")).first()[0] == 3


def test_deliver_records_failures_and_rerun_retries_only_failed_requests(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls"

    def flaky_transport(envelope):
        with call_log_path.open("a") as log:
            log.write(f"{envelope['request_id']}\n")
        if envelope["request_id"] == 0:
            raise TimeoutError("too slow")
        return 503 if envelope["request_id"] == 1 else 200

    outcomes_df = deliver(envelopes(spark, 3), flaky_transport, f"{tmp_path}/outcomes")
    assert outcomes_df.count() == 3
    assert collect_sorted(outcomes_df) == [
        (0, 2, None, "Request failed: too slow"),
        (1, 2, 503, "HTTP Error: 503"),
        (2, 2, 200, None),
    ]
    deliver(envelopes(spark, 3), flaky_transport, f"{tmp_path}/outcomes")
    assert Counter(call_log_path.read_text().split()) == {"0": 2, "1": 2, "2": 1}


def test_http_transport_posts_body_and_returns_success_or_error_status(monkeypatch):
    posted = []

    def fake_urlopen(request, timeout):
        posted.append(
            (request.get_method(), request.data, request.get_header("Idempotency-key"))
        )
        if request.data == b"{}":
            raise urllib.error.HTTPError(
                request.full_url, 400, "Bad Request", None, None
            )
        return nullcontext(SimpleNamespace(status=200))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("http://gateway.example/users")
    assert transport({"request_id": 1, "body": '["é"]'}) == 200
    assert transport({"request_id": 2, "body": "{}"}) == 400
    assert posted == [("POST", '["é"]'.encode(), "1"), ("POST", b"{}", "2")]
