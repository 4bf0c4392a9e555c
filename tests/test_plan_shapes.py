"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import current_timestamp

from ingestlens.jobs.dispatch import generate_shards
from ingestlens.operators.documents import find_lost_record_positions
from ingestlens.operators.gateway import parse_requests, explode_records
from ingestlens.operators.generator import generate_users
from ingestlens.operators.metrics import decode_valid_reports
from ingestlens.operators.records import decode_messages
from ingestlens.operators.shards import (
    filter_committed_shards,
    validate_lines,
    pack_envelopes,
    pack_lines,
    pack_whole_shards,
    get_readable_lines,
    assign_slots_by_shard_size,
)
from ingestlens.sources import volume
from ingestlens.sources.tables import read_table
from tests.captures import write_capture
from tests.compare import get_physical_plan


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.fixture
def table(spark, sample_capture):
    return lambda name: read_table(spark, sample_capture, name)


def test_generator_to_store_stages_avoid_shuffles_and_python_udfs(
    spark, table, tmp_path
):
    generate_shards(spark, str(tmp_path), rows=10, shards=2)
    folders = volume.list_committed_folders(spark, str(tmp_path))
    shards = filter_committed_shards(volume.list_files(spark, folders))
    content = volume.read_short_shards(spark, shards)
    stages = [
        generate_users(spark),
        pack_whole_shards(content, 500, current_timestamp()),
        explode_records(parse_requests(table("gateway_requests"))),
        decode_messages(table("user_messages")),
    ]
    operators = {name for stage in stages for name in get_plan_operators(stage)}
    assert "Project" in operators
    assert not [
        name for name in operators if re.search("^Exchange|Python|Pandas|Arrow", name)
    ]


def count_text_shuffles(df) -> int:
    """Count the shuffles whose input includes shard line text."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_physical_plan(df), re.MULTILINE
    )
    return sum(
        bool(re.search(r"\b(line|buf)#", columns)) for columns in exchange_inputs
    )


def test_short_captured_shards_are_validated_once_and_packed_with_one_shuffle(table):
    packed = pack_lines(table("shard_lines"), 500, current_timestamp())
    assert [
        get_plan_operators(packed).count(name)
        for name in ("Scan", "Generate", "Exchange")
    ] == [1, 1, 1]


def test_long_shard_does_not_add_shuffles_for_short_shards(spark, tmp_path):
    rows = [(1, 1, "{}"), (1, 10**6, "{}"), (2, 1, "{}"), (2, 2, "{}")]
    lines = read_table(spark, write_capture(tmp_path, shard_lines=rows), "shard_lines")
    short_df, long_df = assign_slots_by_shard_size(validate_lines(lines), 500, lines)
    assert [{row.file_id for row in df.collect()} for df in (short_df, long_df)] == [
        {2},
        {1},
    ]
    assert count_text_shuffles(pack_envelopes(short_df, current_timestamp())) == 1


def test_file_id_range_is_pushed_down_to_line_scan(table):
    shards = (
        table("shard_files").where("readable").orderBy("file_id").offset(5).limit(2)
    )
    min_id, max_id = sorted(row.file_id for row in shards.collect())
    pushed_filters = (
        f"GreaterThanOrEqual(file_id,{min_id}), LessThanOrEqual(file_id,{max_id})"
    )
    assert pushed_filters in get_physical_plan(
        get_readable_lines(shards, table("shard_lines"))
    )


def test_lost_records_are_found_without_shuffling_line_text(table):
    lost_df = find_lost_record_positions(table("shard_lines"), table("stored_users"))
    assert (
        "Exchange" in get_plan_operators(lost_df) and count_text_shuffles(lost_df) == 0
    )
    assert not re.search(r"min\(struct\(.*\bline#", get_physical_plan(lost_df))


def test_filter_on_decoded_field_does_not_reparse_json(table):
    assert (
        get_physical_plan(decode_valid_reports(table("metric_messages"))).count(
            "from_json("
        )
        == 1
    )
