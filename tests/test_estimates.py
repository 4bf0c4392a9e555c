"""Test that sketches and models match brute-force results within their stated error bounds."""

import itertools
import json
import math
import random
from collections import Counter, defaultdict, deque
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from ingestlens.analytics.capacity import compute_min_batch_caps
from ingestlens.analytics.latency import compute_approximate_quantiles
from ingestlens.analytics.regimes import cluster_batches
from ingestlens.analytics.regressions import forecast_ingest
from ingestlens.analytics.topic import find_frequent_senders
from ingestlens.plans import performance, store, topic
from tests.captures import START, at
from tests.compare import query_rows, collect_sorted

BATCH_SCHEMA = "batch_id bigint, record_count bigint, avg_latency double"
NOTICE_COUNT_SCHEMA = "arrived_at timestamp, record_count bigint"


def test_approx_distinct_users_are_within_five_percent(spark, capture):
    hourly_emails = query_rows(
        capture, "SELECT hour_start, list(email) FROM timed_documents GROUP BY 1"
    )
    result = collect_sorted(store.approx_distinct_users(spark, capture))
    assert [row[:2] for row in result] == [
        (hour, len(emails)) for hour, emails in hourly_emails
    ]
    cumulative_users = set()
    for (_, emails), (_, _, *estimates) in zip(hourly_emails, result):
        users = set(emails) - {None}
        cumulative_users |= users
        for estimate, exact in zip(estimates, (len(users), len(cumulative_users))):
            assert abs(estimate - exact) <= 0.05 * exact


def test_approx_quantiles_are_within_rank_error_bound(spark, capture):
    latencies_by_period = defaultdict(list)
    query = "SELECT stored_on, latency_us / 1e6 FROM timed_documents WHERE sent_at IS NOT NULL"
    for day, latency in query_rows(capture, query):
        latencies_by_period[str(day)].append(latency)
        latencies_by_period["all"].append(latency)
    result = collect_sorted(store.approx_latency_quantiles(spark, capture))
    assert [row[:2] for row in result] == sorted(
        itertools.product(latencies_by_period, (500, 900, 990, 999))
    )
    for period, per_mille, count, estimate in result:
        latencies = sorted(latencies_by_period[period])
        assert count == len(latencies)
        min_rank = max(math.floor(count * (per_mille - 0.5) / 1000), 1)
        max_rank = math.ceil(count * (per_mille + 0.5) / 1000)
        assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_approx_quantiles_stay_accurate_after_sketch_compaction(spark):
    num_rows = 3_000_000
    latency = col("id") * 1_000_003 % num_rows
    documents = spark.range(num_rows).select(
        lit(START).alias("sent_at"),
        timestamp_micros(unix_micros(lit(START)) + latency).alias("created_at"),
    )
    for _, per_mille, _, estimate in collect_sorted(
        compute_approximate_quantiles(documents)
    ):
        assert abs(estimate * 1e6 / num_rows * 1000 - per_mille) <= 0.5


def assert_frequent_users(result, counts):
    total = counts.total()
    estimates = {email: estimate for email, estimate, _ in result}
    assert {email for email, count in counts.items() if count > total / 1000} <= set(
        estimates
    )
    assert all(counts[email] >= total / 2000 for email in estimates)
    assert all(
        abs(estimates[email] - counts[email]) <= total / 2000 for email in estimates
    )
    assert all(row[2] == total for row in result)


def test_finds_all_frequent_users(spark, capture):
    query = "SELECT email FROM sent_users WHERE json_type(doc, '$.email') = 'VARCHAR'"
    counts = Counter(email for (email,) in query_rows(capture, query))
    assert_frequent_users(collect_sorted(topic.frequent_users(spark, capture)), counts)


def test_finds_frequent_users_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"flood": 60_000, "": 300, "just above": 201, "too rare": 99})
    counts.update(f"user {n}" for n in range(200_000 - counts.total()))
    emails = random.Random(2).sample(list(counts.elements()), counts.total())
    messages = spark.createDataFrame(
        [(json.dumps({"email": e}),) for e in emails], "value string"
    )
    assert_frequent_users(collect_sorted(find_frequent_senders(messages)), counts)


def test_forecast_matches_least_squares_fit(spark, capture):
    query = """SELECT time_bucket(INTERVAL 10 SECOND, arrived_at), sum(record_count)::BIGINT
        FROM ingest_notices GROUP BY 1"""
    totals = dict(query_rows(capture, query))
    result = collect_sorted(performance.ingest_forecast(spark, capture))
    assert [row[:2] for row in result] == list(totals.items())
    if totals:
        step = timedelta(seconds=10)
        features = np.array(
            [[1, *(totals.get(w - n * step, 0) for n in range(3))] for w in totals]
        )
        targets = [totals.get(window + step, 0) for window in totals][:-1]
        weights = np.linalg.lstsq(features[:-1], targets)[0]
        assert [row[2] for row in result] == [*targets, None]
        assert [row[3] for row in result] == pytest.approx(features @ weights, abs=1e-6)


@pytest.mark.parametrize("seconds", [[0], [0, 10, 20, 30], range(0, 1000, 100)])
def test_forecast_is_null_when_fit_is_not_unique(spark, seconds):
    rows = [(at(second), 1 + second**2) for second in seconds]
    notices = spark.createDataFrame(rows, NOTICE_COUNT_SCHEMA)
    assert [row[3] for row in collect_sorted(forecast_ingest(notices))] == [None] * len(
        rows
    )


def clustering_cost(result):
    """Assert that `result` has converged and return its within-cluster sum of squares."""
    points = np.array([row[1:3] for row in result])
    labels = np.array([row[3] for row in result])
    clusters = sorted({row[3:] for row in result})
    centroids = np.array([centroid for _, *centroid in clusters])
    assert [label for label, *_ in clusters] == [
        *range(min(3, len(np.unique(points, axis=0))))
    ]
    assert centroids.tolist() == sorted(centroids.tolist())
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(points)), labels]
    assert (squared_errors <= squared_distances.min(axis=1)).all()
    for label, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == label].mean(axis=0) - centroid) <= 0.01
    return squared_errors.sum()


def test_clustering_covers_all_valid_batches(spark, capture):
    query = """SELECT batch_id, ln(1 + record_count), ln(1 + avg_latency) FROM first_reports
        WHERE record_count >= 0 AND avg_latency >= 0"""
    result = collect_sorted(performance.batch_regimes(spark, capture))
    assert np.allclose(
        [row[:3] for row in result], query_rows(capture, query), rtol=0, atol=1e-9
    )
    if result:
        clustering_cost(result)


@pytest.mark.parametrize(
    "batches",
    [
        [(5, 1.0)] * 3,
        [(5, 1.0), (5, 1.0), (0, 0.0)],
        [(5, 1.0), (5, 1.0 + 1e-9), (5, 1.0 + 3e-9), (5, 1.0 + 4e-9), (100_000, 600.0)],
        [(1, 0.1), (2, 9.0), (30, 1.0), (40, 1.2), (500, 0.3), (900, 70.0)]
        + [(10**5, 2.0), (10**5, 9e2)],
    ],
)
def test_clustering_cost_is_near_optimal(spark, batches):
    df = spark.createDataFrame(
        [(n, *batch) for n, batch in enumerate(batches)], BATCH_SCHEMA
    )
    points = np.log1p(batches)

    def compute_cost(labels):
        clusters = (points[np.array(labels) == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    optimal_cost = min(
        map(compute_cost, itertools.product(range(3), repeat=len(points)))
    )
    assert (
        clustering_cost(collect_sorted(cluster_batches(df)))
        <= 1.01 * optimal_cost + 1e-25
    )


def test_clustering_excludes_infinite_negative_and_null_values(spark):
    rows = [(0, 5, 1.0), (1, 5, math.inf), (2, -1, 1.0), (3, 5, -0.5), (4, 5, None)]
    assert [
        row[0]
        for row in collect_sorted(
            cluster_batches(spark.createDataFrame(rows, BATCH_SCHEMA))
        )
    ] == [0]


def test_clustering_recovers_synthetic_clusters(spark):
    rng = random.Random(4)
    true_centroids = [(3, 0.5)] * 9000 + [(8, 1.5)] * 3000 + [(11.5, 6)] * 300
    rows = [
        (
            n,
            int(math.exp(rng.gauss(log_size, 0.3))),
            math.exp(rng.gauss(log_latency, 0.3)),
        )
        for n, (log_size, log_latency) in enumerate(true_centroids)
    ]
    result = collect_sorted(cluster_batches(spark.createDataFrame(rows, BATCH_SCHEMA)))
    clustering_cost(result)
    assert [row[3] for row in result] == [0] * 9000 + [1] * 3000 + [2] * 300


def simulate_max_wait(arrivals: Counter, cap: int) -> int:
    """Simulate a FIFO queue and return the maximum number of triggers any record needs."""
    queue, trigger, max_wait = deque(), 0, 0
    while queue or trigger <= max(arrivals):
        queue.extend([trigger] * arrivals[trigger])
        for _ in range(min(cap, len(queue))):
            max_wait = max(max_wait, trigger - queue.popleft() + 1)
        trigger += 1
    return max_wait


def test_min_batch_caps_match_queue_simulation(spark):
    rng = random.Random(12)
    midnight = at(120)
    daily_arrivals = {
        midnight
        + timedelta(days=day): Counter(
            {rng.randrange(60): rng.choice([1, 7, 90, 400]) for _ in range(1 + 3 * day)}
        )
        for day in range(12)
    }
    rows = [
        (day + timedelta(seconds=2 * trigger), count)
        for day, arrivals in daily_arrivals.items()
        for trigger, count in arrivals.items()
    ]
    caps = collect_sorted(
        compute_min_batch_caps(spark.createDataFrame(rows, NOTICE_COUNT_SCHEMA))
    )
    assert len(caps) == 4 * len(daily_arrivals)
    arrivals_by_date = {
        day.date(): arrivals for day, arrivals in daily_arrivals.items()
    }
    for date, max_triggers, cap, _ in caps:
        assert simulate_max_wait(arrivals_by_date[date], cap) <= max_triggers
        assert (
            cap == 1
            or simulate_max_wait(arrivals_by_date[date], cap - 1) > max_triggers
        )
