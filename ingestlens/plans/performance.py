"""Plans that evaluate consumer performance from the notice and metrics logs."""

from pyspark.sql import DataFrame, SparkSession

from ingestlens.analytics import backlog, batches, capacity, regimes, regressions
from ingestlens.plans.inputs import read_batches, read_reports
from ingestlens.sources.tables import read_table


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up batch metrics by minute, hour and day.

    Reports are deduplicated by batch. Mean latency is weighted by batch size, since a mean of means
    would overweight idle batches. Returns one row per `grain` and period.
    """
    return batches.roll_up_batch_metrics(read_batches(spark, data_dir))


def measured_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's reported throughput with its throughput over actual elapsed time.

    Reports divide by the configured interval, which overstates throughput when a batch overruns.
    This divides each batch's count by the seconds since the previous batch, including idle time.
    """
    return batches.compute_elapsed_throughput(read_batches(spark, data_dir))


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches with duplicate reports and measure how much they inflate the stored total.

    The dashboard sums every report, so a replay hides real lag. Returns one row per such batch with
    its message count, distinct arrival times as `attempts`, and the number of overcounted records.
    """
    return batches.find_replayed_batches(read_reports(spark, data_dir))


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose latency is an outlier for their size.

    Large batches are inherently slower, so each is compared with batches of the same order of
    magnitude. Returns those whose robust z-score (`score`) is beyond 3.5, with their class median.
    """
    return batches.find_latency_outliers(read_batches(spark, data_dir))


def batch_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batches into operating regimes by size and latency.

    K-means on the log-transformed features finds three regimes, typically idle, loaded and catching
    up, numbered by size. Returns one row per batch with its features, regime and regime centroid.
    """
    return regimes.cluster_batches(read_batches(spark, data_dir))


def backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of high lag, with their peak and recovery time.

    Summarizes a stress test. An episode lasts while the lag exceeds 10,000 records, and
    `recovery_seconds` is measured from its peak to its end. End and recovery time are both null for
    an ongoing episode.
    """
    return backlog.find_high_lag_periods(
        _read_notices(spark, data_dir), read_batches(spark, data_dir)
    )


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the gateway kept ingesting while the consumer reported nothing.

    A stall is a gap of over ten seconds before the next report, or a gap with no subsequent report.
    Returns one row per stall with its start, end, and the notices and records that accumulated.
    """
    return backlog.find_consumer_stalls(
        _read_notices(spark, data_dir), read_batches(spark, data_dir)
    )


def queue_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's queue wait time, assuming FIFO order.

    Independent of sender clocks: a request is complete once the stored total reaches the ingested
    total up to and including it. Returns one row per notice with the completing batch and the wait.
    """
    return backlog.compute_queue_wait_times(
        _read_notices(spark, data_dir), read_batches(spark, data_dir)
    )


def latency_backlog_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mean batch latency on the preceding backlog, to estimate delay from lag.

    Returns one row with the least-squares fit: `intercept` is the latency with an empty queue, and
    `slope` is the additional seconds per queued record.
    """
    return regressions.fit_latency_by_backlog(
        _read_notices(spark, data_dir), read_batches(spark, data_dir)
    )


def ingest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the records ingested in the next ten seconds from the previous thirty seconds.

    Gives early warning of a backlog, using one linear model fitted to the full history. Returns one
    row per window with traffic: its record count, and the next window's count and its `forecast`.
    """
    return regressions.forecast_ingest(_read_notices(spark, data_dir))


def smallest_batch_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest micro-batch size cap that would have kept every wait within a target.

    Used to size the consumer. Returns one row per day and target of 1, 5, 15 or 30 triggers, with
    the `min_cap` that meets the target and whether the default cap does.
    """
    return capacity.compute_min_batch_caps(_read_notices(spark, data_dir))


def _read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_notices")
