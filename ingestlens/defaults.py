"""Default pipeline settings. Every job that uses one also accepts it as an argument."""

from datetime import timedelta

# Generator
ROWS = 1_000_000
SHARDS = 100
SEED = 0

# Dispatcher
ENVELOPE_SIZE = 500
CONCURRENCY = 10

# Gateway
MAX_BODY_BYTES = 50 * 1024 * 1024
KEEP_ALIVE = timedelta(seconds=65)

# Consumer
INTERVAL = timedelta(seconds=2)
BATCH_CAP = 100_000
# Stress tests use a lower cap so that even a small capture takes several batches to drain.
DRILL_BATCH_CAP = 10_000

# Dashboard
TICK = timedelta(milliseconds=250)
SAMPLES_PER_TICK = 20
FEED_LINES = 50

# Consumer lag is considered high once it exceeds the row count of one default shard.
LAG_THRESHOLD = ROWS // SHARDS
