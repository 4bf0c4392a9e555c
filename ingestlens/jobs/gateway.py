"""Gateway job: ingest posted envelopes and write messages, notices and acknowledgements."""

import logging
import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit, octet_length, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ingestlens import defaults
from ingestlens.operators.gateway import (
    build_acknowledgements,
    mark_publish_failed,
    ingest_notices,
    parse_requests,
    summarize_requests,
    explode_records,
)
from ingestlens.operators.reuse import materialize
from ingestlens.schemas import ACKNOWLEDGEMENT_SCHEMA, NOTICE_SCHEMA
from ingestlens.sources.outputs import AppendOnlyLog
from ingestlens.sources.topics import Topic
from ingestlens.streaming.runner import batch_key, start_stream

_logger = logging.getLogger(__name__)

# Matches errors from writes interrupted by job shutdown. These writes are retried on restart.
_CANCELLATION_PATTERN = re.compile(
    r"Interrupted(IO)?Exception|ClosedByInterrupt|Job \d+ cancelled"
)


@dataclass(frozen=True)
class Gateway:
    """Publishes to `topic` and writes logs to `folder`. `max_bytes=None` allows any body size."""

    topic: Topic
    folder: str
    max_bytes: int | None = defaults.MAX_BODY_BYTES

    @property
    def notices(self) -> AppendOnlyLog:
        return AppendOnlyLog(f"{self.folder}/notices", NOTICE_SCHEMA)

    @property
    def acknowledgements(self) -> AppendOnlyLog:
        return AppendOnlyLog(f"{self.folder}/acknowledgements", ACKNOWLEDGEMENT_SCHEMA)

    def ingest(self, requests: DataFrame, key: str | None = None) -> None:
        """Publish accepted requests and write their notices, then acknowledge all requests.

        If publishing fails, the affected requests get a 500 response and no notice. They are not
        retried, and the next call tries the topic again. Each body is parsed once, before
        publishing, so input errors are raised rather than mistaken for an outage. Calls with the
        same `key` are idempotent.
        """
        if key and self.acknowledgements.has(requests.sparkSession, key):
            return
        parsed = materialize(parse_requests(requests, self.max_bytes))
        try:
            self.topic.publish(explode_records(parsed).select("value"), key)
        except Exception as exc:
            if _CANCELLATION_PATTERN.search(str(exc)):
                raise
            _logger.warning("answering 500, since the topic failed: %s", exc)
            parsed = mark_publish_failed(parsed)
        else:
            self.notices.append(ingest_notices(summarize_requests(parsed)), key)
        self.acknowledgements.append(build_acknowledgements(parsed), key)

    def ingest_now(self, bodies: DataFrame, key: str | None = None) -> None:
        """Ingest (request_id, body) rows as requests, using the current time as arrival time."""
        request_metadata = {
            "arrived_at": current_timestamp(),
            "content_length": octet_length("body"),
            "broker_ok": lit(True),
        }
        self.ingest(bodies.withColumns(request_metadata), key)

    def start(
        self, envelopes: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that ingests each outbox envelope once."""

        def ingest_batch(batch: DataFrame, batch_id: int) -> None:
            # This ID only labels acknowledgements and notices; it is not a join or dedup key.
            request_id = xxhash64("file_id", "chunk_no", "sent_at").alias("request_id")
            self.ingest_now(
                batch.select(request_id, "body"), batch_key(batch, batch_id)
            )

        return start_stream(
            envelopes, ingest_batch, f"{self.folder}/gateway_checkpoint", every
        )
