"""Streaming delivery of shards to an external service as their folders are committed."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ingestlens import defaults
from ingestlens.jobs.dispatch import Outbox, dispatch, dispatch_listed
from ingestlens.operators.shards import with_request_id
from ingestlens.sources.delivery import RESPONSE_SCHEMA, Transport, post_envelopes
from ingestlens.sources.outputs import AppendOnlyLog
from ingestlens.streaming.dispatcher import VolumeWatcher, start_dispatcher


@dataclass(frozen=True)
class EnvelopeSender:
    """Writes each micro-batch of shards to `outbox` as envelopes and posts them via `transport`.

    Records are timestamped when their envelope is sent. Failures are logged and not retried.
    Outcomes are committed per micro-batch, and a restart posts only envelopes without an outcome.
    """

    outbox: Outbox
    transport: Transport
    size: int = defaults.ENVELOPE_SIZE
    concurrency: int = defaults.CONCURRENCY

    @property
    def outcomes(self) -> AppendOnlyLog:
        return AppendOnlyLog(
            f"{self.outbox.folder}/outcomes",
            f"file_id {self.outbox.id_type}, chunk_no bigint, first_line_no bigint, "
            f"record_count bigint, sent_at timestamp, {RESPONSE_SCHEMA}",
        )

    def start(
        self, files: DataFrame, lines: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Deliver the shards in a stream of captured `files`, reading their content from `lines`."""

        def send_batch(shards: DataFrame, key: str) -> None:
            dispatch(shards, lines, self.outbox, self.size, key=key)
            self._post(lines.sparkSession, key)

        return start_dispatcher(
            files, send_batch, f"{self.outbox.folder}/checkpoint", every
        )

    def watch(
        self, spark: SparkSession, root: str, every: timedelta | None = None
    ) -> None:
        """Deliver new shards anywhere under `root`. If `every` is set, poll until interrupted."""

        def send_batch(shards: DataFrame, key: str) -> None:
            for entry_key in dispatch_listed(
                spark, shards, self.outbox, self.size, key=key
            ):
                self._post(spark, entry_key)

        def start_query(files: DataFrame) -> StreamingQuery:
            return start_dispatcher(
                files, send_batch, f"{self.outbox.folder}/checkpoint", every
            )

        VolumeWatcher(root, self.outbox).feed(spark, start_query, every)

    def _post(self, spark: SparkSession, key: str) -> None:
        envelopes = with_request_id(self.outbox.envelopes.read(spark, key))
        log = self.outcomes
        log.append(
            post_envelopes(
                envelopes,
                self.transport,
                log.schema,
                self.concurrency,
                _refresh_sent_at,
            ),
            key,
        )


def _refresh_sent_at(envelope: dict) -> dict:
    """Set `sent_at` to the current time on the envelope and on every record in its body.

    String replacement is safe because the old value, set when the envelope was built, is the last
    field of every record and is later than any timestamp in the source shard.
    """
    now = datetime.now(UTC)
    old_ts = envelope["sent_at"]
    new_ts = f"{now:%Y-%m-%d %H:%M:%S.%f}"
    body = envelope["body"].replace(
        f'"sent_at":"{old_ts}"}}', f'"sent_at":"{new_ts}"}}'
    )
    return {**envelope, "sent_at": now, "body": body}
