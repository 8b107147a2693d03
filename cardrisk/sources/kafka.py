"""Kafka-backed feed. Requires the ``spark-sql-kafka-0-10`` package."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

# Wait for all in-sync replicas, let the broker deduplicate retries, and linger briefly to batch.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "5",
}

# JAAS login module for each SASL mechanism that uses a username and password.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}

_PARTITION_BITS = 16


def _quote(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


@dataclass(frozen=True)
class SaslLogin:
    """SASL credentials for authenticating with a Kafka broker."""

    username: str
    password: str = field(repr=False)
    mechanism: str = "PLAIN"

    def options(self) -> dict[str, str]:
        if self.mechanism not in _LOGIN_MODULES:
            raise ValueError(
                f"the SASL mechanism must be one of {', '.join(_LOGIN_MODULES)}"
            )
        credentials = (
            f"username={_quote(self.username)} password={_quote(self.password)}"
        )
        return {
            "kafka.sasl.mechanism": self.mechanism,
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULES[self.mechanism]} required {credentials};",
        }


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic of transaction messages.

    ``starting_offsets`` only applies to a new checkpoint. ``max_per_trigger`` limits the micro-batch
    size, and therefore the rows that the card rules evaluate together; ``None`` disables the limit.
    """

    spark: SparkSession
    servers: str
    topic: str = "transactions"
    protocol: str = "PLAINTEXT"
    login: SaslLogin | None = None
    starting_offsets: str = "latest"
    max_per_trigger: int | None = 1_000

    def __post_init__(self) -> None:
        if self.protocol.startswith("SASL") != (self.login is not None):
            raise ValueError("a login and a SASL protocol go together")

    def _connection(self) -> dict[str, str]:
        broker_options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": self.protocol,
        }
        return broker_options | (self.login.options() if self.login else {})

    def reader_options(self) -> dict[str, str]:
        subscription = {
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
        }
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_per_trigger)}
            if self.max_per_trigger
            else {}
        )
        return self._connection() | subscription | rate_limit

    def writer_options(self) -> dict[str, str]:
        return self._connection() | _PRODUCER_OPTIONS | {"topic": self.topic}

    def subscribe(self) -> DataFrame:
        """Read the topic as a stream, deriving each message id from its offset and partition."""
        records_df = self.spark.readStream.load(format="kafka", **self.reader_options())
        return records_df.select(
            (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias(
                "message_id"
            ),
            col("timestamp").alias("arrived_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def publish(self, rows: DataFrame, write_id: str) -> None:
        """Publish messages with at-least-once delivery, since Kafka can't detect a retried write.

        Retries carry the same transaction ids, so scoring that deduplicates by id drops them.
        """
        records_df = rows.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records_df.write.save(format="kafka", mode="append", **self.writer_options())
