"""Message queues. An address is either a Kafka topic (kafka://HOST:PORT/TOPIC) or a table root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from speciesmill.sources.external import KafkaTopic
from speciesmill.sources.schemas import TABLE_SCHEMAS
from speciesmill.sources.sinks import Output


def is_kafka_address(address: str) -> bool:
    return address.startswith("kafka://")


def send(messages_df: DataFrame, address: str, table_name: str) -> None:
    """Publish messages to a Kafka topic, or append them to a table, skipping any it already contains."""
    if is_kafka_address(address):
        KafkaTopic.at(address).send(messages_df)
    else:
        queue = Output(messages_df.sparkSession, address).journal(
            table_name, TABLE_SCHEMAS["request_messages"]
        )
        queue.append_new(messages_df, ["msg_partition", "msg_offset"])
