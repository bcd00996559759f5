"""Kafka, JDBC and HTTP I/O. Kafka and JDBC require their connectors on the Spark classpath."""

from __future__ import annotations

import http.client
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speciesmill.errors import JobError
from speciesmill.session import checkpoint, map_batches
from speciesmill.sources.schemas import TABLE_SCHEMAS

MAX_CONCURRENT_DOWNLOADS = 16


class KafkaTopic(NamedTuple):
    """A Kafka topic whose records are mapped to the `request_messages` schema."""

    servers: str
    name: str

    @classmethod
    def at(cls, address: str) -> KafkaTopic:
        servers, _, name = address.removeprefix("kafka://").partition("/")
        if not (address.startswith("kafka://") and servers and name):
            raise JobError(
                f"Expected a topic as kafka://HOST:PORT[,HOST:PORT]/TOPIC, not {address}."
            )
        return cls(servers, name)

    def stream(self, spark: SparkSession, messages_per_batch: int) -> DataFrame:
        """Stream from the earliest offsets, using all cores even if the topic has fewer partitions."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": messages_per_batch,
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages_df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages_df).write.format("kafka").options(**options).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("appended_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Key records by partition and offset so consumers or log compaction can deduplicate resends after a restart."""
    return messages_df.select(
        F.concat_ws("-", "msg_partition", "msg_offset").alias("key"),
        F.col("payload").alias("value"),
    )


class JdbcTable(NamedTuple):
    """A database table accessed through a JDBC URL."""

    url: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("fetchsize", 10_000).jdbc(self.url, self.name)

    def append(self, df: DataFrame, max_connections: int = 16) -> None:
        """Insert rows in one transaction per connection, creating the table if it does not exist."""
        df.write.options(numPartitions=max_connections, batchsize=1000).jdbc(
            self.url, self.name, mode="append"
        )

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose integer keys are not yet in the table. Only keys within the input's key range are read."""
        self.append(df.limit(0))
        key_ranges = df.agg(*(F.array(F.min(key), F.max(key)) for key in keys)).first()
        in_range = reduce(
            and_, (F.col(key).between(*bounds) for key, bounds in zip(keys, key_ranges))
        )
        # Checkpoint the existing keys before inserting; otherwise a retried task would see some of its own writes.
        existing_keys_df = checkpoint(
            self.read(df.sparkSession).where(in_range).select(*keys)
        )
        self.append(
            df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)
        )


def http_get(url: str, timeout_seconds: float) -> tuple[int, bytes | None]:
    """Return a URL's status and body, omitting the body if it misses the deadline. Only HTTP(S) URLs are allowed."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not an HTTP address: {url}")
    deadline = time.monotonic() + timeout_seconds
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            body = bytearray()
            while chunk := response.read1(1 << 16):
                body += chunk
                if time.monotonic() > deadline:
                    return response.status, None
            return response.status, bytes(body)
    except urllib.error.HTTPError as error:
        return error.code, None


def download(
    urls: DataFrame,
    timeout_ms: int,
    get: Callable[[str, float], tuple[int, bytes | None]] = http_get,
) -> DataFrame:
    """Fetch each `image_url` on the executors into a `web_images` row. A failed request has a null status."""
    schema = StructType.fromDDL(TABLE_SCHEMAS["web_images"])
    arrow_schema = to_arrow_schema(schema)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(MAX_CONCURRENT_DOWNLOADS) as pool:
            for batch in batches:
                for start in range(0, len(batch), MAX_CONCURRENT_DOWNLOADS):
                    url_chunk = (
                        batch["image_url"]
                        .slice(start, MAX_CONCURRENT_DOWNLOADS)
                        .to_pylist()
                    )
                    responses = pool.map(
                        partial(_fetch_url, get, timeout_ms), url_chunk
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    # URL rows are small but slow to fetch, so Spark's size-based partitioning would create too few tasks.
    repartitioned_df = urls.select("image_url").repartition(
        urls.sparkSession.sparkContext.defaultParallelism, "image_url"
    )
    return map_batches(repartitioned_df, fetch_batches, schema)


def _fetch_url(
    get: Callable[[str, float], tuple[int, bytes | None]], timeout_ms: int, url: str
) -> dict:
    start_time = time.monotonic()
    try:
        status, content = get(url, timeout_ms / 1000)
    except (OSError, ValueError, http.client.HTTPException):
        status, content = None, None
    elapsed_ms = math.ceil(1000 * (time.monotonic() - start_time))
    return {
        "image_url": url,
        "http_status": status,
        "elapsed_ms": elapsed_ms,
        "content": content,
    }
