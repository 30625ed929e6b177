"""Batched, at-least-once delivery of requests from the executors to an external system.

A request has a ``request_key`` and a text ``body``. Spark may rerun a task, so receivers must deduplicate by key.
It may also have a ``lane`` (an ordering key, such as a service or login) and a ``sequence`` (an array of numbers
giving its order within the lane).
"""

import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.functions.dates import timestamp_literal
from tallyloom.functions.numeric import zero_if_null
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.patches import earliest_row, latest_row
from tallyloom.sources.files import append_writer
from tallyloom.sources.sending import (
    Batch,
    RetryPolicy,
    Refusal,
    Request,
    Sender,
    Transport,
)
from tallyloom.sources.stores import AppendTable
from tallyloom.workspace import literal_table, new_folder, path_exists, qualified_path

REQUEST_SCHEMA = "request_key string, body string"
STORED_SCHEMA = f"{REQUEST_SCHEMA}, lane string, sequence array<bigint>"
_ATTEMPT_SCHEMA = (
    "request_key string, error string, refused boolean, lane string, body string"
)
OUTCOME_SCHEMA = f"{_ATTEMPT_SCHEMA}, run_no int, attempted_at timestamp_ntz"

# HTTP statuses that indicate an invalid request: malformed, not found or gone, too large, or an unsupported type.
REJECTION_STATUSES = (400, 404, 410, 413, 415, 422)


class DeliveryError(RuntimeError):
    """Raised when some requests could not be delivered. They remain in the outbox for the next run."""


class Outbox:
    """Persists requests before sending, along with their corrections and outcomes. ``error`` is null on success."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._requests = AppendTable(spark, f"{folder}/requests", ["request_key"])
        self._corrections = AppendTable(
            spark, f"{folder}/corrections", ["request_key", "revision"]
        )
        self._outcomes = AppendTable(
            spark, f"{folder}/outcomes", ["request_key", "run_no"]
        )

    def enqueue(self, requests: DataFrame) -> None:
        """Append the requests whose key is not already in the outbox."""
        self._requests.append_missing(requests.to(StructType.fromDDL(STORED_SCHEMA)))

    def mend(self, corrections: DataFrame) -> None:
        """Update the ``body`` of dead letters by ``request_key``, preserving delivery order. Other keys are ignored."""
        revision = (
            self._corrections.read("revision int")
            .agg(zero_if_null(F.max("revision")))
            .first()[0]
            + 1
        )
        matched = corrections.select("request_key", "body").join(
            self.dead_letters(), "request_key", "semi"
        )
        append_writer(matched.withColumn("revision", lit(revision))).parquet(
            self._corrections.path
        )

    def requests(self) -> DataFrame:
        """Return the stored requests, each with its latest body."""
        stored = self._requests.read(STORED_SCHEMA)
        if not path_exists(self.spark, self._corrections.path):
            return stored
        latest = latest_row(
            self._corrections.read(f"{REQUEST_SCHEMA}, revision int"),
            ["request_key"],
            ["revision"],
        )
        with_corrections = stored.join(
            latest.withColumnRenamed("body", "mended"), "request_key", "left"
        )
        return with_corrections.withColumn("body", coalesce("mended", "body")).select(
            stored.columns
        )

    def outcomes(self) -> DataFrame:
        return self._outcomes.read(OUTCOME_SCHEMA)

    def delivered_keys(self) -> DataFrame:
        return self.outcomes().filter(isnull("error")).select("request_key")

    def undelivered(self) -> DataFrame:
        """Return the stored requests that have no successful attempt."""
        return self.requests().join(self.delivered_keys(), "request_key", "anti")

    def dead_letters(self) -> DataFrame:
        """Return the latest failure of each undelivered request: its key, lane, body and the response as ``error``."""
        failures = (
            self.outcomes()
            .filter(isnotnull("error"))
            .join(self.delivered_keys(), "request_key", "anti")
        )
        return latest_row(failures, ["request_key"], ["run_no"])

    def statuses(self) -> DataFrame:
        """Return each request's key, lane and ``outcome``, and the runs in which it was first rejected and delivered.

        ``outcome`` is ``delivered``, ``refused`` (rejected by the receiver), ``failed`` (any other error), ``held``
        (blocked by an earlier dead letter in its lane, identified by ``blocked_by``) or ``waiting``.
        """
        history = (
            self.outcomes()
            .groupBy("request_key")
            .agg(
                F.min(when(col("refused"), col("run_no"))).alias("refused_run"),
                F.min(when(isnull("error"), zero_if_null("run_no"))).alias(
                    "delivered_run"
                ),
                F.max(struct("run_no", "refused")).alias("last"),
            )
        )
        requests = (
            self._requests.read(STORED_SCHEMA)
            .drop("body")
            .join(history, "request_key", "left")
        )
        sort_key = struct("sequence", "request_key")
        blockers = requests.filter(
            isnotnull("last") & isnull("delivered_run") & isnotnull("sequence")
        )
        requests = lookup_join(
            requests,
            blockers.groupBy("lane").agg(F.min(sort_key).alias("blocker")),
            "lane",
            "left",
            match_nulls=True,
        )
        is_blocked = isnull("last") & (col("blocker") < sort_key)
        outcome = when(isnotnull("delivered_run"), "delivered").when(
            col("last.refused"), "refused"
        )
        outcome = (
            outcome.when(isnotnull("last"), "failed")
            .when(is_blocked, "held")
            .otherwise("waiting")
        )
        blocked_by = when(is_blocked, col("blocker.request_key")).alias("blocked_by")
        return requests.select(
            "request_key",
            "lane",
            outcome.alias("outcome"),
            "refused_run",
            "delivered_run",
            blocked_by,
        )

    def deliver(
        self,
        transport: Transport,
        batch_size: int = 2_000,
        *,
        in_order: bool = False,
        set_aside: bool = False,
        retry_policy: RetryPolicy = RetryPolicy(),
    ) -> int:
        """Send the undelivered requests under a new run number and return how many were attempted.

        Failed batches are bisected so that only the failing requests become dead letters. With ``in_order``, a single
        task sends each lane in sequence order, and a failure blocks the rest of that lane. Failures raise
        ``DeliveryError`` after all outcomes are recorded; ``set_aside`` exempts requests that the receiver rejected.
        """
        attempt_type = to_arrow_type(StructType.fromDDL(_ATTEMPT_SCHEMA))

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sender = Sender(transport, batch_size, in_order, retry_policy)
            for batch in batches:
                outcomes = list(sender.send(map(Request, *batch.to_pydict().values())))
                yield pa.RecordBatch.from_struct_array(pa.array(outcomes, attempt_type))

        is_first_run = not path_exists(self.spark, self._outcomes.path)
        run_no = (
            1
            if is_first_run
            else self.outcomes().agg(zero_if_null(F.max("run_no"))).first()[0] + 1
        )
        failed_keys = (
            self.outcomes()
            .filter(isnotnull("error"))
            .select("request_key", lit(True).alias("failed"))
        )
        pending = self.undelivered().join(failed_keys.distinct(), "request_key", "left")
        pending = pending.repartition("lane") if in_order else pending
        pending = pending.sortWithinPartitions("lane", "sequence", "request_key")
        pending = pending.select("request_key", "body", "lane", isnotnull("failed"))
        attempts = pending.mapInArrow(send_partition, _ATTEMPT_SCHEMA)
        audit_columns = {
            "run_no": lit(run_no),
            "attempted_at": timestamp_literal(datetime.now(timezone.utc)),
        }
        append_writer(attempts.withColumns(audit_columns)).parquet(self._outcomes.path)

        is_failure = isnotnull("error") & ~(col("refused") & set_aside)
        sample_error = F.min(
            when(is_failure, concat_ws(" ", "request_key", "lane", "error"))
        )
        run_outcomes = self.outcomes().filter(col("run_no") == run_no)
        num_sent, num_failed, sample_error = run_outcomes.agg(
            count("*"), count_if(is_failure), sample_error
        ).first()
        if num_failed:
            raise DeliveryError(
                f"{num_failed} of {num_sent} requests failed, for example {sample_error}"
            )
        return num_sent


class FolderTransport:
    """Writes each batch as a JSON Lines file to a folder accessible from all executors.

    The optional ``inspect`` hook runs before each write and may raise ``Refusal`` on behalf of the consumer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inspect: Transport | None = None
    ):
        self.folder = folder
        self.inspect = inspect
        # Tasks write through Arrow file systems, which use the s3 scheme instead of Hadoop's s3a.
        self._uri = re.sub("^s3a:", "s3:", qualified_path(spark, folder))

    def __call__(self, batch: Batch) -> None:
        if self.inspect:
            self.inspect(batch)
        file_system, folder = FileSystem.from_uri(self._uri)
        now, file_name = time.time_ns(), uuid.uuid4().hex
        records = (
            {
                "request_key": key,
                "body": body,
                "lane": batch.lanes[key],
                "arrival": [now, index],
            }
            for index, (key, body) in enumerate(batch.items())
        )
        file_system.create_dir(folder)
        # Write, then rename: readers skip underscore-prefixed files, so they never see a partial batch.
        with file_system.open_output_stream(f"{folder}/_{file_name}") as stream:
            stream.write(
                "".join(json.dumps(record) + "\n" for record in records).encode()
            )
        file_system.move(f"{folder}/_{file_name}", f"{folder}/{file_name}.jsonl")

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Return the received requests deduplicated by key, keeping the earliest. ``arrival`` gives their order."""
        schema = f"{REQUEST_SCHEMA}, lane string, arrival array<bigint>"
        if not path_exists(spark, self.folder):
            return literal_table(spark, [], schema)
        return earliest_row(
            spark.read.schema(schema).json(self.folder), ["request_key"], ["arrival"]
        )

    def received(self, spark: SparkSession) -> DataFrame:
        """Return the key and body of each received request."""
        return self.arrivals(spark).drop("lane", "arrival")


class Channel:
    """A job's outbox and transport, in a store other jobs may share. Delivers to ``received/<name>`` by default."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str | None,
        name: str,
        transport: Transport | None,
        inspect: Transport | None = None,
    ):
        self.store_dir = store_dir or new_folder(spark, name)
        self.outbox = Outbox(spark, f"{self.store_dir}/outbox/{name}")
        self.transport = transport or FolderTransport(
            spark, f"{self.store_dir}/received/{name}", inspect
        )

    def send(self, requests: DataFrame, *, in_order: bool = False) -> None:
        """Enqueue new requests, then deliver them along with any left undelivered by earlier runs."""
        self.outbox.enqueue(requests)
        self.flush(in_order=in_order)

    def flush(self, *, in_order: bool = False) -> None:
        self.outbox.deliver(self.transport, in_order=in_order)

    def accepted(self) -> DataFrame:
        """Return the transport's ``arrivals``, or the outbox's delivered requests if the receiver cannot be read."""
        if isinstance(self.transport, FolderTransport):
            return self.transport.arrivals(self.outbox.spark)
        delivered = self.outbox.requests().join(
            self.outbox.delivered_keys(), "request_key", "semi"
        )
        return delivered.select(
            "request_key", "body", "lane", col("sequence").alias("arrival")
        )


class HttpTransport:
    """Posts each body to ``url`` with the percent-encoded request key in an ``Idempotency-Key`` header.

    ``{lane}`` in the URL is replaced with the request's lane, as in ``https://search.example/users/_update/{lane}``.
    """

    # Each request is a separate HTTP call, so a batch size of 1 avoids resending one because a later one failed.
    batch_size = 1

    def __init__(
        self,
        url: str,
        headers: Mapping[str, str] | None = None,
        timeout: float = 10.0,
        opener: Callable = urllib.request.urlopen,
    ):
        self.url = url
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self.timeout = timeout
        self.opener = opener

    def __call__(self, batch: Batch) -> None:
        for key, body in batch.items():
            url = re.sub(
                r"\{lane\}",
                lambda _: urllib.parse.quote(batch.lanes[key], safe=""),
                self.url,
            )
            headers = {**self.headers, "Idempotency-Key": urllib.parse.quote(key)}
            request = urllib.request.Request(url, body.encode(), headers, method="POST")
            try:
                with self.opener(request, timeout=self.timeout) as response:
                    response.read()
            except urllib.error.HTTPError as exc:
                if exc.code not in REJECTION_STATUSES:
                    raise
                raise Refusal(
                    f"{exc.code} {exc.read(2_000).decode(errors='replace')}"
                ) from exc
