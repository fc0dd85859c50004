"""The store API: partitioned fetching of store records and landing of their responses.

The API answers one JSON object per store number. :func:`fetch_store_responses` spreads the
store numbers over tasks, each calling a caller-supplied transport, so requests run in parallel
and their raw bodies are staged once. :func:`land_store_rows` turns staged responses into one flat
raw row per store from its latest successful answer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.json import is_json_object, json_text_fields

# Top-level keys of a store record, in landed column order.
STORE_FIELDS = ("address", "longitude", "lat", "locality", "store_code", "staff_numbers",
                "opening_date", "store_type", "latitude", "country_code", "continent")

# More stores than any crawl asks for.
ATTEMPT_STEP = 1 << 32

RESPONSE_SCHEMA = ("response_id BIGINT, store_number BIGINT, status INT, "
                   "fetched_at TIMESTAMP_NTZ, body STRING")


def fetch_store_responses(spark: SparkSession, store_count: int,
                          fetch: Callable[[int], tuple[int, str | None]],
                          num_partitions: int = 8, attempt: int = 0) -> DataFrame:
    """Calls ``fetch(store_number)`` for every store ``0..store_count-1`` across tasks.

    ``fetch`` returns ``(status, body)``; it owns the transport, credentials and timeouts. The
    result has the staged-response layout; ``response_id`` is the attempt
    times ``ATTEMPT_STEP`` plus the store number, so that responses of later attempts sort after
    earlier ones and no id repeats when the number of stores changes. Times are in UTC. Write the result
    once before using it: recomputing it would repeat the requests.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for n in batch["id"]:
                status, body = fetch(int(n))
                rows.append((attempt * ATTEMPT_STEP + int(n), int(n), int(status),
                             _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), body))
            yield pd.DataFrame(rows, columns=["response_id", "store_number", "status",
                                              "fetched_at", "body"])

    ids = spark.range(0, store_count, 1, numPartitions=max(1, num_partitions))
    return ids.mapInPandas(call, RESPONSE_SCHEMA)


def successful(responses: DataFrame) -> DataFrame:
    """Status 200 responses whose body is a JSON object."""
    return responses.where((F.col("status") == 200) & is_json_object("body"))


def rejected_successes(responses: DataFrame) -> DataFrame:
    """Status 200 responses whose body is not a JSON object; these go to quarantine."""
    return responses.where((F.col("status") == 200) & ~is_json_object("body"))


def land_store_rows(responses: DataFrame) -> DataFrame:
    """One flat raw row per store from its latest successful response.

    The latest is the greatest ``fetched_at``, ties going to the greatest ``response_id``; it is
    chosen by an aggregation, so a store fetched many times costs one partial row per task.
    ``index`` is the store number; the other columns are the body's top-level keys as text.
    """
    latest = (successful(responses)
              .groupBy("store_number")
              .agg(F.max(F.struct("fetched_at", "response_id", "body")).alias("latest")))
    fields = json_text_fields(F.col("latest.body"), STORE_FIELDS)
    return latest.select(F.col("store_number").alias("index"),
                         *[fields[name].alias(name) for name in STORE_FIELDS])


def stores_without_success(responses: DataFrame) -> DataFrame:
    """Store numbers that were asked for but never answered successfully."""
    asked = responses.select("store_number").distinct()
    answered = successful(responses).select("store_number")
    return asked.join(answered, on="store_number", how="left_anti")
