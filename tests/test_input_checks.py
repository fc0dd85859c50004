"""Odd inputs of the readers and type checks, each with its expected answer written out."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions.json import is_json_object
from tillroll.operators.keys import orphan_keys
from tillroll.plans import analytics
from tillroll.plans.typed import canonical_uuid
from tillroll.sources.documents import read_document_pages
from tillroll.sources.store_api import fetch_store_responses

UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"


@pytest.mark.parametrize("body, expected", [
    ('{"a":"1"}', True), ('\n\t{"a":"1"} ', True), ("{}", True), ('{"a":"1"} junk', False), ('{"a":1}, {"b":2}', False),
    ('[{"a":"1"}]', False), ('"text"', False), ("5", False), ("", False), (None, False), ('{"a":', False)])
def test_only_single_objects_are_json_objects(spark, body, expected):
    row = spark.createDataFrame([(body,)], "body string").select(is_json_object("body")).first()
    assert row[0] is expected


@pytest.mark.parametrize("text, expected", [
    (UUID, UUID), (UUID.upper(), UUID), ("{" + UUID + "}", UUID), (UUID.replace("-", ""), UUID),
    ("{" + UUID, None), (UUID + "}", None), (UUID[:-1], None), (None, None)])
def test_uuid_takes_both_braces_or_none(spark, text, expected):
    assert spark.createDataFrame([(text,)], "u string").select(canonical_uuid(F.col("u"))).first()[0] == expected


def test_pages_of_equally_named_files_stay_apart(spark, scratch):
    for folder in ("a", "b"):
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/cards.pdf", "w") as f:
            f.write(folder)
    pages = read_document_pages(spark, scratch, lambda content: [content.decode()], glob="*.pdf").collect()
    assert {p.page_text for p in pages} == {"a", "b"} and len({p.page_id for p in pages}) == 2


def test_response_ids_never_repeat_across_crawls(spark):
    crawls = [fetch_store_responses(spark, count, lambda n: (200, "{}"), 2, attempt) for attempt, count in enumerate((5, 3, 7))]
    ids = [r.response_id for c in crawls for r in c.collect()]
    assert len(set(ids)) == len(ids) == 15 and ids == sorted(ids)


def test_used_keys_are_distinct_before_their_join(spark):
    orders = spark.createDataFrame([("S1", "U1", "C1")] * 50, "store_code string, user_uuid string, card_number string")
    stores = spark.createDataFrame([(0, "S1", "Local", "GB", None), (1, "S2", "Local", "GB", None)],
                                   "index long, store_code string, store_type string, country_code string, opening_date date")
    left = analytics.stores_without_sales(stores, orders)
    assert [r.store_code for r in left.collect()] == ["S2"]
    assert "Aggregate" in left._jdf.queryExecution().optimizedPlan().toString()
    facts = orders.unionByName(orders.withColumn("store_code", F.lit("S9")))
    assert [tuple(r) for r in orphan_keys(facts, "store_code", stores, "store_code").collect()] == [("S9", 50)]
