"""Document and API readers round-trip offline; linkage and quarantine match brute force."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq

from test_operators import _union_find
from tillroll.plans import jobs, linkage
from tillroll.plans.cleaning import Cleaned
from tillroll.sources import documents, store_api
from tillroll.sources.raw import RawSources


def test_document_pages_round_trip(spark, small, scratch):
    pages = pq.read_table(f"{small}/card_pages.parquet").to_pylist()
    by_file: dict[str, list[str]] = {}
    for p in sorted(pages, key=lambda p: (p["file_name"], p["page_no"])):
        by_file.setdefault(p["file_name"], []).append(p["page_text"])
    for name, texts in by_file.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write("\f".join(texts).encode())

    def decode(blob: bytes) -> list[str]:
        return blob.decode().split("\f")

    read = documents.read_document_pages(spark, scratch, decode)
    got = sorted((r["file_name"], r["page_no"], r["page_text"]) for r in read.collect())
    assert got == sorted((p["file_name"], p["page_no"], p["page_text"]) for p in pages)
    rows = documents.extract_card_rows(read).count()
    assert rows == jobs.extract_card_rows(spark, small).count()


def test_store_api_fetch_with_fake_transport(spark):
    # A made-up API for the test: store 2 fails, the others answer with a small record.
    def fetch(n: int):
        if n == 2:
            return 503, None
        return 200, json.dumps({"index": n, "store_code": f"GB-{n:08d}", "staff_numbers": "5"})

    responses = store_api.fetch_store_responses(spark, 5, fetch, num_partitions=3)
    landed = store_api.land_store_rows(responses)
    assert sorted(r["index"] for r in landed.collect()) == [0, 1, 3, 4]
    assert [r["store_number"] for r in store_api.stores_without_success(responses).collect()] == [2]


def test_user_identity_clusters_match_brute_force(spark, data_root):
    source = os.path.join(data_root, "odd")
    users = pq.read_table(f"{source}/legacy_users.parquet").to_pylist()
    edges = []
    for field, norm in (("email_address", lambda v: v.strip().lower()),
                        ("phone_number", lambda v: re.sub(r"[^0-9]", "", v))):
        first = {}
        for u in sorted(users, key=lambda u: u["index"]):
            v = u[field]
            if v is None:
                continue
            k = norm(v)
            if not k or (field == "email_address" and k == "null") or (field == "phone_number" and len(k) < 7):
                continue
            if k in first:
                edges.append((u["index"], first[k]))
            else:
                first[k] = u["index"]
    comp = _union_find(edges)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    expected = sorted((n, c, sizes[c]) for n, c in comp.items())
    got = sorted(tuple(r) for r in linkage.user_identity_clusters(spark, RawSources(spark, source).legacy_users)
                 .collect())
    assert got == expected


def test_shared_card_groups_match_brute_force(spark, small):
    orders = Cleaned(RawSources(spark, small)).orders
    pairs = {(r["user_uuid"], r["card_number"]) for r in orders.collect()
             if r["user_uuid"] is not None and r["card_number"] is not None}
    comp = _union_find([("u:" + u, "c:" + c) for u, c in pairs])
    groups = {}
    for n, c in comp.items():
        groups.setdefault(c, []).append(n)
    expected = []
    for members in groups.values():
        us = sorted(m[2:] for m in members if m.startswith("u:"))
        cs = [m for m in members if m.startswith("c:")]
        if len(us) >= 2:
            expected += [(u, us[0], len(us), len(cs)) for u in us]
    got = sorted(tuple(r) for r in linkage.shared_card_user_groups(spark, orders).collect())
    assert got == sorted(expected)


def test_quarantine_accounts_for_every_dropped_row(spark, data_root):
    source = os.path.join(data_root, "odd")
    audit = {r["source"]: r for r in jobs.cleaning_audit(spark, source).collect()}
    rejected = jobs.quarantine_rejected_rows(spark, source)
    per_source = {r["source"]: r["count"] for r in rejected.groupBy("source").count().collect()}
    malformed = documents.malformed_card_lines(RawSources(spark, source).card_pages).count()
    assert per_source.get("legacy_users", 0) == audit["legacy_users"]["rows_dropped"]
    assert per_source.get("product_sheet", 0) == audit["product_sheet"]["rows_dropped"]
    assert per_source.get("order_times", 0) == audit["order_times"]["rows_dropped"]
    assert per_source.get("card_pages", 0) + malformed == audit["card_pages"]["rows_dropped"]
    assert per_source.get("store_responses", 0) == audit["store_responses"]["rows_dropped"]
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"duplicate_email", "missing_date", "bad_payment_date", "missing_staff",
                       "missing_code_or_type", "duplicate_row", "missing_code", "missing_uuid", "no_success"}
