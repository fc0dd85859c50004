"""Sources landed from their files keep every value apart: nulls, empty texts, quotes, breaks and spaces."""

from __future__ import annotations

import csv
import json

import pytest

from tillroll.sources.landing import SourceFiles, column_profile, land_files
from tillroll.sources.raw import RawSources
from tillroll.sources.schemas import PRODUCT_SHEET

# Made-up values that file formats are apt to mix up.
AWKWARD = [None, "", "NULL", "N/A", " padded ", 'a "quoted", text', "back\\slash\\", "\\\"", "two\nlines", "carriage\rreturn", "both\r\nends", "007",
           "\ttab", "Ünï–çødé 😀", "#1", "'", "null", "[1]", "\\N", "a,b", '"', '""']


def write_csv(path, rows):
    """As the sheet is delivered: a blank header cell, nulls as nothing, everything else in quotes."""
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerow([" ", *[c.name for c in PRODUCT_SHEET.fields[1:]]])
        writer.writerows(rows)


def test_landed_tables_equal_what_was_delivered(spark, scratch):
    width = len(PRODUCT_SHEET.fields) - 1
    sheet = [(i, *(AWKWARD * 2)[i % len(AWKWARD):][:width]) for i in range(len(AWKWARD))] + [(0, *AWKWARD[:width])]
    write_csv(f"{scratch}/sheet.csv", sheet)
    times = [(i, *(AWKWARD * 2)[i:][:6]) for i in range(len(AWKWARD))]
    names = ("row_label", "timestamp", "month", "year", "day", "time_period", "date_uuid")
    with open(f"{scratch}/times.json", "w") as f:
        f.writelines(json.dumps(dict(zip(names, row))) + "\n" for row in times)
    pages = [(i, f"file {i % 3}.pdf", i, text or "") for i, text in enumerate(AWKWARD)]
    with open(f"{scratch}/documents.json", "w") as f:
        for name in sorted({p[1] for p in pages}):
            own = [{"page_id": i, "page_no": n, "page_text": t} for i, file, n, t in pages if file == name]
            f.write(json.dumps({"file_name": name, "pages": own}) + "\n")
    delivered = {"product_sheet": SourceFiles("csv", f"{scratch}/sheet.csv"), "order_times": SourceFiles("json", f"{scratch}/times.json"),
                 "card_pages": SourceFiles("documents", f"{scratch}/documents.json")}
    for _ in range(2):
        landed = land_files(spark, delivered, f"{scratch}/landed")
    for name, rows in (("product_sheet", sheet), ("order_times", times), ("card_pages", pages)):
        assert sorted(map(tuple, landed[name].collect()), key=repr) == sorted(rows, key=repr), name
    # The landed folder serves as a source folder for other jobs.
    assert RawSources(spark, f"{scratch}/landed").order_times.count() == len(times)
    profile = {(r.source, r.column_name): tuple(r)[2:] for r in column_profile(landed).collect()}
    column = [r[1] for r in times]
    assert profile["order_times", "timestamp"] == (len(times), len(times) - 1, len(times) - 1, sum(len(t or "") for t in column))
    assert profile["product_sheet", "row_label"] == (len(sheet), len(sheet), len(sheet) - 1, None)
    assert {r.row_count for r in column_profile({"empty": landed["card_pages"].limit(0)}).collect()} == {0}


def test_unknown_formats_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="unknown format"):
        land_files(spark, {"product_sheet": SourceFiles("xml", scratch)}, scratch)
