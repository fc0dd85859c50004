"""Card-detail documents: page text to card lines.

Documents arrive as pages of decoded text, one card per line with four ``|``-separated fields.
Every page of every file counts. Decoding the document format itself is left to a caller-supplied
function that :func:`read_document_pages` runs inside the tasks, so documents are decoded in
parallel and never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import rules

CARD_FIELDS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")

# A footer line: dash, space, page number, space, dash.
FOOTER_PATTERN = r"^- [0-9]+ -$"

PAGE_SCHEMA = "page_id BIGINT, file_name STRING, page_no INT, page_text STRING"


def read_document_pages(spark: SparkSession, path: str, decode: Callable[[bytes], list[str]],
                        glob: str = "*.pdf") -> DataFrame:
    """Reads document files under ``path`` and decodes each into page texts.

    ``decode`` maps a file's bytes to the text of its pages in order. Page ids are derived from
    a 64-bit hash of the file's whole path and page number, so they do not depend on task order and
    files of one name in several folders stay apart.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_path, content in zip(batch["path"], batch["content"]):
                name = file_path.rsplit("/", 1)[-1]
                for page_no, text in enumerate(decode(bytes(content)), start=1):
                    rows.append((file_path, name, page_no, text))
            yield pd.DataFrame(rows, columns=["path", "file_name", "page_no", "page_text"])

    pages = files.mapInPandas(decode_batches, "path STRING, file_name STRING, page_no INT, page_text STRING")
    page_id = F.xxhash64("path", "page_no")
    return pages.select(page_id.alias("page_id"), "file_name", "page_no", "page_text")


def card_lines(pages: DataFrame) -> DataFrame:
    """Every content line of every page: ``page_id, line_no, line, well_formed``.

    ``line_no`` is the 1-based position in the page. Header lines, blank lines and footers are
    skipped; a line is well formed when it has exactly three ``|``.
    """
    exploded = pages.select("page_id", F.posexplode(F.split("page_text", "\n", -1)).alias("pos", "line"))
    line = F.col("line")
    skip = (line == F.lit(rules.CARD_HEADER)) | line.rlike(r"^(?U)\s*\z") | line.rlike(FOOTER_PATTERN + r"\z")
    content = exploded.where(~skip)
    return content.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        (F.size(F.split(line, r"\|", -1)) == 4).alias("well_formed"),
    )


def extract_card_rows(pages: DataFrame) -> DataFrame:
    """Splits each well-formed card line into its four raw fields, kept exactly as written."""
    lines = card_lines(pages).where("well_formed")
    parts = F.split("line", r"\|", -1)
    return lines.select("page_id", "line_no",
                        *[F.get(parts, i).alias(name) for i, name in enumerate(CARD_FIELDS)])


def malformed_card_lines(pages: DataFrame) -> DataFrame:
    """Card lines that do not have four fields: ``page_id, line_no, line``."""
    return card_lines(pages).where(~F.col("well_formed")).select("page_id", "line_no", "line")
