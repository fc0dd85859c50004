"""Cleaning jobs: each raw source to its cleaned table, with the rows each job rejects.

Every job is a pure ``DataFrame -> DataFrame`` function that keeps the sources' step order,
because the order changes results (users are de-duplicated by e-mail before their dates are
checked, stores drop missing staff before missing codes, and so on). A job first stages its rows
with every value cleaned and the first rule that rejects the row (``_reason``); the cleaned table
keeps the unrejected rows, drops exact repeats and renumbers them, and the quarantine lists the
rest. No step needs Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates, numbers, rules, text
from tillroll.operators.keys import packed_key, unpacked_key
from tillroll.operators.rows import dedupe_rows, dense_row_index, first_ordinals, rows_not_in
from tillroll.sources import documents, store_api
from tillroll.sources.raw import RawSources

REASON = "_reason"


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The label of the first check whose condition holds, else null."""
    out = None
    for cond, label in checks:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def _kept_and_losers(staged: DataFrame, ordinal: str) -> tuple[DataFrame, DataFrame]:
    """Unrejected rows with exact repeats merged, and the repeats that were merged away."""
    candidates = staged.where(F.col(REASON).isNull()).drop(REASON)
    kept = dedupe_rows(candidates, ordinal)
    losers = rows_not_in(candidates, kept, ordinal)
    return kept, losers


# ---------------------------------------------------------------- users

def staged_users(legacy_users: DataFrame) -> DataFrame:
    """Users with cleaned values; ``_reason`` is ``duplicate_email`` or ``missing_date``."""
    firsts = first_ordinals(legacy_users, "email_address", "index").withColumn("_first", F.lit(True))
    df = legacy_users.join(firsts, on="index", how="left")
    df = df.withColumns({
        "date_of_birth": dates.parse_ymd("date_of_birth"),
        "join_date": dates.parse_ymd("join_date"),
        "country_code": text.remap_values("country_code", rules.USER_COUNTRY_FIX),
        "phone_number": text.normalize_phone("phone_number"),
        "address": text.normalize_user_address("address"),
    })
    reason = _first_failure(
        (F.col("_first").isNull(), "duplicate_email"),
        (F.col("date_of_birth").isNull() | F.col("join_date").isNull(), "missing_date"),
    )
    return df.withColumn(REASON, reason).select(*legacy_users.columns, REASON)


def kept_users(legacy_users: DataFrame) -> DataFrame:
    """Surviving users with their source ``index`` (not yet renumbered)."""
    return staged_users(legacy_users).where(F.col(REASON).isNull()).drop(REASON)


def clean_users(legacy_users: DataFrame) -> DataFrame:
    """The users dimension: first row per e-mail, valid dates, repaired country, phone and
    address, renumbered ``0..n-1`` in source order. ``user_uuid`` is not checked."""
    return dense_row_index(kept_users(legacy_users), "index")


def rejected_users(legacy_users: DataFrame) -> DataFrame:
    return staged_users(legacy_users).where(F.col(REASON).isNotNull()) \
        .select(F.lit("legacy_users").alias("source"), F.col("index").alias("ordinal"),
                F.lit(None).cast("int").alias("line_no"), F.col(REASON).alias("reason"))


# ---------------------------------------------------------------- cards

def staged_cards(card_pages: DataFrame) -> DataFrame:
    """Card rows with the payment date parsed; ``_reason`` is ``bad_payment_date``."""
    rows = documents.extract_card_rows(card_pages)
    raw_date = F.col("date_payment_confirmed")
    parsed = dates.parse_date_forms(raw_date)
    return rows.select(
        "page_id", "line_no", "card_number", "expiry_date", "card_provider",
        parsed.alias("date_payment_confirmed"),
        F.when(raw_date.isNotNull() & parsed.isNull(), F.lit("bad_payment_date")).alias(REASON),
    )


def clean_cards(card_pages: DataFrame) -> DataFrame:
    """The card details dimension: every card line of every page, payment date as a date.

    Nothing is validated, trimmed or merged; repeated lines and reprints stay repeated rows.
    """
    return staged_cards(card_pages).where(F.col(REASON).isNull()) \
        .select("card_number", "expiry_date", "card_provider", "date_payment_confirmed")


def rejected_cards(card_pages: DataFrame) -> DataFrame:
    return staged_cards(card_pages).where(F.col(REASON).isNotNull()) \
        .select(F.lit("card_pages").alias("source"), F.col("page_id").alias("ordinal"),
                F.col("line_no").cast("int").alias("line_no"), F.col(REASON).alias("reason"))


# ---------------------------------------------------------------- stores

STORE_COLUMNS = ("index", "address", "longitude", "locality", "store_code", "staff_numbers",
                 "opening_date", "store_type", "latitude", "country_code", "continent")


def staged_stores(landed: DataFrame, patched_index: int = 0) -> DataFrame:
    """Landed store rows with cleaned values; ``_reason`` is ``missing_staff`` or
    ``missing_code_or_type``.

    The row with index ``patched_index`` (the web store) loses its country and continent.
    """
    is_patched = F.col("index") == F.lit(patched_index)
    staff = numbers.parse_rounded(text.remove_ascii_letters("staff_numbers"), 1)
    df = landed.select(
        "index",
        text.normalize_store_address("address").alias("address"),
        numbers.parse_rounded("longitude", 1).alias("longitude"),
        text.remove_digits("locality").alias("locality"),
        text.keep_matching("store_code", rules.STORE_CODE_PATTERN).alias("store_code"),
        staff.alias("_staff"),
        dates.parse_ymd("opening_date").alias("opening_date"),
        text.keep_allowed("store_type", rules.STORE_TYPES).alias("store_type"),
        numbers.parse_rounded("latitude", 1).alias("latitude"),
        F.when(~is_patched, text.keep_allowed("country_code", rules.STORE_COUNTRIES)).alias("country_code"),
        F.when(~is_patched, text.canonicalize_contains("continent", rules.CONTINENTS)).alias("continent"),
    )
    reason = _first_failure(
        (F.col("_staff").isNull(), "missing_staff"),
        (F.col("store_code").isNull() | F.col("store_type").isNull(), "missing_code_or_type"),
    )
    return df.withColumn("staff_numbers", numbers.truncate_to_long("_staff")) \
        .withColumn(REASON, reason).select(*STORE_COLUMNS, REASON)


def kept_stores(landed: DataFrame) -> DataFrame:
    """Surviving store rows with their store number as ``index`` (not yet renumbered)."""
    return _kept_and_losers(staged_stores(landed), "index")[0]


def clean_stores(landed: DataFrame) -> DataFrame:
    """The store dimension from landed store rows, in store-number order, renumbered."""
    return dense_row_index(kept_stores(landed), "index")


def rejected_stores(responses: DataFrame) -> DataFrame:
    landed = store_api.land_store_rows(responses)
    staged = staged_stores(landed)
    _, losers = _kept_and_losers(staged, "index")
    failed = staged.where(F.col(REASON).isNotNull()).select("index", F.col(REASON).alias("reason"))
    dups = losers.select("index", F.lit("duplicate_row").alias("reason"))
    never = store_api.stores_without_success(responses) \
        .select(F.col("store_number").alias("index"), F.lit("no_success").alias("reason"))
    return failed.unionByName(dups).unionByName(never).select(
        F.lit("store_responses").alias("source"), F.col("index").alias("ordinal"),
        F.lit(None).cast("int").alias("line_no"), "reason")


# ---------------------------------------------------------------- products

PRODUCT_COLUMNS = ("row_label", "product_name", "product_price", "weight", "category", "ean",
                   "date_added", "uuid", "removed", "product_code")


def convert_weights(product_sheet: DataFrame) -> DataFrame:
    """Each product's free-text weight in kilograms, with the unit text it carried."""
    converted = numbers.with_weight_in_kg(product_sheet.select("row_label", "weight"))
    return converted.select("row_label", "weight", "unit")


def staged_products(product_sheet: DataFrame) -> DataFrame:
    """Products with cleaned values; ``_reason`` is ``missing_code``."""
    removed = text.remap_values(text.keep_allowed("removed", rules.AVAILABILITY), rules.AVAILABILITY_FIX)
    weighed = numbers.with_weight_in_kg(product_sheet, unit_out=None)
    df = weighed.select(
        "row_label",
        "product_name",
        numbers.parse_price("product_price").alias("product_price"),
        "weight",
        text.keep_allowed("category", rules.CATEGORIES).alias("category"),
        text.keep_matching("EAN", rules.EAN_PATTERN).alias("ean"),
        dates.parse_ymd("date_added").alias("date_added"),
        text.keep_matching("uuid", rules.UUID_PATTERN).alias("uuid"),
        removed.alias("removed"),
        text.keep_matching("product_code", rules.PRODUCT_CODE_PATTERN).alias("product_code"),
    )
    return df.withColumn(REASON, F.when(F.col("product_code").isNull(), F.lit("missing_code")))


def kept_products(product_sheet: DataFrame) -> DataFrame:
    """Surviving products with their ``row_label`` as ``index`` (not yet renumbered)."""
    kept = _kept_and_losers(staged_products(product_sheet), "row_label")[0]
    return kept.withColumnRenamed("row_label", "index")


def clean_products(product_sheet: DataFrame) -> DataFrame:
    """The products dimension: weights in kilograms, validated values, renumbered."""
    return dense_row_index(kept_products(product_sheet), "index")


def rejected_products(product_sheet: DataFrame) -> DataFrame:
    staged = staged_products(product_sheet)
    _, losers = _kept_and_losers(staged, "row_label")
    failed = staged.where(F.col(REASON).isNotNull()).select("row_label", F.col(REASON).alias("reason"))
    dups = losers.select("row_label", F.lit("duplicate_row").alias("reason"))
    return failed.unionByName(dups).select(
        F.lit("product_sheet").alias("source"), F.col("row_label").alias("ordinal"),
        F.lit(None).cast("int").alias("line_no"), "reason")


# ---------------------------------------------------------------- orders

ORDER_COLUMNS = ("level_0", "date_uuid", "user_uuid", "card_number", "store_code", "product_code",
                 "product_quantity")


def clean_orders(order_rows: DataFrame) -> DataFrame:
    """The fact table: every order row, keys untouched, leftover columns removed."""
    return order_rows.select(F.col("row_label").alias("level_0"), *ORDER_COLUMNS[1:])


# ---------------------------------------------------------------- sale times

TIME_COLUMNS = ("row_label", "timestamp", "month", "year", "day", "time_period", "date_uuid")


def staged_date_times(order_times: DataFrame) -> DataFrame:
    """Sale-time records with cleaned values; ``_reason`` is ``missing_uuid``."""

    untokened = order_times.select(
        "row_label", *[text.null_tokens(c, rules.NULL_TOKENS).alias(c) for c in TIME_COLUMNS[1:]])
    parsed = untokened.select(
        "row_label", "timestamp", "time_period", "date_uuid",
        *[numbers.parse_number(c).alias(c) for c in ("month", "year", "day")])
    df = parsed.select(
        "row_label",
        dates.parse_clock_time("timestamp").alias("timestamp"),
        numbers.whole_in_range("month", *rules.MONTH_RANGE).alias("month"),
        numbers.whole_in_range("year", *rules.YEAR_RANGE).alias("year"),
        numbers.whole_in_range("day", *rules.DAY_RANGE).alias("day"),
        text.keep_allowed("time_period", rules.TIME_PERIODS).alias("time_period"),
        text.keep_matching("date_uuid", rules.UUID_PATTERN).alias("date_uuid"),
    )
    return df.withColumn(REASON, F.when(F.col("date_uuid").isNull(), F.lit("missing_uuid")))


def kept_date_times(order_times: DataFrame) -> DataFrame:
    """Surviving sale-time rows with their ``row_label`` as ``index`` (not yet renumbered)."""
    kept = _kept_and_losers(staged_date_times(order_times), "row_label")[0]
    return kept.withColumnRenamed("row_label", "index")


def clean_date_times(order_times: DataFrame) -> DataFrame:
    """The date-time dimension: valid clock times and date parts, renumbered in source order.

    Keys are most of a row, so they are packed while rows are merged and numbered.
    """
    staged = staged_date_times(order_times)
    packed = staged.withColumn("date_uuid", packed_key(staged, "date_uuid"))
    kept = _kept_and_losers(packed, "row_label")[0].withColumnRenamed("row_label", "index")
    return dense_row_index(kept, "index").withColumn("date_uuid", unpacked_key(kept, "date_uuid"))


def rejected_date_times(order_times: DataFrame) -> DataFrame:
    staged = staged_date_times(order_times)
    _, losers = _kept_and_losers(staged, "row_label")
    failed = staged.where(F.col(REASON).isNotNull()).select("row_label", F.col(REASON).alias("reason"))
    dups = losers.select("row_label", F.lit("duplicate_row").alias("reason"))
    return failed.unionByName(dups).select(
        F.lit("order_times").alias("source"), F.col("row_label").alias("ordinal"),
        F.lit(None).cast("int").alias("line_no"), "reason")


# ---------------------------------------------------------------- all sources

@dataclass
class Cleaned:
    """The cleaned tables of one set of raw sources, built lazily and shared by later jobs.

    The ``kept_*`` tables hold the same rows as the cleaned tables with their source ordinal
    still in ``index``; jobs that never read ``index`` use them and skip the renumbering.
    """

    raw: RawSources

    def candidates(self, table: str) -> DataFrame:
        """Unrejected rows of a de-duplicated table before exact copies are merged, ordinal kept."""
        staged = {"stores": lambda: staged_stores(self.landed_stores),
                  "products": lambda: staged_products(self.raw.product_sheet),
                  "date_times": lambda: staged_date_times(self.raw.order_times)}[table]()
        return staged.where(F.col(REASON).isNull()).drop(REASON)

    @cached_property
    def kept_users(self) -> DataFrame:
        return kept_users(self.raw.legacy_users)

    @cached_property
    def kept_stores(self) -> DataFrame:
        return kept_stores(self.landed_stores)

    @cached_property
    def kept_products(self) -> DataFrame:
        return kept_products(self.raw.product_sheet)

    @cached_property
    def kept_date_times(self) -> DataFrame:
        return kept_date_times(self.raw.order_times)

    @cached_property
    def users(self) -> DataFrame:
        return dense_row_index(self.kept_users, "index")

    @cached_property
    def card_rows(self) -> DataFrame:
        return documents.extract_card_rows(self.raw.card_pages)

    @cached_property
    def cards(self) -> DataFrame:
        return clean_cards(self.raw.card_pages)

    @cached_property
    def landed_stores(self) -> DataFrame:
        return store_api.land_store_rows(self.raw.store_responses)

    @cached_property
    def stores(self) -> DataFrame:
        return dense_row_index(self.kept_stores, "index")

    @cached_property
    def products(self) -> DataFrame:
        return dense_row_index(self.kept_products, "index")

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self.raw.order_rows)

    @cached_property
    def date_times(self) -> DataFrame:
        return clean_date_times(self.raw.order_times)

    def rejected(self) -> DataFrame:
        """Every source row a cleaning job leaves out, with the first rule that removed it."""
        return (rejected_users(self.raw.legacy_users)
                .unionByName(rejected_cards(self.raw.card_pages))
                .unionByName(rejected_stores(self.raw.store_responses))
                .unionByName(rejected_products(self.raw.product_sheet))
                .unionByName(rejected_date_times(self.raw.order_times)))
