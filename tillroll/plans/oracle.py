"""Reference SQL for DuckDB, stating independently what each job returns.

Each constant is one DuckDB query over the raw source tables, registered as views under their
own names (``legacy_users``, ``card_pages``, ``store_responses``, ``product_sheet``,
``order_times``, ``order_rows``). The cleaning rules are restated in SQL once, as common table
expressions, and every report builds on them. The SQL follows DuckDB's own rules: regular
expressions are RE2 and replace only with the ``g`` flag, ``upper`` keeps ``ß``, and a
timestamp cast rolls ``24:00:00`` over, so these cases are spelled out.
"""

from __future__ import annotations

# ---------------------------------------------------------------- expression helpers


def _num(x: str) -> str:
    """Plain decimal text to DOUBLE, else NULL."""
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def _round_even(x: str, places: int) -> str:
    """NumPy rounding: scale, round half to even, unscale."""
    scale = f"{10 ** places}.0"
    return f"(round_even(CAST({x} AS DOUBLE) * {scale}, 0) / {scale})"


def _ymd(x: str) -> str:
    """Four-digit year, one- or two-digit month and day, dashes; a real date or NULL."""
    p = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
            f"TRY_CAST(regexp_extract({x}, '{p}', 1) || '-' || lpad(regexp_extract({x}, '{p}', 2), 2, '0')"
            f" || '-' || lpad(regexp_extract({x}, '{p}', 3), 2, '0') AS DATE) END")


_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"


def _date_form(x: str, pattern: str, y: int, m: int, d: int, named: bool) -> str:
    anchored = f"^{pattern}$"
    month = (f"CAST(list_position({_MONTHS}, lower(regexp_extract({x}, '{anchored}', {m}))) AS VARCHAR)"
             if named else f"regexp_extract({x}, '{anchored}', {m})")
    return (f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN "
            f"TRY_CAST(regexp_extract({x}, '{anchored}', {y}) || '-' || lpad({month}, 2, '0') || '-' || "
            f"lpad(regexp_extract({x}, '{anchored}', {d}), 2, '0') AS DATE) END")


def _payment_date(x: str) -> str:
    forms = [
        ("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3, False),
        ("([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", 1, 2, 3, False),
        ("([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", 3, 2, 1, True),
        ("([0-9]{4}) ([A-Za-z]+) ([0-9]{1,2})", 1, 2, 3, True),
        ("([A-Za-z]+) ([0-9]{4}) ([0-9]{1,2})", 2, 1, 3, True),
    ]
    return "coalesce(" + ", ".join(_date_form(x, *f) for f in forms) + ")"


def _keep(x: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN {x} END"


def _upper(x: str) -> str:
    """Upper case by full Unicode rules for the text at hand (``ß`` becomes ``SS``)."""
    return f"upper(replace({x}, 'ß', 'SS'))"


def _nulltok(x: str) -> str:
    return f"CASE WHEN {x} = 'NULL' THEN NULL ELSE {x} END"


def _whole(x: str, lo: int, hi: int) -> str:
    n = _num(x)
    return f"CASE WHEN ({n}) BETWEEN {lo} AND {hi} AND ({n}) = floor({n}) THEN CAST({n} AS INTEGER) END"


_UUID = "[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}"
_CLOCK = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"


def _sale_ts(y: str, m: str, d: str, t: str) -> str:
    """Zone-free instant of date parts and an HH:mm:ss time; NULL when not a real instant."""
    date = (f"TRY_CAST(CAST({y} AS VARCHAR) || '-' || lpad(CAST({m} AS VARCHAR), 2, '0') || '-' || "
            f"lpad(CAST({d} AS VARCHAR), 2, '0') AS DATE)")
    secs = (f"(CAST(substr({t}, 1, 2) AS INTEGER) * 3600 + CAST(substr({t}, 4, 2) AS INTEGER) * 60 + "
            f"CAST(substr({t}, 7, 2) AS INTEGER))")
    return f"(CAST({date} AS TIMESTAMP) + to_seconds({secs}))"


def _sales(price: str = "p.product_price", qty: str = "o.product_quantity") -> str:
    return f"SUM(CAST({price} AS DECIMAL(18,2)) * {qty})"


def _rounded(exact: str) -> str:
    return f"CAST(ROUND({exact}, 2) AS DOUBLE)"


# ---------------------------------------------------------------- the cleaning chain

CLEANING_CTES = f"""
users_first AS (SELECT min("index") AS "index" FROM legacy_users GROUP BY email_address),
users_staged AS (
  SELECT u."index", u.first_name, u.last_name, {_ymd('u.date_of_birth')} AS date_of_birth, u.company,
         u.email_address,
         replace({_upper("replace(u.address, chr(10), ' ')")}, '/', '') AS address,
         u.country, CASE WHEN u.country_code = 'GGB' THEN 'GB' ELSE u.country_code END AS country_code,
         replace(regexp_replace(u.phone_number, '[^\\p{{Nd}}]+', '', 'g'), '44', '0') AS phone_number,
         {_ymd('u.join_date')} AS join_date, u.user_uuid, f."index" IS NOT NULL AS is_first
  FROM legacy_users u LEFT JOIN users_first f ON u."index" = f."index"),
kept_users AS (SELECT * EXCLUDE (is_first) FROM users_staged
               WHERE is_first AND date_of_birth IS NOT NULL AND join_date IS NOT NULL),
clean_users AS (SELECT row_number() OVER (ORDER BY "index") - 1 AS "index", * EXCLUDE ("index") FROM kept_users),
card_split AS (
  SELECT page_id, unnest(string_split(page_text, chr(10))) AS line,
         unnest(generate_series(1, len(string_split(page_text, chr(10))))) AS line_no
  FROM card_pages),
card_lines AS (
  SELECT page_id, CAST(line_no AS INTEGER) AS line_no, line, len(string_split(line, '|')) = 4 AS well_formed
  FROM card_split
  WHERE line <> 'card_number|expiry_date|card_provider|date_payment_confirmed'
    AND NOT regexp_full_match(line, '\\s*') AND NOT regexp_full_match(line, '- [0-9]+ -')),
card_rows AS (
  SELECT page_id, line_no, string_split(line, '|')[1] AS card_number, string_split(line, '|')[2] AS expiry_date,
         string_split(line, '|')[3] AS card_provider, string_split(line, '|')[4] AS date_payment_confirmed
  FROM card_lines WHERE well_formed),
cards_staged AS (
  SELECT page_id, line_no, card_number, expiry_date, card_provider, date_payment_confirmed AS raw_date,
         {_payment_date('date_payment_confirmed')} AS date_payment_confirmed
  FROM card_rows),
clean_cards AS (
  SELECT card_number, expiry_date, card_provider, date_payment_confirmed FROM cards_staged
  WHERE raw_date IS NULL OR date_payment_confirmed IS NOT NULL),
store_ok AS (
  SELECT * FROM store_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
store_latest AS (
  SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM store_ok),
landed_stores AS (
  SELECT store_number AS "index",
         json_extract_string(body, '$.address') AS address, json_extract_string(body, '$.longitude') AS longitude,
         json_extract_string(body, '$.lat') AS lat, json_extract_string(body, '$.locality') AS locality,
         json_extract_string(body, '$.store_code') AS store_code,
         json_extract_string(body, '$.staff_numbers') AS staff_numbers,
         json_extract_string(body, '$.opening_date') AS opening_date,
         json_extract_string(body, '$.store_type') AS store_type,
         json_extract_string(body, '$.latitude') AS latitude,
         json_extract_string(body, '$.country_code') AS country_code,
         json_extract_string(body, '$.continent') AS continent
  FROM store_latest WHERE rn = 1),
stores_prep AS (
  SELECT "index", {_upper("replace(replace(address, chr(10), ' '), ',', '')")} AS addr, longitude, locality,
         store_code, staff_numbers, opening_date, store_type, latitude, country_code, continent
  FROM landed_stores),
stores_staged AS (
  SELECT "index",
         CASE WHEN len(regexp_extract_all(addr, '\\S+')) = 1 THEN NULL ELSE addr END AS address,
         {_round_even(_num('longitude'), 1)} AS longitude,
         regexp_replace(locality, '\\p{{Nd}}+', '', 'g') AS locality,
         {_keep('store_code', '[A-Z]{2,3}-[A-Z0-9]{8}')} AS store_code,
         {_round_even(_num("regexp_replace(staff_numbers, '[a-zA-Z]+', '', 'g')"), 1)} AS staff,
         {_ymd('opening_date')} AS opening_date,
         CASE WHEN store_type IN ('Local', 'Super Store', 'Mall Kiosk', 'Outlet', 'Web Portal') THEN store_type END AS store_type,
         {_round_even(_num('latitude'), 1)} AS latitude,
         CASE WHEN "index" = 0 THEN NULL WHEN country_code IN ('GB', 'US', 'DE') THEN country_code END AS country_code,
         CASE WHEN "index" = 0 THEN NULL WHEN continent IN ('Europe', 'America') THEN continent
              WHEN contains(continent, 'Europe') THEN 'Europe' WHEN contains(continent, 'America') THEN 'America' END AS continent
  FROM stores_prep),
stores_candidates AS (
  SELECT "index", address, longitude, locality, store_code, CAST(trunc(staff) AS BIGINT) AS staff_numbers,
         opening_date, store_type, latitude, country_code, continent
  FROM stores_staged WHERE staff IS NOT NULL AND store_code IS NOT NULL AND store_type IS NOT NULL),
kept_stores AS (
  SELECT min("index") AS "index", address, longitude, locality, store_code, staff_numbers, opening_date,
         store_type, latitude, country_code, continent
  FROM stores_candidates
  GROUP BY ALL),
clean_stores AS (SELECT row_number() OVER (ORDER BY "index") - 1 AS "index", * EXCLUDE ("index") FROM kept_stores),
weights_prep AS (
  SELECT row_label, weight AS raw_weight,
         regexp_replace(weight, '[0-9.,/-]+', '', 'g') AS unit0,
         string_split(regexp_replace(regexp_replace(replace(weight, 'x', '-'), '\\s+', '', 'g'), '[a-zA-Z$]+', '', 'g'), '-') AS parts
  FROM product_sheet),
weights_parts AS (
  SELECT row_label, CASE unit0 WHEN ' x g' THEN 'g' WHEN 'g ' THEN 'g' ELSE unit0 END AS unit,
         parts[2] AS b_text, {_round_even(_num('parts[1]'), 2)} AS a, {_round_even(_num('parts[2]'), 2)} AS b
  FROM weights_prep),
weights_qty AS (
  SELECT row_label, unit,
         CASE WHEN a IS NOT NULL AND (b_text IS NULL OR b IS NOT NULL)
              THEN {_round_even('a * CASE WHEN coalesce(b, 0) > 0 THEN b ELSE 1 END', 2)} END AS qty
  FROM weights_parts),
convert_weights AS (
  SELECT row_label,
         {_round_even("CASE unit WHEN 'g' THEN qty / 1000.0 WHEN 'ml' THEN qty / 1000.0 WHEN 'oz' THEN qty / 35.274 ELSE qty END", 3)} AS weight,
         unit
  FROM weights_qty),
products_staged AS (
  SELECT s.row_label, s.product_name,
         {_round_even(_num("trim(s.product_price, '£')"), 2)} AS product_price,
         w.weight,
         CASE WHEN s.category IN ('homeware', 'toys-and-games', 'food-and-drink', 'pets', 'sports-and-leisure',
                                  'health-and-beauty', 'diy') THEN s.category END AS category,
         {_keep('s.EAN', '[0-9]{12,13}')} AS ean,
         {_ymd('s.date_added')} AS date_added,
         {_keep('s.uuid', _UUID)} AS uuid,
         CASE WHEN s.removed = 'Still_avaliable' THEN 'Still_available' WHEN s.removed = 'Removed' THEN 'Removed' END AS removed,
         {_keep('s.product_code', '[a-zA-Z0-9]{2}-[0-9]{5,7}[a-zA-Z]')} AS product_code
  FROM product_sheet s JOIN convert_weights w ON s.row_label = w.row_label),
kept_products AS (
  SELECT min(row_label) AS "index", product_name, product_price, weight, category, ean, date_added, uuid, removed,
         product_code
  FROM products_staged WHERE product_code IS NOT NULL
  GROUP BY ALL),
clean_products AS (SELECT row_number() OVER (ORDER BY "index") - 1 AS "index", * EXCLUDE ("index") FROM kept_products),
conform_products AS (
  SELECT "index", product_name, product_price, weight, category, substr(ean, 1, 20) AS ean, date_added, uuid,
         CASE WHEN removed IN ('Still_available', 'Still available') THEN TRUE WHEN removed = 'Removed' THEN FALSE END AS still_available,
         substr(product_code, 1, 15) AS product_code,
         CASE WHEN weight < 3 THEN 'Light' WHEN weight BETWEEN 3 AND 40 THEN 'Mid_Sized'
              WHEN weight BETWEEN 41 AND 140 THEN 'Heavy' ELSE 'Truck_Required' END AS weight_class
  FROM clean_products),
times_untok AS (
  SELECT row_label, {_nulltok('"timestamp"')} AS ts, {_nulltok('month')} AS month, {_nulltok('year')} AS year,
         {_nulltok('day')} AS day, {_nulltok('time_period')} AS time_period, {_nulltok('date_uuid')} AS date_uuid
  FROM order_times),
times_staged AS (
  SELECT row_label,
         CASE WHEN regexp_full_match(ts, '{_CLOCK}') THEN lpad(string_split(ts, ':')[1], 2, '0') || ':' ||
              lpad(string_split(ts, ':')[2], 2, '0') || ':' || lpad(string_split(ts, ':')[3], 2, '0') END AS "timestamp",
         {_whole('month', 1, 12)} AS month, {_whole('year', 1980, 2022)} AS year, {_whole('day', 1, 31)} AS day,
         CASE WHEN time_period IN ('Morning', 'Midday', 'Evening', 'Late_Hours') THEN time_period END AS time_period,
         {_keep('date_uuid', _UUID)} AS date_uuid
  FROM times_untok),
kept_date_times AS (
  SELECT min(row_label) AS "index", "timestamp", month, year, day, time_period, date_uuid
  FROM times_staged WHERE date_uuid IS NOT NULL GROUP BY ALL),
clean_date_times AS (SELECT row_number() OVER (ORDER BY "index") - 1 AS "index", * EXCLUDE ("index") FROM kept_date_times),
clean_orders AS (
  SELECT row_label AS level_0, date_uuid, user_uuid, card_number, store_code, product_code, product_quantity
  FROM order_rows)"""

# Published dimensions without stubs: rows whose key is non-null and unique. Stubs carry only
# their key, so left lookups give the same attributes with or without them.
VALID_DIMENSION_CTES = """
v_users AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY user_uuid) AS n FROM clean_users WHERE user_uuid IS NOT NULL) WHERE n = 1),
v_cards AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY card_number) AS n FROM clean_cards WHERE card_number IS NOT NULL) WHERE n = 1),
v_stores AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY store_code) AS n FROM clean_stores WHERE store_code IS NOT NULL) WHERE n = 1),
v_products AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY product_code) AS n FROM conform_products WHERE product_code IS NOT NULL) WHERE n = 1),
v_dates AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY date_uuid) AS n FROM clean_date_times WHERE date_uuid IS NOT NULL) WHERE n = 1),
pub_stores AS (
  SELECT store_code, store_type, country_code, locality, staff_numbers FROM v_stores
  UNION ALL
  SELECT DISTINCT o.store_code, NULL, NULL, NULL, NULL FROM clean_orders o
  WHERE o.store_code IS NOT NULL AND o.store_code NOT IN (SELECT store_code FROM v_stores)),
pub_dates AS (
  SELECT date_uuid, year, month, day, "timestamp" FROM v_dates
  UNION ALL
  SELECT DISTINCT o.date_uuid, NULL, NULL, NULL, NULL FROM clean_orders o
  WHERE o.date_uuid IS NOT NULL AND o.date_uuid NOT IN (SELECT date_uuid FROM v_dates)),
facts AS (
  SELECT o.*, p.product_price, p.category, p.product_name, p.weight, p.weight_class,
         s.store_type, s.country_code, s.locality, s.staff_numbers,
         d.year, d.month, d.day, d."timestamp", d.time_period, c.card_provider, c.expiry_date
  FROM clean_orders o
  LEFT JOIN v_products p ON o.product_code = p.product_code
  LEFT JOIN v_stores s ON o.store_code = s.store_code
  LEFT JOIN v_dates d ON o.date_uuid = d.date_uuid
  LEFT JOIN v_cards c ON o.card_number = c.card_number),
dated AS (
  SELECT *, sale_ts::DATE AS sale_date FROM (
    SELECT *, """ + _sale_ts("year", "month", "day", '"timestamp"') + """ AS sale_ts FROM facts)
  WHERE sale_ts IS NOT NULL)"""


def _with(body: str) -> str:
    """The cleaning chain and published dimensions, then ``body``: a query, or further
    common table expressions (starting with a comma) followed by a query."""
    body = body.lstrip()
    joiner = "" if body.startswith(",") else "\n"
    return "WITH " + CLEANING_CTES + "," + VALID_DIMENSION_CTES + joiner + body


_SALES_F = _rounded(_sales("product_price", "product_quantity"))

# ---------------------------------------------------------------- per query

CLEAN_USERS_SQL = _with("SELECT * FROM clean_users")
CLEAN_CARDS_SQL = _with("SELECT * FROM clean_cards")
EXTRACT_CARD_ROWS_SQL = _with("SELECT * FROM card_rows")
INGEST_STORE_RESPONSES_SQL = _with("SELECT * FROM landed_stores")
CLEAN_STORES_SQL = _with("SELECT * FROM clean_stores")
CONVERT_WEIGHTS_SQL = _with("SELECT * FROM convert_weights")
CLEAN_PRODUCTS_SQL = _with("SELECT * FROM clean_products")
CONFORM_PRODUCTS_SQL = _with("SELECT * FROM conform_products")
CLEAN_ORDERS_SQL = _with("SELECT * FROM clean_orders")
CLEAN_DATE_TIMES_SQL = _with("SELECT * FROM clean_date_times")

STORES_BY_COUNTRY_SQL = _with("""
SELECT country_code AS country, count(country_code) AS total_no_stores FROM pub_stores GROUP BY country_code
ORDER BY total_no_stores DESC, country ASC NULLS LAST""")

TOP_LOCALITIES_SQL = _with("""
SELECT locality, count(store_code) AS total_no_stores FROM pub_stores GROUP BY locality
ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 7""")

SALES_BY_MONTH_SQL = _with(f"""
SELECT {_SALES_F} AS total_sales, month FROM facts GROUP BY month
ORDER BY total_sales DESC NULLS FIRST, month ASC NULLS LAST LIMIT 6""")

SALES_BY_CHANNEL_SQL = _with("""
SELECT count(*) AS number_of_sales, CAST(sum(product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN store_type IS NOT NULL AND store_type <> 'Web Portal' THEN 'Offline' ELSE 'Web' END AS location
FROM facts GROUP BY location""")

SALES_BY_STORE_TYPE_SQL = _with(f"""
SELECT store_type, {_SALES_F} AS total_sales,
       ((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 100.0 AS percentage_total
FROM facts GROUP BY store_type ORDER BY total_sales DESC NULLS FIRST, store_type ASC NULLS LAST""")

TOP_YEAR_MONTHS_SQL = _with(f"""
SELECT {_SALES_F} AS total_sales, year, month FROM facts GROUP BY year, month
ORDER BY total_sales DESC NULLS FIRST, year ASC NULLS LAST, month ASC NULLS LAST LIMIT 10""")

STAFF_BY_COUNTRY_SQL = _with("""
SELECT total_staff_numbers, label AS country_code FROM (
  SELECT CAST(sum(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code AS stored,
         CASE WHEN country_code = 'DE' THEN 'DE' WHEN country_code = 'US' THEN 'US' ELSE 'GB' END AS label
  FROM pub_stores GROUP BY country_code)
ORDER BY total_staff_numbers DESC NULLS FIRST, label, stored NULLS LAST""")

COUNTRY_STORE_TYPE_SALES_SQL = _with(f"""
SELECT {_SALES_F} AS total_sales, store_type, 'DE' AS country_code FROM facts WHERE country_code = 'DE'
GROUP BY store_type ORDER BY total_sales ASC NULLS LAST, store_type ASC NULLS LAST""")

# The velocity check keeps the row-level window: every instant, globally ordered, with its
# predecessor; the job itself uses the per-year closed form.
SALE_VELOCITY_SQL = _with("""
, ts AS (SELECT year, """ + _sale_ts("year", "month", "day", '"timestamp"') + """ AS t FROM v_dates),
gaps AS (SELECT year, t, lag(t) OVER (ORDER BY t) AS prev FROM ts WHERE t IS NOT NULL)
SELECT year, avg(epoch(t) - epoch(prev)) AS actual_time_taken FROM gaps GROUP BY year
ORDER BY actual_time_taken DESC NULLS FIRST, year""")

SALES_BY_STORE_SQL = _with(f"""
SELECT store_code, any_value(store_type) AS store_type, any_value(country_code) AS country_code, count(*) AS order_rows,
       CAST(sum(product_quantity) AS BIGINT) AS units, {_SALES_F} AS total_sales
FROM facts GROUP BY store_code""")

SALES_BY_CATEGORY_SQL = _with(f"""
SELECT category, count(*) AS order_rows, CAST(sum(product_quantity) AS BIGINT) AS units, {_SALES_F} AS total_sales
FROM facts GROUP BY category""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY s DESC, product_code) AS INTEGER) AS rank, product_code, product_name, category,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_sales
FROM (SELECT product_code, any_value(product_name) AS product_name, any_value(category) AS category,
             {_sales("product_price", "product_quantity")} AS s
      FROM facts WHERE product_code IS NOT NULL GROUP BY product_code)
WHERE s IS NOT NULL ORDER BY s DESC, product_code LIMIT 20""")

COUNTRY_MONTHLY_SALES_SQL = _with(f"""
SELECT country_code, year, month, count(*) AS order_rows, {_SALES_F} AS total_sales FROM facts
GROUP BY country_code, year, month""")

SALES_BY_TIME_PERIOD_SQL = _with(f"""
SELECT time_period, count(*) AS order_rows, CAST(sum(product_quantity) AS BIGINT) AS units, {_SALES_F} AS total_sales
FROM facts GROUP BY time_period""")

CHANNEL_SHARE_BY_MONTH_SQL = _with("""
SELECT year, month, count(*) FILTER (WHERE NOT offline) AS web_rows, count(*) FILTER (WHERE offline) AS offline_rows,
       (count(*) FILTER (WHERE NOT offline)) / count(*) AS web_share
FROM (SELECT *, coalesce(store_type IS NOT NULL AND store_type <> 'Web Portal', FALSE) AS offline FROM facts)
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month""")

SALES_PER_STAFF_SQL = _with(f"""
SELECT s.store_code, s.store_type, s.staff_numbers, CAST(ROUND(x.sales, 2) AS DOUBLE) AS total_sales,
       CAST(x.sales AS DOUBLE) / s.staff_numbers AS sales_per_staff
FROM v_stores s LEFT JOIN (SELECT store_code, {_sales("product_price", "product_quantity")} AS sales FROM facts
                          GROUP BY store_code) x ON s.store_code = x.store_code
WHERE s.staff_numbers > 0""")

SALES_BY_CARD_PROVIDER_SQL = _with(f"""
SELECT card_provider, count(*) AS order_rows, {_SALES_F} AS total_sales FROM facts GROUP BY card_provider""")

UNITS_BY_WEIGHT_CLASS_SQL = _with("""
SELECT weight_class, count(*) AS order_rows, CAST(sum(product_quantity) AS BIGINT) AS units,
       sum(weight * product_quantity) AS shipped_kg FROM facts GROUP BY weight_class""")

SALES_ROLLUP_COUNTRY_TYPE_YEAR_SQL = _with(f"""
SELECT CAST(bit_count(grouping(country_code, store_type, year)) AS INTEGER) AS level, country_code, store_type, year,
       count(*) AS order_rows, {_SALES_F} AS total_sales
FROM facts GROUP BY ROLLUP (country_code, store_type, year)""")

SALE_TIMESTAMPS_SQL = _with("""
SELECT date_uuid, """ + _sale_ts("year", "month", "day", '"timestamp"') + """ AS sale_ts FROM pub_dates""")

ORDERS_WITH_TIMES_SQL = _with("SELECT o.level_0, o.date_uuid, " + _sale_ts("year", "month", "day", '"timestamp"') + """ AS sale_ts
FROM clean_orders o LEFT JOIN v_dates d ON o.date_uuid = d.date_uuid""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
, bought AS (SELECT DISTINCT user_uuid, product_code FROM clean_orders WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL),
pairs AS (SELECT a.product_code, b.product_code AS other_code, count(*) AS shared_buyers
          FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code <> b.product_code GROUP BY ALL)
SELECT product_code, CAST(rank AS INTEGER) AS rank, other_code, shared_buyers FROM (
  SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY shared_buyers DESC, other_code) AS rank FROM pairs)
WHERE rank <= 10""")

CARD_NUMBER_CHECKSUMS_SQL = _with("""
, numbers AS (SELECT DISTINCT card_provider, card_number FROM clean_cards),
judged AS (
  SELECT *, NOT coalesce(regexp_full_match(card_number, '[0-9]+') AND list_sum(list_transform(
    generate_series(1, length(card_number)), lambda i: CASE
      WHEN i % 2 = 1 THEN ascii(card_number[length(card_number) - i + 1]) - 48
      ELSE [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(card_number[length(card_number) - i + 1]) - 47] END)) % 10 = 0, false) AS fails
  FROM numbers)
SELECT card_provider, card_number, fails, count(*) OVER p AS provider_numbers,
       CAST(count(*) FILTER (fails) OVER p AS BIGINT) AS provider_failures
FROM judged WINDOW p AS (PARTITION BY card_provider)""")

DAILY_SALES_SQL = _with(f"""
SELECT sale_date, count(*) AS order_rows, CAST(sum(product_quantity) AS BIGINT) AS units, {_SALES_F} AS total_sales
FROM dated GROUP BY sale_date""")

ROLLING_28_DAY_STORE_SALES_SQL = _with(f"""
, daily AS (SELECT store_code, sale_date, {_sales("product_price", "product_quantity")} AS s FROM dated
            GROUP BY store_code, sale_date)
SELECT a.store_code, a.sale_date, CAST(ROUND(sum(b.s), 2) AS DOUBLE) AS sales_28d
FROM daily a JOIN daily b ON a.store_code IS NOT DISTINCT FROM b.store_code
 AND b.sale_date BETWEEN a.sale_date - INTERVAL 27 DAY AND a.sale_date
GROUP BY a.store_code, a.sale_date""")

_MONTHLY = f"""
, monthly AS (SELECT year(sale_date) AS y, month(sale_date) AS m, {_SALES_F} AS total_sales,
                     {_sales("product_price", "product_quantity")} AS exact
              FROM dated GROUP BY y, m)"""

MONTH_OVER_MONTH_GROWTH_SQL = _with((_MONTHLY + """
SELECT a.y AS year, a.m AS month, a.total_sales, b.total_sales AS previous_sales,
       CASE WHEN b.total_sales <> 0 THEN (a.total_sales - b.total_sales) / b.total_sales END AS growth
FROM monthly a LEFT JOIN monthly b ON b.y * 12 + b.m = a.y * 12 + a.m - 1"""))

YEAR_OVER_YEAR_GROWTH_SQL = _with((_MONTHLY + """
SELECT a.y AS year, a.m AS month, a.total_sales, b.total_sales AS last_year_sales,
       CASE WHEN b.total_sales <> 0 THEN (a.total_sales - b.total_sales) / b.total_sales END AS growth
FROM monthly a LEFT JOIN monthly b ON b.y = a.y - 1 AND b.m = a.m"""))

CUMULATIVE_SALES_BY_YEAR_SQL = _with((_MONTHLY + """
SELECT y AS year, m AS month, total_sales AS month_sales,
       CAST(ROUND(sum(exact) OVER (PARTITION BY y ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS ytd_sales
FROM monthly"""))

HOURLY_SALES_PROFILE_SQL = _with(f"""
SELECT CAST(substr("timestamp", 1, 2) AS INTEGER) AS hour, count(*) AS order_rows, {_SALES_F} AS total_sales
FROM facts WHERE "timestamp" IS NOT NULL GROUP BY hour""")

WEEKDAY_SALES_SQL = _with(f"""
SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday, count(*) AS order_rows, {_SALES_F} AS total_sales
FROM dated GROUP BY weekday""")

LATE_SALE_RECORDS_SQL = _with("""
, ts AS (SELECT "index", date_uuid, """ + _sale_ts("year", "month", "day", '"timestamp"') + """ AS sale_ts
         FROM clean_date_times),
run AS (SELECT *, max(sale_ts) OVER (ORDER BY "index" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
        FROM ts WHERE sale_ts IS NOT NULL)
SELECT "index", date_uuid, sale_ts, CAST(epoch(earlier) - epoch(sale_ts) AS BIGINT) AS lateness_seconds
FROM run WHERE epoch(earlier) - epoch(sale_ts) > 86400""")

USER_LIFETIME_SALES_SQL = _with(f"""
SELECT user_uuid, count(*) AS order_rows, CAST(sum(product_quantity) AS BIGINT) AS units, {_SALES_F} AS total_sales
FROM facts WHERE user_uuid IS NOT NULL GROUP BY user_uuid""")

USERS_BY_JOIN_MONTH_SQL = _with("""
SELECT CAST(year(join_date) AS INTEGER) AS year, CAST(month(join_date) AS INTEGER) AS month, count(*) AS new_users
FROM clean_users GROUP BY ALL""")

USERS_BY_COUNTRY_SQL = _with("""
SELECT country_code, count(*) AS users,
       count(*) FILTER (WHERE user_uuid IN (SELECT user_uuid FROM clean_orders WHERE user_uuid IS NOT NULL)) AS buyers
FROM clean_users GROUP BY country_code""")

COHORT_RETENTION_SQL = _with("""
, um AS (SELECT DISTINCT user_uuid, date_trunc('month', sale_date)::DATE AS m FROM dated WHERE user_uuid IS NOT NULL),
co AS (SELECT user_uuid, min(m) AS cohort_month FROM um GROUP BY user_uuid),
sz AS (SELECT cohort_month, count(*) AS cohort_users FROM co GROUP BY cohort_month)
SELECT co.cohort_month,
       CAST((year(um.m) - year(co.cohort_month)) * 12 + month(um.m) - month(co.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(sz.cohort_users) AS cohort_users
FROM um JOIN co USING (user_uuid) JOIN sz ON sz.cohort_month = co.cohort_month
GROUP BY co.cohort_month, months_since""")

FIRST_AND_LAST_PURCHASE_PER_USER_SQL = _with("""
SELECT user_uuid, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts, count(DISTINCT sale_date) AS active_days
FROM dated WHERE user_uuid IS NOT NULL GROUP BY user_uuid""")

USER_PURCHASE_GAPS_SQL = _with("""
, g AS (SELECT user_uuid, epoch(sale_ts) - epoch(lag(sale_ts) OVER (PARTITION BY user_uuid ORDER BY sale_ts)) AS gap
        FROM dated WHERE user_uuid IS NOT NULL)
SELECT user_uuid, count(*) AS purchases, avg(gap) AS mean_gap_seconds FROM g GROUP BY user_uuid HAVING count(*) >= 2
""")

INACTIVE_USERS_SQL = _with("""
SELECT "index", user_uuid, country_code, join_date FROM clean_users u
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.user_uuid = u.user_uuid)""")

UNUSED_CARDS_SQL = _with("""
SELECT DISTINCT card_number, expiry_date, card_provider, date_payment_confirmed FROM clean_cards c
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.card_number = c.card_number)""")

EXPIRED_CARDS_USED_SQL = _with("""
SELECT level_0, card_number, expiry_date, sale_date FROM dated
WHERE regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/[0-9]{2}')
  AND sale_date > last_day(make_date(2000 + CAST(substr(expiry_date, 4, 2) AS INTEGER),
                                     CAST(substr(expiry_date, 1, 2) AS INTEGER), 1))""")

DUPLICATE_USER_EMAILS_SQL = _with("""
SELECT email_address, count(*) AS rows, min("index") AS kept_index, count(DISTINCT user_uuid) AS distinct_uuids
FROM legacy_users WHERE email_address IS NOT NULL GROUP BY email_address HAVING count(*) >= 2""")

STORE_RANK_WITHIN_COUNTRY_SQL = _with(f"""
SELECT s.country_code, s.store_code, s.store_type, CAST(ROUND(x.sales, 2) AS DOUBLE) AS total_sales,
       CAST(rank() OVER (PARTITION BY s.country_code ORDER BY x.sales DESC NULLS LAST) AS INTEGER) AS rank_in_country
FROM v_stores s LEFT JOIN (SELECT store_code, {_sales("product_price", "product_quantity")} AS sales FROM facts
                          GROUP BY store_code) x ON s.store_code = x.store_code
WHERE s.country_code IS NOT NULL""")

TOP_PRODUCT_PER_CATEGORY_SQL = _with(f"""
, ps AS (SELECT product_code, any_value(category) AS category, any_value(product_name) AS product_name,
                {_sales("product_price", "product_quantity")} AS s
         FROM facts WHERE product_code IS NOT NULL GROUP BY product_code)
SELECT category, product_code, product_name, CAST(ROUND(s, 2) AS DOUBLE) AS total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY s DESC, product_code) AS r FROM ps
  WHERE category IS NOT NULL AND s IS NOT NULL) WHERE r = 1""")

CATEGORY_PRICE_STATS_SQL = _with("""
SELECT category, count(*) AS products, count(product_price) AS priced, min(product_price) AS min_price,
       max(product_price) AS max_price, avg(product_price) AS avg_price,
       count(*) FILTER (WHERE still_available) AS available
FROM conform_products GROUP BY category""")

REMOVED_PRODUCTS_STILL_SOLD_SQL = _with("""
SELECT p."index", p.product_code, p.product_name, x.order_rows, x.units FROM conform_products p
JOIN (SELECT product_code, count(*) AS order_rows, CAST(sum(product_quantity) AS BIGINT) AS units FROM clean_orders
      WHERE product_code IS NOT NULL GROUP BY product_code) x ON p.product_code = x.product_code
WHERE p.still_available = FALSE""")

CONFLICTING_PRODUCT_CODES_SQL = _with("""
SELECT product_code, count(*) AS rows,
       list_sort(list_distinct(list(product_price) FILTER (WHERE product_price IS NOT NULL))) AS prices,
       list_sort(list("index")) AS indexes
FROM clean_products GROUP BY product_code HAVING count(*) >= 2""")

STORE_OPENINGS_BY_YEAR_SQL = _with("""
SELECT CAST(year(opening_date) AS INTEGER) AS year, store_type, count(*) AS stores,
       CAST(sum(staff_numbers) AS BIGINT) AS staff
FROM clean_stores GROUP BY ALL""")

SALES_PIVOT_STORE_TYPE_BY_YEAR_SQL = _with(f"""
SELECT year,
  {_rounded("SUM(CAST(product_price AS DECIMAL(18,2)) * product_quantity) FILTER (WHERE store_type = 'Local')")} AS local_sales,
  {_rounded("SUM(CAST(product_price AS DECIMAL(18,2)) * product_quantity) FILTER (WHERE store_type = 'Super Store')")} AS super_store_sales,
  {_rounded("SUM(CAST(product_price AS DECIMAL(18,2)) * product_quantity) FILTER (WHERE store_type = 'Mall Kiosk')")} AS mall_kiosk_sales,
  {_rounded("SUM(CAST(product_price AS DECIMAL(18,2)) * product_quantity) FILTER (WHERE store_type = 'Outlet')")} AS outlet_sales,
  {_rounded("SUM(CAST(product_price AS DECIMAL(18,2)) * product_quantity) FILTER (WHERE store_type = 'Web Portal')")} AS web_portal_sales,
  {_rounded("SUM(CAST(product_price AS DECIMAL(18,2)) * product_quantity) FILTER (WHERE store_type IS NULL OR store_type NOT IN ('Local', 'Super Store', 'Mall Kiosk', 'Outlet', 'Web Portal'))")} AS other_sales
FROM facts GROUP BY year""")

SALES_BY_LOCALITY_SQL = _with(f"""
SELECT s.country_code, s.locality, count(*) AS stores, CAST(ROUND(sum(x.sales), 2) AS DOUBLE) AS total_sales
FROM pub_stores s LEFT JOIN (SELECT store_code, {_sales("product_price", "product_quantity")} AS sales FROM facts
                            WHERE store_code IS NOT NULL GROUP BY store_code) x ON s.store_code = x.store_code
GROUP BY s.country_code, s.locality""")

STORES_WITHOUT_SALES_SQL = _with("""
SELECT "index", store_code, store_type, country_code, opening_date FROM clean_stores s
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.store_code = s.store_code)""")

AVERAGE_QUANTITY_BY_STORE_TYPE_SQL = _with("""
SELECT store_type, count(*) AS order_rows, avg(product_quantity) AS avg_quantity FROM facts GROUP BY store_type""")

_KEY_DIMS = """
, kd AS (
  SELECT 'dim_users' AS table_name, user_uuid AS key_value FROM clean_users
  UNION ALL SELECT 'dim_card_details', card_number FROM clean_cards
  UNION ALL SELECT 'dim_store_details', store_code FROM clean_stores
  UNION ALL SELECT 'dim_products', product_code FROM clean_products
  UNION ALL SELECT 'dim_date_times', date_uuid FROM clean_date_times),
fk AS (
  SELECT 'date_uuid' AS fact_column, 'dim_date_times' AS table_name, date_uuid AS key_value FROM clean_orders
  UNION ALL SELECT 'user_uuid', 'dim_users', user_uuid FROM clean_orders
  UNION ALL SELECT 'card_number', 'dim_card_details', card_number FROM clean_orders
  UNION ALL SELECT 'store_code', 'dim_store_details', store_code FROM clean_orders
  UNION ALL SELECT 'product_code', 'dim_products', product_code FROM clean_orders)"""

CHECK_PRIMARY_KEYS_SQL = _with((_KEY_DIMS + """
SELECT table_name, key_value, count(*) AS rows FROM kd GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1"""))

CHECK_FOREIGN_KEYS_SQL = _with((_KEY_DIMS + """
SELECT fact_column, key_value, count(*) AS fact_rows FROM fk
WHERE key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kd WHERE kd.table_name = fk.table_name AND kd.key_value = fk.key_value)
GROUP BY fact_column, key_value"""))

BACKFILL_DIMENSIONS_SQL = _with((_KEY_DIMS + """
, vk AS (SELECT table_name, key_value FROM kd WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) = 1)
SELECT DISTINCT table_name, key_value FROM fk
WHERE key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vk WHERE vk.table_name = fk.table_name AND vk.key_value = fk.key_value)
"""))

DIMENSION_COVERAGE_SQL = _with((_KEY_DIMS + """
SELECT fact_column,
       count(*) FILTER (WHERE key_value IS NULL) AS null_rows,
       count(*) FILTER (WHERE key_value IS NOT NULL AND EXISTS (SELECT 1 FROM kd WHERE kd.table_name = fk.table_name AND kd.key_value = fk.key_value)) AS matched_rows,
       count(*) FILTER (WHERE key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kd WHERE kd.table_name = fk.table_name AND kd.key_value = fk.key_value)) AS orphan_rows
FROM fk GROUP BY fact_column"""))

CLEANING_AUDIT_SQL = _with("""
SELECT 'legacy_users' AS source, (SELECT count(*) FROM legacy_users) AS rows_in, (SELECT count(*) FROM clean_users) AS rows_out
UNION ALL SELECT 'card_pages', (SELECT count(*) FROM card_lines), (SELECT count(*) FROM clean_cards)
UNION ALL SELECT 'store_responses', (SELECT count(DISTINCT store_number) FROM store_responses), (SELECT count(*) FROM clean_stores)
UNION ALL SELECT 'product_sheet', (SELECT count(*) FROM product_sheet), (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'order_times', (SELECT count(*) FROM order_times), (SELECT count(*) FROM clean_date_times)
UNION ALL SELECT 'order_rows', (SELECT count(*) FROM order_rows), (SELECT count(*) FROM clean_orders)""").replace(
    "SELECT 'legacy_users' AS source", "SELECT source, rows_in, rows_out, rows_in - rows_out AS rows_dropped FROM (\nSELECT 'legacy_users' AS source", 1) + ")"

STREAM_SALES_BY_STORE_HOUR_SQL = _with(f"""
SELECT store_code, date_trunc('hour', sale_ts) AS hour_start, count(*) AS order_rows,
       CAST(sum(product_quantity) AS BIGINT) AS units, {_SALES_F} AS total_sales
FROM dated GROUP BY store_code, hour_start""")

STREAM_ORPHAN_KEY_ALERTS_SQL = _with((_KEY_DIMS + """
SELECT fact_column, key_value, min(level_0) AS first_level_0, count(*) AS fact_rows FROM (
  SELECT fact_column, table_name, key_value, level_0 FROM (
    SELECT 'date_uuid' AS fact_column, 'dim_date_times' AS table_name, date_uuid AS key_value, level_0 FROM clean_orders
    UNION ALL SELECT 'user_uuid', 'dim_users', user_uuid, level_0 FROM clean_orders
    UNION ALL SELECT 'card_number', 'dim_card_details', card_number, level_0 FROM clean_orders
    UNION ALL SELECT 'store_code', 'dim_store_details', store_code, level_0 FROM clean_orders
    UNION ALL SELECT 'product_code', 'dim_products', product_code, level_0 FROM clean_orders)) f
WHERE key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM kd WHERE kd.table_name = f.table_name AND kd.key_value = f.key_value)
GROUP BY fact_column, key_value"""))

STREAM_USER_SALE_SESSIONS_SQL = _with(f"""
, r AS (SELECT user_uuid, sale_ts, product_price, product_quantity,
               lag(sale_ts) OVER (PARTITION BY user_uuid ORDER BY sale_ts) AS prev FROM dated WHERE user_uuid IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch(sale_ts) - epoch(prev) > 1800 THEN 1 ELSE 0 END AS is_new FROM r),
s AS (SELECT *, sum(is_new) OVER (PARTITION BY user_uuid ORDER BY sale_ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_uuid, min(sale_ts) AS session_start, max(sale_ts) AS session_end, count(*) AS order_rows,
       {_SALES_F} AS total_sales
FROM s GROUP BY user_uuid, sid""")

ORACLE_SQL: dict[str, str] = {
    "stream_orders_to_fact": CLEAN_ORDERS_SQL,
    "stream_sales_by_store_hour": STREAM_SALES_BY_STORE_HOUR_SQL,
    "stream_channel_totals": SALES_BY_CHANNEL_SQL,
    "stream_orphan_key_alerts": STREAM_ORPHAN_KEY_ALERTS_SQL,
    "stream_store_responses_upsert": INGEST_STORE_RESPONSES_SQL,
    "stream_user_sale_sessions": STREAM_USER_SALE_SESSIONS_SQL,
    "clean_users": CLEAN_USERS_SQL,
    "extract_card_rows": EXTRACT_CARD_ROWS_SQL,
    "clean_cards": CLEAN_CARDS_SQL,
    "ingest_store_responses": INGEST_STORE_RESPONSES_SQL,
    "clean_stores": CLEAN_STORES_SQL,
    "convert_weights": CONVERT_WEIGHTS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "conform_products": CONFORM_PRODUCTS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_date_times": CLEAN_DATE_TIMES_SQL,
    "stores_by_country": STORES_BY_COUNTRY_SQL,
    "top_localities": TOP_LOCALITIES_SQL,
    "sales_by_month": SALES_BY_MONTH_SQL,
    "sales_by_channel": SALES_BY_CHANNEL_SQL,
    "sales_by_store_type": SALES_BY_STORE_TYPE_SQL,
    "top_year_months": TOP_YEAR_MONTHS_SQL,
    "staff_by_country": STAFF_BY_COUNTRY_SQL,
    "country_store_type_sales": COUNTRY_STORE_TYPE_SALES_SQL,
    "sale_velocity": SALE_VELOCITY_SQL,
    "sales_by_store": SALES_BY_STORE_SQL,
    "sales_by_category": SALES_BY_CATEGORY_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "country_monthly_sales": COUNTRY_MONTHLY_SALES_SQL,
    "sales_by_time_period": SALES_BY_TIME_PERIOD_SQL,
    "channel_share_by_month": CHANNEL_SHARE_BY_MONTH_SQL,
    "sales_per_staff": SALES_PER_STAFF_SQL,
    "sales_by_card_provider": SALES_BY_CARD_PROVIDER_SQL,
    "units_by_weight_class": UNITS_BY_WEIGHT_CLASS_SQL,
    "sales_rollup_country_type_year": SALES_ROLLUP_COUNTRY_TYPE_YEAR_SQL,
    "sale_timestamps": SALE_TIMESTAMPS_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "rolling_28_day_store_sales": ROLLING_28_DAY_STORE_SALES_SQL,
    "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL,
    "year_over_year_growth": YEAR_OVER_YEAR_GROWTH_SQL,
    "cumulative_sales_by_year": CUMULATIVE_SALES_BY_YEAR_SQL,
    "hourly_sales_profile": HOURLY_SALES_PROFILE_SQL,
    "weekday_sales": WEEKDAY_SALES_SQL,
    "late_sale_records": LATE_SALE_RECORDS_SQL,
    "user_lifetime_sales": USER_LIFETIME_SALES_SQL,
    "users_by_join_month": USERS_BY_JOIN_MONTH_SQL,
    "users_by_country": USERS_BY_COUNTRY_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "first_and_last_purchase_per_user": FIRST_AND_LAST_PURCHASE_PER_USER_SQL,
    "user_purchase_gaps": USER_PURCHASE_GAPS_SQL,
    "inactive_users": INACTIVE_USERS_SQL,
    "unused_cards": UNUSED_CARDS_SQL,
    "expired_cards_used": EXPIRED_CARDS_USED_SQL,
    "duplicate_user_emails": DUPLICATE_USER_EMAILS_SQL,
    "store_rank_within_country": STORE_RANK_WITHIN_COUNTRY_SQL,
    "top_product_per_category": TOP_PRODUCT_PER_CATEGORY_SQL,
    "category_price_stats": CATEGORY_PRICE_STATS_SQL,
    "removed_products_still_sold": REMOVED_PRODUCTS_STILL_SOLD_SQL,
    "conflicting_product_codes": CONFLICTING_PRODUCT_CODES_SQL,
    "store_openings_by_year": STORE_OPENINGS_BY_YEAR_SQL,
    "sales_pivot_store_type_by_year": SALES_PIVOT_STORE_TYPE_BY_YEAR_SQL,
    "sales_by_locality": SALES_BY_LOCALITY_SQL,
    "stores_without_sales": STORES_WITHOUT_SALES_SQL,
    "average_quantity_by_store_type": AVERAGE_QUANTITY_BY_STORE_TYPE_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "backfill_dimensions": BACKFILL_DIMENSIONS_SQL,
    "dimension_coverage": DIMENSION_COVERAGE_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "stream_match_orders_to_times": ORDERS_WITH_TIMES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "card_number_checksums": CARD_NUMBER_CHECKSUMS_SQL,
}
