"""Shared SQL fragments for the DuckDB reference queries, implemented independently of the library code."""

BANNED_COUNTRIES = "('Afghanistan', 'Iran (Islamic Republic of)')"

ROUTE_EXPR = """CASE reason WHEN 'ok' THEN 'processed' WHEN 'staged' THEN 'by-cc-trans'
    WHEN 'invalid' THEN 'quarantine' ELSE 'illegal-trans' END"""

_DERIVED_COLUMNS = f"""
    floor(purchase_ms / 900000)::BIGINT AS quarter,
    floor(ingest_ms / 900000)::BIGINT AS arrival_quarter,
    ingest_ts::DATE AS ingest_day,
    country IN {BANNED_COUNTRIES} AS banned,
    hour(purchase_ts) = 23 AND minute(purchase_ts) >= 30 AS curfew,
    country IS NULL OR card_id IS NULL OR purchase_ts IS NULL AS incomplete"""

TXNS_CTE = f"""
plain AS (
    SELECT * REPLACE (epoch_ms(epoch_ms(purchase_ts)) AS purchase_ts, epoch_ms(epoch_ms(ingest_ts)) AS ingest_ts),
        epoch_ms(purchase_ts) AS purchase_ms, epoch_ms(ingest_ts) AS ingest_ms,
        amount::VARCHAR::DECIMAL(38, 12) AS money
    FROM card_txns),
txns AS (SELECT *, {_DERIVED_COLUMNS} FROM plain)"""

COUNTED_CTE = f"""{TXNS_CTE},
counted AS (
    SELECT *,
        row_number() OVER (PARTITION BY card_id, quarter ORDER BY purchase_ms, seq)::INT AS n,
        row_number() OVER (PARTITION BY card_id, arrival_quarter ORDER BY ingest_ms, seq)::INT AS arrival_n
    FROM txns WHERE NOT incomplete AND NOT banned AND NOT curfew)"""

LABELS_CTE = """
findings AS (
    SELECT seq, is_fraud FROM txn_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY reviewed_ts DESC, review_id DESC) = 1)"""

LOCAL_TXNS_CTE = f"""{TXNS_CTE},
zoned AS (
    SELECT txns.*, coalesce(z.zone_id, 'UTC') AS zone_id
    FROM txns LEFT JOIN (FROM country_zones WHERE zone_id IN (SELECT name FROM pg_timezone_names())) z USING (country)),
local_txns AS (
    SELECT *, timezone(zone_id, timezone('UTC', purchase_ts)) AS local_ts,
        (hour(local_ts) * 60 + minute(local_ts))::INT AS local_minute
    FROM zoned)"""


def verdicts(
    source: str = "txns",
    period: str = "quarter",
    order: str = "purchase_ms, seq",
    banned: str = "banned",
    curfew: str = "curfew",
) -> str:
    """Build the `verdicts` CTE: the rows of `source` with their running count `n` and their `reason`."""
    return f"""
stopped AS (
    SELECT *, CASE WHEN {banned} THEN 'banned_country' WHEN incomplete THEN 'invalid'
        WHEN {curfew} THEN 'time_of_day' END AS stop
    FROM {source}),
numbered AS (
    SELECT *, CASE WHEN stop IS NULL THEN
        row_number() OVER (PARTITION BY stop, card_id, {period} ORDER BY {order})::INT END AS n
    FROM stopped),
verdicts AS (SELECT *, coalesce(stop, CASE WHEN n > 15 THEN 'velocity' ELSE 'ok' END) AS reason FROM numbered)"""


VERDICTS_CTE = f"{TXNS_CTE}, {verdicts()}"

ARRIVAL_VERDICTS_CTE = (
    f"{TXNS_CTE}, {verdicts(period='arrival_quarter', order='ingest_ms, seq')}"
)


def as_double(decimal_expr: str) -> str:
    """Build SQL that casts a decimal to the nearest double, treating null as 0."""
    return f"coalesce({decimal_expr}, 0)::VARCHAR::DOUBLE"


def card_hashes_cte(source: str) -> str:
    """Build the `hashes` CTE: each distinct card ID in `source` with its JVM string hash."""
    return f"""
hashes AS (
    SELECT card_id, ((list_reduce(
        list_prepend(0::BIGINT, flatten(list_transform(
            list_transform(range(length(card_id)), lambda i: unicode(card_id[i + 1])::BIGINT),
            lambda c: CASE WHEN c < 65536 THEN [c] ELSE [55296 + (c - 65536) // 1024, 56320 + c % 1024] END))),
        lambda h, unit: (h * 31 + unit) % 4294967296) + 2147483648) % 4294967296 - 2147483648) AS card_hash
    FROM (SELECT DISTINCT card_id FROM {source} WHERE card_id IS NOT NULL))"""


def objects(table: str) -> str:
    """Build the `objects` CTE: raw records with a `doc` column that holds the payload if it is a JSON object."""
    return f"""
objects AS (
    SELECT * EXCLUDE (body) REPLACE (epoch_ms(epoch_ms(ingest_ts)) AS ingest_ts, decode(msg_key) AS msg_key),
        epoch_ms(ingest_ts) AS ingest_ms,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]') THEN body END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM {table}))"""


def _double_field_sql(name: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST(doc->>'{name}' AS DOUBLE)) THEN TRY_CAST(doc->>'{name}' AS DOUBLE) END"


def _integer_field_sql(name: str, sql_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match(doc->>'{name}', '-?[0-9]+') THEN TRY_CAST(doc->>'{name}' AS {sql_type}) END"


def _type_mismatch_sql(name: str, parsed_column: str) -> str:
    return f"((doc->>'{name}') IS NOT NULL AND {parsed_column} IS NULL)"


def _nested(*names: str) -> str:
    return " OR ".join(
        f"json_type(doc, '{name}') IN ('OBJECT', 'ARRAY')" for name in names
    )


def decoded(table: str = "txn_records") -> str:
    """Build the CTEs `decoded` (all records, with decode error `flaw` and `cause`) and `usable` (valid records)."""
    text_field_pattern = (
        '"(?:creditCardId|itemPurchased|zipCode|countryOfTransaction|storeId)"'
    )
    # Quote numbers in text fields, which DuckDB would reformat. Reverse the keys, as it takes the first duplicate.
    quoted_doc = f"""regexp_replace(doc, '({text_field_pattern}\\s*:\\s*)(-?[0-9][0-9.eE+-]*)', '\\1"\\2"', 'g')"""
    return f"""{objects(table)},
reversed AS (
    SELECT * REPLACE ('{{' || array_to_string(list_reverse(list_transform(
        json_keys(doc), lambda name, i: to_json(name) || ':' || json_extract(doc, '$.*')[i])), ',') || '}}' AS doc)
    FROM (SELECT * REPLACE ({quoted_doc} AS doc) FROM objects)),
members AS (
    SELECT *, doc->>'creditCardId' AS card_id, doc->>'itemPurchased' AS item, doc->>'zipCode' AS zip_code,
        doc->>'countryOfTransaction' AS country, doc->>'storeId' AS store_id,
        {_double_field_sql("amount")} AS price, {_integer_field_sql("noOfTransactions")} AS txn_count,
        coalesce({_integer_field_sql("purchaseDate", "BIGINT")},
            CASE WHEN regexp_full_match(doc->>'purchaseDate', '[0-9-]{{10}}T[0-9:.]+(Z|[+-][0-9]{{2}}:?[0-9]{{2}})')
            THEN floor(epoch_us(TRY_CAST(doc->>'purchaseDate' AS TIMESTAMPTZ)) / 1000)::BIGINT END) AS any_ms
    FROM reversed),
typed AS (
    SELECT *, coalesce(price, 0) AS amount,
        CASE WHEN any_ms BETWEEN -62135596800000 AND 253402300799999 THEN any_ms END AS purchase_ms,
        epoch_ms(purchase_ms) AS purchase_ts
    FROM members),
decoded AS (
    SELECT *, {_DERIVED_COLUMNS},
        CASE WHEN doc IS NULL THEN 'malformed'
            WHEN {_type_mismatch_sql("amount", "price")} OR {_type_mismatch_sql("purchaseDate", "purchase_ms")}
                OR {_type_mismatch_sql("noOfTransactions", "txn_count")}
                OR {_nested("creditCardId", "itemPurchased", "zipCode", "countryOfTransaction", "storeId")}
            THEN 'bad_field' END AS flaw,
        coalesce(flaw, CASE WHEN country IS NULL THEN 'missing_country' WHEN banned THEN NULL
            WHEN purchase_ms IS NULL THEN 'missing_date' WHEN card_id IS NULL THEN 'missing_card' END) AS cause
    FROM typed),
usable AS (FROM decoded WHERE cause IS NULL)"""


SUMMARIES_CTE = f"""{objects("summary_records")},
members AS (
    SELECT *, doc->>'creditCardId' AS card_id, {_double_field_sql("purchaseTotal")} AS spend,
        {_integer_field_sql("totalNumberOfTransactions")} AS uses
    FROM objects),
summaries AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
        WHEN {_type_mismatch_sql("purchaseTotal", "spend")} OR {_type_mismatch_sql("totalNumberOfTransactions", "uses")}
            OR {_nested("creditCardId")} THEN 'bad_field'
        WHEN card_id IS NULL THEN 'missing_card' ELSE 'ok' END AS status
    FROM members)"""
