"""DuckDB SQL for the ingestion and cleaning queries."""


def _json_string(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def _json_number(document: str, path: str, sql_type: str) -> str:
    string_expr = _json_string(document, path)
    cast_condition = (
        "true" if sql_type == "DOUBLE" else f"TRY_CAST({string_expr} AS DOUBLE) % 1 = 0"
    )
    return (
        f"CASE WHEN json_type({document}, '$.{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"AND {cast_condition} THEN TRY_CAST({string_expr} AS {sql_type}) END"
    )


def _finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _select_json_documents(table: str, json_type: str) -> str:
    return f"""
SELECT * FROM (
    SELECT line_id, file_name, CASE WHEN json_valid(json_text) THEN json_text END AS doc
    FROM {table})
WHERE json_type(doc) = '{json_type}'"""


_CHANNEL_FLAGS = ", ".join(
    f"CASE WHEN list_contains(channels, '{channel}') THEN 1 "
    f"WHEN list_count(channels) = len(channels) THEN 0 END AS {channel}_channel"
    for channel in ("web", "mobile", "email", "social")
)

SIGN_UP_DATE = """
CASE WHEN regexp_full_match(registered_on, '[0-9]{8}') AND registered_on >= '0001'
     THEN try_strptime(registered_on, '%Y%m%d')::DATE END"""

_OFFER_COLUMNS = f"""
id AS offer_id, offer_type, {_finite_or_null("duration")} AS duration, min_value, discount_value,
{_CHANNEL_FLAGS}"""

_PROFILE_COLUMNS = f"""
id AS account_id, nullif(age, 118) AS age, {_finite_or_null("credit_card_limit")} AS credit_card_limit,
gender, (DATE '2019-01-01' - {SIGN_UP_DATE})::INTEGER AS account_age"""

_EVENT_COLUMNS = f"""
record_id AS transaction_id, account_id, event,
{_finite_or_null("time_since_test_start")} AS time_since_test_start,
coalesce(value."offer id", value.offer_id) AS offer_id,
{_finite_or_null("value.amount")} AS transaction_amount, {_finite_or_null("value.reward")} AS offer_reward"""

CLEAN_OFFERS = f"SELECT {_OFFER_COLUMNS} FROM offer_catalog"
CLEAN_PROFILES = f"SELECT DISTINCT {_PROFILE_COLUMNS} FROM account_profiles"
CLEAN_EVENTS = f"SELECT {_EVENT_COLUMNS} FROM campaign_log"

CHANNEL_FLAGS = f"SELECT id AS offer_id, {_CHANNEL_FLAGS} FROM offer_catalog"
KNOWN_AGES = f"SELECT account_id, age FROM ({CLEAN_PROFILES})"
ACCOUNT_AGE = f"SELECT account_id, account_age FROM ({CLEAN_PROFILES})"

FLATTEN_PAYLOAD = f"""
SELECT record_id, e.account_id, e.event, e.time_since_test_start, load_day, offer_id,
       transaction_amount, offer_reward
FROM ({CLEAN_EVENTS}) e JOIN campaign_log ON record_id = transaction_id"""

COERCE_TYPES = f"""
SELECT record_id, {_finite_or_null("TRY_CAST(written AS DOUBLE)")} AS time_since_test_start
FROM (SELECT line_id AS record_id, {_json_string("doc", "time_since_test_start")} AS written
      FROM ({_select_json_documents("event_json_lines", "OBJECT")}))"""

_EXPORTED_OFFERS = f"""
WITH files AS (SELECT line_id, json_extract(doc, '$[*]') AS items
               FROM ({_select_json_documents("offer_json_lines", "ARRAY")})),
items AS (SELECT line_id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM files),
objects AS (SELECT * FROM items
            QUALIFY bool_and(json_type(item) IS NOT DISTINCT FROM 'OBJECT')
                    OVER (PARTITION BY line_id))
SELECT {_json_string("item", "id")} AS id,
       {_json_string("item", "offer_type")} AS offer_type,
       CASE WHEN json_type(item, '$.channels') = 'ARRAY'
            THEN {_json_string("item", "channels[*]")} END AS channels,
       {_json_number("item", "duration", "DOUBLE")} AS duration,
       {_json_number("item", "min_value", "BIGINT")} AS min_value,
       {_json_number("item", "discount_value", "BIGINT")} AS discount_value
FROM objects
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC, place DESC) = 1"""

_EXPORTED_PROFILES = f"""
SELECT {_json_string("doc", "id")} AS id,
       {_json_number("doc", "age", "BIGINT")} AS age,
       {_json_number("doc", "credit_card_limit", "DOUBLE")} AS credit_card_limit,
       {_json_string("doc", "gender")} AS gender,
       {_json_string("doc", "registered_on")} AS registered_on
FROM ({_select_json_documents("profile_json_lines", "OBJECT")})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1"""

_SPACED_OFFER_KEY = _json_string("doc", 'value."offer id"')

SCAN_EVENTS = f"""
SELECT line_id AS record_id,
       {_json_string("doc", "account_id")} AS account_id,
       {_json_string("doc", "event")} AS event,
       {_json_number("doc", "time_since_test_start", "DOUBLE")} AS time_since_test_start,
       CASE WHEN json_type(doc, '$.value') = 'OBJECT' THEN struct_pack(
           "offer id" := {_SPACED_OFFER_KEY},
           offer_id := {_json_string("doc", "value.offer_id")},
           amount := {_json_number("doc", "value.amount", "DOUBLE")},
           reward := {_json_number("doc", "value.reward", "DOUBLE")}) END AS value,
       file_name
FROM ({_select_json_documents("event_json_lines", "OBJECT")})"""

SCAN_OFFERS = f"SELECT id AS offer_id, * EXCLUDE (id) FROM ({_EXPORTED_OFFERS})"
SCAN_PROFILES = f"""
SELECT id AS account_id, age, credit_card_limit, gender, {SIGN_UP_DATE} AS registered_on
FROM ({_EXPORTED_PROFILES})"""

INGEST_OFFERS = f"SELECT {_OFFER_COLUMNS} FROM ({_EXPORTED_OFFERS})"
INGEST_PROFILES = f"SELECT {_PROFILE_COLUMNS} FROM ({_EXPORTED_PROFILES})"
INGEST_EVENTS = f"SELECT {_EVENT_COLUMNS} FROM ({SCAN_EVENTS})"

PROFILE_UPSERT = f"""
WITH kept AS ({CLEAN_PROFILES}), incoming AS ({INGEST_PROFILES})
SELECT *, CASE WHEN account_id IN (SELECT account_id FROM kept) THEN 'updated'
               ELSE 'inserted' END AS merge_action
FROM (FROM incoming EXCEPT FROM kept)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM kept)
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN incoming USING (account_id)"""

TYPED_INPUTS = f"offers AS ({CLEAN_OFFERS}), profiles AS ({CLEAN_PROFILES}), log AS ({CLEAN_EVENTS})"
EXPORTED_INPUTS = f"offers AS ({INGEST_OFFERS}), profiles AS ({INGEST_PROFILES}), log AS ({INGEST_EVENTS})"
