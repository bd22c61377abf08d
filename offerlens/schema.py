"""Column names and explicit schemas for the tables that the jobs read and write.

Schemas are never inferred: inference costs a scan, and fails when a field is absent from a batch.
"""

TIME = "time_since_test_start"

# Event types as they appear in the log. String comparisons are always exact.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
PURCHASE = "transaction"
EXPIRED = "offer end"

# Channels through which an offer can be shown.
CHANNELS = ("web", "mobile", "email", "social")
CHANNEL_FLAGS = tuple(f"{channel}_channel" for channel in CHANNELS)

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

RAW_OFFER = (
    "id string, offer_type string, channels array<string>, duration double, "
    "min_value bigint, discount_value bigint"
)
RAW_PROFILE = "id string, age bigint, credit_card_limit double, gender string, registered_on string"
RAW_EVENT = (
    f"account_id string, event string, {TIME} double, "
    "value struct<`offer id`: string, offer_id: string, amount: double, reward: double>"
)
RAW_LOG = f"record_id bigint, {RAW_EVENT}, load_day int"
ASSIGNMENTS = (
    "assignment_id bigint, account_id string, wave int, send_day int, offer_id string"
)
BUDGETS = "campaign_id bigint, campaign_name string, budget_per_account double"
JSON_LINES = "line_id bigint, file_name string, json_text string"
REJECTED_LINES = f"{JSON_LINES}, reason string"

PROFILES = "account_id string, age bigint, credit_card_limit double, gender string, account_age int"
EVENTS = (
    f"transaction_id bigint, account_id string, event string, {TIME} double, offer_id string, "
    "transaction_amount double, offer_reward double"
)
MATCHES = (
    "account_id string, transaction_id bigint, offer_id string, received_at double, "
    "ended_at double, view_transaction_id bigint, viewed_at double, comp_transaction_id bigint, "
    "completed_at double"
)
LIFECYCLE = f"{MATCHES}, n_overlapping_offers bigint"
LABELS = (
    "account_id string, transaction_id bigint, is_offer boolean, offer_ended_at double, "
    "target double"
)

COHORT_COLUMNS = ("account_id", "transaction_id", "is_offer", "offer_ended_at")
PROFILE_ATTRIBUTES = ("age", "credit_card_limit", "gender", "account_age")
OFFER_ATTRIBUTES = (
    "discount_value",
    "duration",
    "min_value",
    "offer_type",
    *CHANNEL_FLAGS,
)

# Model features. Gender is excluded for fairness.
CUSTOMER_FEATURES = ("age", "credit_card_limit", "account_age")
FEATURES = (TIME, *OFFER_ATTRIBUTES, *CUSTOMER_FEATURES)
NUMERIC_FEATURES = tuple(feature for feature in FEATURES if feature != "offer_type")
