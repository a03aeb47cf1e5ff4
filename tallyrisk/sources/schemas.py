"""Declared schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()

SESSIONS = T.StructType([
    T.StructField("record_id", L),
    T.StructField("subscriber_id", S),
    T.StructField("record_opening_time", TS),
    T.StructField("record_closing_time", TS),
    T.StructField("cc_total_octets_bytes", L),
    T.StructField("cc_input_octets_bytes", L),
    T.StructField("cc_output_octets_bytes", L),
    T.StructField("load_date", TS),
    T.StructField("mac_address", S),
    T.StructField("ymd", I),
])

# Columns a session file may lack; they are added as typed nulls.
SESSION_OPTIONAL = ("mac_address", "ymd")

RAW_SESSION_ROWS = T.StructType([
    T.StructField("line_id", L),
    T.StructField("source_file", S),
    T.StructField("subscriber_id", S),
    T.StructField("record_opening_time", S),
    T.StructField("record_closing_time", S),
    T.StructField("cc_total_octets_bytes", S),
    T.StructField("cc_input_octets_bytes", S),
    T.StructField("cc_output_octets_bytes", S),
    T.StructField("load_date", S),
    T.StructField("mac_address", S),
    T.StructField("usage_mb", S),
])

IMPORTED_SESSIONS = T.StructType([
    T.StructField("line_id", L),
    T.StructField("subscriber_id", S),
    T.StructField("record_opening_time", TS),
    T.StructField("record_closing_time", TS),
    T.StructField("cc_total_octets_bytes", L),
    T.StructField("cc_input_octets_bytes", L),
    T.StructField("cc_output_octets_bytes", L),
    T.StructField("load_date", TS),
    T.StructField("mac_address", S),
    T.StructField("usage_mb", D),
])

PROFILE_FEATURES = (
    "total_download_mb", "total_upload_mb", "total_usage_mb",
    "avg_usage_mb", "max_usage_mb", "Number_of_sessions",
)

PROFILES = T.StructType([
    T.StructField("subscriber_id", S),
    T.StructField("total_download_mb", D),
    T.StructField("total_upload_mb", D),
    T.StructField("total_usage_mb", D),
    T.StructField("avg_usage_mb", D),
    T.StructField("max_usage_mb", D),
    T.StructField("Number_of_sessions", L),
])

PROFILE_STORE = T.StructType(PROFILES.fields + [
    T.StructField("segment", S),
    T.StructField("updated_at", TS),
])

PREDICTIONS = T.StructType([
    T.StructField("document_id", S),
    T.StructField("subscriber_id", S),
    T.StructField("is_fraud", B),
    T.StructField("label", I),
    T.StructField("rule_score", D),
    T.StructField("fraud_score", D),
    T.StructField("ml_score", D),
    T.StructField("raw_score", D),
    T.StructField("final_score", D),
    T.StructField("decision", S),
    T.StructField("triggered_rules", T.ArrayType(S)),
    T.StructField("model_version", S),
])

PREDICTION_LOG = T.StructType(
    [T.StructField("prediction_id", L)] + PREDICTIONS.fields + [
        T.StructField("created_at", TS),
        T.StructField("period_start", TS),
        T.StructField("period_end", TS),
    ]
)

SCORING_RULES = T.StructType([
    T.StructField("rule_set", S),
    T.StructField("rule", S),
    T.StructField("feature", S),
    T.StructField("upper_limit", D),
    T.StructField("points", I),
    T.StructField("hard_block", B),
    T.StructField("max_raw_score", D),
])

TRAINING_ROWS = T.StructType([
    T.StructField("row_id", L),
    T.StructField("subscriber_id", S),
    T.StructField("mac_address", S),
    T.StructField("total_download_mb", D),
    T.StructField("total_upload_mb", D),
    T.StructField("total_usage_mb", D),
    T.StructField("avg_usage_mb", D),
    T.StructField("max_usage_mb", D),
    T.StructField("Number_of_sessions", L),
    T.StructField("usage_mb", D),
    T.StructField("login_hour", I),
    T.StructField("device_age_days", I),
    T.StructField("num_devices_30d", I),
    T.StructField("failed_payments_7d", I),
    T.StructField("account_age_days", I),
    T.StructField("distance_from_usual_km", D),
    T.StructField("label", I),
])

TABLES = {
    "usage_sessions": SESSIONS,
    "raw_session_rows": RAW_SESSION_ROWS,
    "profile_store": PROFILE_STORE,
    "prediction_log": PREDICTION_LOG,
    "scoring_rules": SCORING_RULES,
    "training_rows": TRAINING_ROWS,
}
