"""Reference SQL (DuckDB dialect) stating what the redelivery removal returns.

Tests run it over the event table and compare it with the stream's result.
"""

# One row per (msg_key, payload, produced_at), null keys equal: the smallest offset's copy and the copy count.
STREAM_REDELIVERY_DEDUPE_SQL = """
SELECT min(offset_id) AS offset_id, arg_min(received_at, offset_id) AS received_at, msg_key, produced_at,
       count(*) AS copies
FROM onboarding_events GROUP BY msg_key, payload, produced_at"""
