"""Reference SQL for the jobs whose results plain SQL can state.

Each job's SQL lives in a ``.sql`` file beside this module, named for what it
computes; the SQL runs on DuckDB over the same tables (registered as views
under their table names) and is used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> file holding its SQL.
SQL_FILES: dict[str, str] = {
    "vital_decode_failures": "vital_decode_failures.sql",
    "app_event_arrival_delay": "app_arrival_delay.sql",
    "log_line_indexing": "log_documents.sql",
    "topic_to_topic_copy": "log_topic_copy.sql",
    "tracking_messages_to_table": "log_tracking_rows.sql",
    "keyed_event_time_windows": "event_time_windows.sql",
    "even_number_window_sums": "even_window_sums.sql",
    "replicated_window_sums": "replicated_sums.sql",
    "keyed_incremental_window_sums": "keyed_window_sums.sql",
    "even_odd_split": "even_outputs.sql",
    "parity_partitioning": "parity_rows.sql",
    "union_window_sums": "union_sums.sql",
    "connect_two_streams": "connected_streams.sql",
    "keyed_pair_averages": "pair_averages.sql",
    "keyed_delimited_segments": "keyed_number_segments.sql",
    "word_totals": "word_totals.sql",
    "windowed_word_count": "windowed_words.sql",
    "counted_passthrough": "text_passthrough.sql",
    "name_age_lookup": "name_ages.sql",
    "name_lookup_misses": "name_misses.sql",
    "protocol_event_reports": "protocol_event_lines.sql",
    "protocol_state_machine_alerts": "protocol_alerts.sql",
    "attach_side_set": "side_set_rows.sql",
    "attach_side_file": "side_file_rows.sql",
    "words_to_list_store": "list_store_rows.sql",
    "regex_word_tokens": "regex_tokens.sql",
    "alert_counts_to_table": "alert_count_rows.sql",
    "vital_missed_rounds": "missed_rounds.sql",
    "alarm_temperature_context": "alarm_temperatures.sql",
}


def reference_sql() -> dict[str, str]:
    return {name: (SQL_DIR / fname).read_text() for name, fname in SQL_FILES.items()}
