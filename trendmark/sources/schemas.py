"""Fixed schemas of the landed feeds, the exported document store and our tables.

Reading with a declared schema avoids inference, keeps column pruning exact and
makes a drifted file fail loudly instead of changing types downstream.
"""

SUBJECTS = "subject_id string, display_name string, enrolled_at timestamp"

DAILY_SUMMARIES = (
    "subject_id string, arrival_seq bigint, date date, payload string, error string"
)

MEASURE_GROUPS = (
    "subject_id string, arrival_seq bigint, measured_at timestamp, "
    "measures array<struct<type: int, value: bigint, unit: int>>"
)

MANUAL_ENTRIES = (
    "subject_id string, arrival_seq bigint, date date, weight double, body_fat double"
)

# Documents as the store exports them: the date is text and audit times are naive text.
STORED_READINGS = (
    "subject_id string, doc_id string, date string, weight double, bodyFat double, "
    "source string, scraped_at string, entryTime string"
)

SYNC_CURSORS = "subject_id string, feed string, last_date date"

START_OVERRIDES = "subject_id string, start_weight double"

SUBJECT_PAIRS = "lead_id string, follower_id string"

# Typed readings: one row per stored document.
READINGS = (
    "subject_id string, doc_id string, date date, weight double, body_fat double, "
    "source string, recorded_at timestamp"
)

DAILY = "subject_id string, date date, weight double, body_fat double"

PROGRESS = (
    "subject_id string, start_weight double, latest_weight double, goal_weight double, "
    "loss double, pct_of_goal double, loss_label string"
)

CHALLENGES = "challenge_id bigint, title string, start_date date, end_date date, monthly_rate double"

CHALLENGE_MEMBERS = "challenge_id bigint, subject_id string, start_weight double"

TABLES = {
    "subjects": SUBJECTS,
    "daily_summaries": DAILY_SUMMARIES,
    "measure_groups": MEASURE_GROUPS,
    "manual_entries": MANUAL_ENTRIES,
    "stored_readings": STORED_READINGS,
    "sync_cursors": SYNC_CURSORS,
    "start_overrides": START_OVERRIDES,
    "subject_pairs": SUBJECT_PAIRS,
    "challenges": CHALLENGES,
    "challenge_members": CHALLENGE_MEMBERS,
}
