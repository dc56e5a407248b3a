"""DDL schemas for dataset-independent tables. Timestamps are UTC, stored without a time zone."""

RAW_LINES = "file_path string, line_no bigint, line_text string"

MODEL_TERMS = (
    "term_id bigint, stage string, feature string, category string, fill_value double, "
    "center double, spread double, weight double"
)

CV_RESULTS = (
    "run_id bigint, candidate_pos int, candidate string, scoring string, "
    "imbalance_strategy string, per_fold array<double>, fit_seconds array<double>, "
    "finished_at timestamp_ntz"
)

TRIALS = (
    "run_id bigint, trial_no int, candidate string, direction string, trial_state string, "
    "objective double, params string, started_at timestamp_ntz, duration_s double"
)

RUN_LOG = (
    "entry_id bigint, run_id bigint, run_name string, kind string, entry_name string, "
    "entry_value string, logged_at timestamp_ntz"
)
