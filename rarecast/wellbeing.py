"""Wellbeing survey dataset definition: columns, table schemas and chart labels."""

from rarecast import schemas
from rarecast.dataset import Dataset
from rarecast.roles import ColumnRoles

# Survey column names and data types, in the order they appear in the raw files.
SURVEY_COLUMNS = {
    "age": "bigint",
    "gender": "string",
    "daily_social_media_hours": "double",
    "platform_usage": "string",
    "sleep_hours": "double",
    "screen_time_before_sleep": "double",
    "academic_performance": "double",
    "physical_activity": "double",
    "social_interaction_level": "string",
    "stress_level": "bigint",
    "anxiety_level": "bigint",
    "addiction_level": "bigint",
    "depression_label": "bigint",
}

_TARGET = "depression_label"
_FEATURES = {name: dtype for name, dtype in SURVEY_COLUMNS.items() if name != _TARGET}

ROLES = ColumnRoles(
    key="response_id",
    target=_TARGET,
    numeric=tuple(name for name, dtype in _FEATURES.items() if dtype != "string"),
    categorical=tuple(name for name, dtype in _FEATURES.items() if dtype == "string"),
)

WELLBEING = Dataset(
    file_name="survey.csv",
    columns=SURVEY_COLUMNS,
    roles=ROLES,
    class_names=("Not depressed", "Depressed"),
    scatter_plots={
        "age_vs_screen_time": ("age", "screen_time_before_sleep"),
        "sleep_vs_stress": ("sleep_hours", "stress_level"),
    },
)

_FEATURE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in _FEATURES.items())
_RESPONSE_SCHEMA = (
    "response_id bigint, site_id bigint, submitted_at timestamp_ntz, "
    f"{_FEATURE_FIELDS}, depression_label bigint"
)

# Timestamps are UTC and stored as timestamp_ntz, so results do not depend on the session time zone.
TABLE_SCHEMAS = {
    "responses": _RESPONSE_SCHEMA,
    "holdout": _RESPONSE_SCHEMA,
    "csv_lines": schemas.RAW_LINES,
    "submissions": (
        "submission_id bigint, response_id bigint, site_id bigint, submitted_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_FEATURE_FIELDS}"
    ),
    "outcomes": (
        "outcome_id bigint, response_id bigint, recorded_at timestamp_ntz, depression_label bigint"
    ),
    "predictions": (
        "response_id bigint, model_name string, data_split string, fold int, "
        "scored_at timestamp_ntz, score double, depression_label bigint"
    ),
    "model_terms": schemas.MODEL_TERMS,
    "cv_results": schemas.CV_RESULTS,
    "trials": schemas.TRIALS,
    "run_log": schemas.RUN_LOG,
}
