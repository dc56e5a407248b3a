"""Small edge-case tables with many ties, missing values, duplicates and unusual strings.

All data here, including the deliberately malformed CSV lines, is synthetic.
"""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rarecast.wellbeing import SURVEY_COLUMNS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

_MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
_LABELS = [0] * 8 + [1, 1, 1, None, -1, 9]
_EDGE_CASE_STRINGS = ["a", "A", "a ", "", "none", "'\\\",`%s", None]
# NFC and NFD forms of one letter, and two characters whose UTF-16 and code point orders differ.
_EDGE_CASE_STRINGS += [
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
_CANDIDATES = ["logreg", "random_forest", "leafwise_boosting", "LogReg", "svm"]


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with the named table's schema. Missing fields are written as null."""
    fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    responses = [_form(rng, key) for key in range(-20, 280)]
    duplicates = [
        {**row, "response_id": 900 + i} for i, row in enumerate(responses[:30] * 2)
    ]
    null_rows = [
        {"response_id": 2000 + i, "submitted_at": _random_timestamp(rng)}
        for i in range(3)
    ]
    null_rows += [
        {**null_rows[0], "response_id": 3000 + i, "depression_label": 1}
        for i in range(6)
    ]
    unseen_category_rows = [
        {**_form(rng, key), "gender": f"new {key % 2}"} for key in range(400, 404)
    ]
    tables = {
        "responses": responses + duplicates + null_rows,
        "holdout": [_form(rng, key) for key in range(250, 330)]
        + duplicates[:9]
        + null_rows[:2]
        + unseen_category_rows,
        "csv_lines": _make_csv_lines(rng),
        "model_terms": _make_model_terms(rng),
    }
    event_tables = {
        "submissions": [_make_submission(rng, key) for key in range(150)],
        "outcomes": [_outcome(rng, key) for key in range(120)],
        "predictions": _make_predictions(rng),
        "cv_results": [
            _make_cv_result(rng, run_id, pos)
            for run_id in range(25)
            for pos in range(run_id % 6)
        ],
        "trials": [
            _make_trial(rng, run_id, trial_no)
            for run_id in range(12)
            for trial_no in _trial_numbers(run_id)
        ],
        "run_log": [_make_log_entry(rng, key) for key in range(400)],
    }
    for name, rows in event_tables.items():
        tables[name] = rows + rng.choices(rows, k=len(rows) // 5)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    for name, rows in make_edge_case_rows(seed).items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def write_learnable_tables(output_dir: Path) -> None:
    """Write edge-case tables with a learnable label: positive when anxiety and age are both high."""
    rng, tables = Random(2), make_edge_case_rows()
    responses = [_form(rng, key) for key in range(900)]
    for response in responses:
        if response["depression_label"] in (0, 1):
            at_risk = (response["anxiety_level"] or 0) > 7 and (
                response["age"] or 0
            ) > 16
            response["depression_label"] = int(at_risk)
    duplicates = [
        {**responses[-1], "response_id": -i, "site_id": i, "depression_label": 9}
        for i in (1, 2)
    ]
    unlabelled_rows = [
        {**response, "depression_label": None} for response in tables["holdout"]
    ]
    tables["responses"] = responses[:600]
    tables["holdout"] = responses[600:] + duplicates + unlabelled_rows
    tables["csv_lines"] = [
        {
            "file_path": "survey.csv",
            "line_no": line_no,
            "line_text": _to_csv_line(response),
        }
        for line_no, response in enumerate(responses, start=1)
    ]
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def _to_csv_line(response: Mapping) -> str:
    return ",".join(
        '"{}"'.format(str(response[name]).replace('"', '""')) for name in SURVEY_COLUMNS
    )


def _random_timestamp(rng: Random) -> datetime:
    offset = timedelta(days=rng.randrange(4), microseconds=rng.choice([0, -1]))
    return datetime(2025, 3, 30) + offset


def _form(rng: Random, response_id: int) -> dict:
    return {
        "response_id": response_id,
        "site_id": rng.choice([7] * 5 + [-3, 10, 2**40, None, 1000 + response_id]),
        "submitted_at": _random_timestamp(rng),
        "age": rng.choice([*range(13, 20)] * 4 + [None, 160]),
        "gender": rng.choice(_EDGE_CASE_STRINGS),
        "daily_social_media_hours": rng.choice(
            [rng.expovariate(0.3)] * 20 + _MISSING_VALUES
        ),
        "platform_usage": rng.choice(["x", "y", "long " * 600, None]),
        "sleep_hours": rng.choice(
            [0.0, -0.0, 6.5, 7.0, 7.0, 7.1, 8.0] * 3 + _MISSING_VALUES
        ),
        "screen_time_before_sleep": rng.choice([0.1] * 9 + _MISSING_VALUES),
        "academic_performance": rng.choice(_MISSING_VALUES),
        "physical_activity": 1e6 + rng.randrange(8) / 4,
        "social_interaction_level": None,
        "stress_level": rng.choice([5] * 20 + [1, 10]),
        "anxiety_level": rng.choice([*range(1, 11), None]),
        "addiction_level": rng.choice([-1, 2]),
        "depression_label": rng.choice(_LABELS),
    }


def _make_submission(rng: Random, submission_id: int) -> dict:
    response = _form(rng, rng.choice([270, *rng.sample(range(250, 310), 2)]))
    return {
        **response,
        "submission_id": submission_id,
        "received_at": _random_timestamp(rng),
    }


def _outcome(rng: Random, outcome_id: int) -> dict:
    return {
        "outcome_id": outcome_id,
        "response_id": rng.randrange(260, 330),
        "recorded_at": _random_timestamp(rng),
        "depression_label": rng.choice(_LABELS),
    }


def _make_csv_lines(rng: Random) -> list[dict]:
    valid_values = {
        "bigint": [
            "0",
            "1",
            "0",
            "1",
            "1",
            "01",
            '"1"',
            "-0",
            "17",
            "9" * 15,
            "NA",
            '"null"',
        ],
        "double": ["1.5", "-2", '"0.25"', "3." + "1" * 30, "", "NaN", "n/a", '""'],
        "string": [
            "a",
            " b ",
            "none",
            "-",
            '"x,y"',
            '"say ""hi"""',
            '""""',
            "N/A",
            "None",
            "\\",
        ],
    }
    valid_values["string"].append('"' + '"",' * 4000 + '"')
    malformed_values = [
        '"',
        'a"b',
        '"a"b',
        "1,2",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "9" * 16,
        "٣",
        "1.0",
    ]
    header = ",".join(SURVEY_COLUMNS)
    first_line_by_path = {
        "survey.csv": header,
        "a/b/c/survey.csv": "\N{BYTE ORDER MARK}" + header,
        "\N{FULLWIDTH TILDE}/survey.csv": header.upper(),
        "\N{GRINNING FACE}/survey.csv": None,
        "a/old_survey.csv": header,
        "a/Survey.csv": header,
        "survey.csv/notes.txt": "notes",
    }
    lines = [{"file_path": "bare/survey.csv", "line_no": 1, "line_text": header}]
    for path, first_line in first_line_by_path.items():
        texts = [first_line, "", header, " ", "1,2,3"]
        for _ in range(60):
            dtypes = SURVEY_COLUMNS.values()
            value_pools = (
                malformed_values if rng.random() < 0.04 else valid_values[dtype]
                for dtype in dtypes
            )
            texts.append(",".join(map(rng.choice, value_pools)))
        numbered_lines = (
            (line_no, text)
            for line_no, text in enumerate(texts, start=1)
            if text is not None
        )
        lines += [
            {"file_path": path, "line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]
    lines.append(
        {"file_path": "one/survey.csv", "line_no": 7, "line_text": "1,2,3.5" + "," * 10}
    )
    return lines


def _make_model_terms(rng: Random) -> list[dict]:
    terms = [
        ("intercept", None),
        ("site_id", None),
        ("depression_label", None),
        ("age", None),
    ]
    terms += [("age", "16"), ("sleep_hours", None), ("daily_social_media_hours", None)]
    terms += [("gender", text) for text in [*_EDGE_CASE_STRINGS, "a"]] + [
        ("social_interaction_level", "low")
    ]
    return [
        {
            "term_id": 100 * stage_idx + term_idx,
            "stage": stage,
            "feature": feature,
            "category": category,
            "fill_value": rng.random(),
            "center": 16.0 if feature == "age" else rng.random(),
            "spread": rng.choice(
                [40.0, -50.0] if feature == "age" else [0.0, 2.0, -3.0]
            ),
            "weight": rng.uniform(-0.7, 0.7),
        }
        for stage_idx, stage in enumerate(["baseline", "retired", "Final"])
        for term_idx, (feature, category) in enumerate(terms)
    ]


def _make_predictions(rng: Random) -> list[dict]:
    score_fns = {
        "smooth": lambda label: rng.random() ** (1 if label == 1 else 3),
        "Smooth": lambda label: round(rng.random(), 1),
        "constant": lambda label: 0.5,
        "piled/up": lambda label: rng.choice(
            [-0.0, 0.0, 1.0, 1e-300, 1 - 1e-16, 1.5, *_MISSING_VALUES]
        ),
        "crowded": lambda label: 0.25 + rng.random() * 1e-9,
        "": lambda label: rng.random() if label == 0 else None,
        "only positives": lambda label: rng.random() if label == 1 else -1.0,
    }
    return [
        {
            "response_id": rng.choice([5, *rng.sample(range(320), 2)]),
            "model_name": model_name,
            "data_split": rng.choice(
                ["validation", "test", "test", "validation", "Test"]
            ),
            "fold": rng.choice([0, 1, 2, None]),
            "scored_at": _random_timestamp(rng),
            "score": score_fn(label),
            "depression_label": label,
        }
        for model_name, score_fn in score_fns.items()
        for label in rng.choices(_LABELS, k=120)
    ]


def _make_cv_result(rng: Random, run_id: int, position: int) -> dict:
    fold_values = [
        None,
        [],
        [0.1] * 3,
        [0.1, 0.2, 0.3],
        [0.3, 0.2, 0.1],
        [0.2],
        [0.7, 0.4],
    ]
    fold_values += [[0.9, rng.choice(_MISSING_VALUES)], [math.nan]]
    return {
        "run_id": run_id,
        "candidate_pos": position,
        "candidate": rng.choice(_CANDIDATES),
        "scoring": rng.choice(["f1", "recall"]),
        "imbalance_strategy": rng.choice(["smote", ""]),
        "per_fold": rng.choice(fold_values),
        "fit_seconds": rng.choice(fold_values),
        "finished_at": _random_timestamp(rng),
    }


def _trial_numbers(run_id: int) -> range:
    return range(3, 2**31, 2**25) if run_id == 0 else range(run_id % 3, 4 * run_id)


def _make_trial(rng: Random, run_id: int, trial_no: int) -> dict:
    return {
        "run_id": run_id,
        "trial_no": trial_no,
        "candidate": rng.choice(_CANDIDATES),
        "direction": rng.choice(["maximize", "minimize", "minimize", "MINIMIZE"]),
        "trial_state": rng.choice(
            ["complete"] * (run_id != 2) * 4 + ["failed", "running"]
        ),
        "objective": rng.choice(
            [0.1, 0.5, 0.5, 0.9, -2.0, rng.random(), *_MISSING_VALUES]
        ),
        "params": rng.choice([None, f'{{"n": {trial_no}}}']),
        "started_at": _random_timestamp(rng),
        "duration_s": rng.choice([0.1, 10.0, 60.0, *_MISSING_VALUES]),
    }


def _make_log_entry(rng: Random, entry_id: int) -> dict:
    names = [
        "cv_folds",
        "seed",
        "scoring",
        "logreg__f1_mean",
        "svm__f1_mean",
        "svm__fit_time_s",
    ]
    values = [
        None,
        "",
        "NaN",
        "0.5",
        "0.50",
        "-1",
        "1e9",
        " 7",
        "7\n",
        "5",
        "two\nlines",
    ]
    return {
        "entry_id": entry_id,
        "run_id": rng.choice([3, *rng.sample(range(30), 2)]),
        "run_name": rng.choice(["benchmark", "tune"]),
        "kind": rng.choice(["param", "metric", "metric", "tag", "Metric"]),
        "entry_name": rng.choice([*names, "tuned_f1", "tunedXf1", "Xmean"]),
        "entry_value": rng.choice(values),
        "logged_at": _random_timestamp(rng),
    }
