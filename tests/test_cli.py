import json
from pathlib import Path
from random import Random

import pytest

from rarecast.cli import main
from rarecast.settings import DEFAULTS, Settings, parse_config
from rarecast.sources.published import get_latest_version
from rarecast.wellbeing import WELLBEING

# A custom dataset whose column names need escaping or collide with operators' internal columns.
MACHINES_CONFIG = """
cv_folds = 2
n_trials = 2
candidates = ["logreg", "random_forest"]
fixed_params = { trees = 3, depth = 3 }

[dataset]
file_name = "machines [new].csv"
scatter_plots = { wear = ["value", "temp. °C"] }

[dataset.columns]
value = "double"
"temp. °C" = "bigint"
key = "string"
"a`b.c" = "string"
label = "bigint"

[roles]
key = "id"
target = "label"
numeric = ["value", "temp. °C"]
categorical = ["key", "a`b.c"]
"""


def get_published_path(spark, workspace, output, name):
    return f"{get_latest_version(spark, f'{workspace}/{output}')}/{name}"


def test_empty_config_returns_defaults():
    assert parse_config("") == (WELLBEING, DEFAULTS)


def test_options_override_config():
    dataset, settings = parse_config(
        MACHINES_CONFIG, cv_folds=4, roles={"categorical": []}
    )
    assert (settings.cv_folds, settings.n_trials, dataset.roles.categorical) == (
        4,
        2,
        [],
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"test_share": 1.0},
        {"validation_share": 0.0},
        {"cv_folds": 1},
        {"scoring": "accuracy"},
        {"imbalance_strategy": "undersample"},
        {"candidates": ["svm"]},
        {"n_trials": 0},
        {"timeout_seconds": 0.5},
        {"direction": "up"},
        {"fixed_params": {"branches": 3}},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


@pytest.mark.parametrize(
    "options",
    [
        ["--cv-folds", "1"],
        ["--numeric", "height"],
        ["--target", "age"],
        ["--config", "absent"],
    ],
)
def test_invalid_options_exit_before_any_stage_runs(options, tmp_path, workspace):
    with pytest.raises(SystemExit):
        main(["all", str(tmp_path), "--workspace", workspace, *options])
    assert not Path(workspace).exists()


def test_stages_run_individually_on_custom_dataset(spark, tmp_path, workspace):
    rng, lines = Random(0), ["header"]
    for _ in range(400):
        wear = rng.random()
        temperature = rng.randrange(40)
        failed = int(wear + temperature / 100 > 1.05)
        lines.append(
            f"{wear:.4f},{temperature},{rng.choice('AB')},{rng.choice('XY')},{failed}"
        )
    raw_dir = tmp_path / "raw"
    config_path = tmp_path / "machines.toml"
    raw_dir.mkdir()
    (raw_dir / "machines [new].csv").write_text("\n".join(lines))
    config_path.write_text(MACHINES_CONFIG, "utf-8")

    common_args = ["--workspace", workspace, "--config", str(config_path)]
    main(["ingest", str(raw_dir), *common_args])
    for stage in (
        "explore",
        "preprocess",
        "export",
        "train",
        "evaluate",
        "tune",
        "evaluate",
    ):
        main([stage, *common_args])
    main(
        ["score", get_published_path(spark, workspace, "splits", "test"), *common_args]
    )

    metrics = json.loads(
        Path(
            get_published_path(spark, workspace, "evaluation", "metrics.json")
        ).read_text()
    )
    assert metrics["stage"] == "final" and metrics["roc_auc"] > 0.9
    path = get_published_path(spark, workspace, "evaluation", "permutation_importance")
    importances = spark.read.parquet(path)
    assert importances.filter("place = 4").first().feature == "value"
    assert (
        spark.read.parquet(
            get_published_path(spark, workspace, "scores", "scores")
        ).count()
        == 80
    )


@pytest.mark.parametrize("without", ["--numeric", "--categorical"])
def test_runs_with_only_numeric_or_only_categorical_features(
    spark, small_dir, workspace, without
):
    common_args = [
        "--workspace",
        workspace,
        "--candidates",
        "logreg",
        "--cv-folds",
        "2",
        without,
    ]
    main(["split", f"{small_dir}/responses.parquet", *common_args])
    for stage in ("explore", "train", "evaluate"):
        main([stage, *common_args])
    assert Path(
        get_published_path(spark, workspace, "evaluation", "permutation_importance")
    ).exists()


def test_query_merge_and_stream_commands_write_output(spark, small_dir, workspace):
    main(["query", "target_balance", small_dir, "--workspace", workspace])
    main(["merge", small_dir, "--workspace", workspace])
    main(["stream", "lines", small_dir, "--workspace", workspace])
    paths = [
        get_published_path(
            spark, workspace, "queries/target_balance", "target_balance"
        ),
        get_published_path(spark, workspace, "responses", "responses"),
        f"{workspace}/streams/accepted/rows",
    ]
    assert not any(spark.read.parquet(path).isEmpty() for path in paths)
