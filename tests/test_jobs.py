import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from rarecast.operators.curves import usable_scores
from rarecast.operators.trials import select_best_trials
from rarecast.plans.preprocess import load_encoder, preprocess
from rarecast.plans.records import write_model_cards
from rarecast.settings import Settings
from rarecast.sources.published import get_latest_version, publishing
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES
from tests.brute_force import column, labelled, collect_records, roc_auc

# Small ensembles and tuning budgets: these tests check job outputs, not model quality.
FAST_SETTINGS = Settings(cv_folds=2, n_trials=2, fixed_params={"trees": 3})


def get_published_dir(spark, workspace, output_name):
    return Path(get_latest_version(spark, f"{workspace}/{output_name}"))


def read_published_json(spark, workspace, output_name, filename):
    return json.loads(
        (get_published_dir(spark, workspace, output_name) / filename).read_text("utf-8")
    )


def test_failed_run_keeps_previous_published_version(spark, workspace):
    with publishing(spark, workspace) as first_version:
        pass
    with pytest.raises(ZeroDivisionError), publishing(
        spark, workspace
    ) as failed_version:
        spark.range(3).write.parquet(f"{failed_version}/rows")
        raise ZeroDivisionError
    assert not Path(failed_version).exists()
    with pytest.raises(KeyboardInterrupt), publishing(spark, workspace):
        raise KeyboardInterrupt
    assert get_latest_version(spark, workspace) == first_version
    with publishing(spark, workspace) as second_version:
        assert get_latest_version(spark, workspace) == first_version
    assert get_latest_version(spark, workspace) == second_version


def test_saved_feature_names_match_feature_matrix(spark, responses, holdout, workspace):
    matrix = column(
        collect_records(preprocess(responses, holdout, workspace, ROLES)), "features"
    )
    feature_names = load_encoder(spark, workspace).names
    assert matrix.shape == (holdout.count(), len(feature_names))
    assert np.isfinite(matrix).all()
    assert feature_names[:9] == list(ROLES.numeric)


def test_preprocess_rejects_missing_feature_column(responses, holdout, workspace):
    for input_dfs in [
        (responses.drop("age"), holdout),
        (responses, holdout.drop("age")),
    ]:
        with pytest.raises(ValueError, match="age"):
            preprocess(*input_dfs, workspace, ROLES)


def test_writes_one_model_card_per_logged_model(spark, awkward_dir, workspace):
    scored_df = usable_scores(
        read_table(spark, awkward_dir, "predictions"), ROLES.target
    )
    summaries = write_model_cards(scored_df, workspace).collect()
    card_paths = list(
        get_published_dir(spark, workspace, "model_cards").glob("cards/*/*.txt")
    )
    assert (
        len({path.parent.name.lower() for path in card_paths})
        == len(card_paths)
        == len(summaries)
    )
    cards_by_title = dict(path.read_text("utf-8").split("\n", 1) for path in card_paths)
    for row in summaries:
        card = cards_by_title[f"# Model card: {row.model_name}"]
        assert f"Scored rows: {row.n_rows}" in card and f"F1: {row.f1:.4f}" in card
        assert "chosen on the test rows" in card and "| weighted avg |" in card
