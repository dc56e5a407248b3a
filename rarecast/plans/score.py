"""Batch scoring: use a saved model to predict a probability and class for every row of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.confusion import DEFAULT_THRESHOLD, predicted_class
from rarecast.functions.values import named
from rarecast.sources.models import SavedModel
from rarecast.sources.published import publish_table


def score_table(
    df: DataFrame,
    saved_model: SavedModel,
    workspace: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Publish the scores under ``scores`` and return them. Scoring requires no shuffle."""
    scores_df = saved_model.model.score(df).select(
        saved_model.model.roles.key,
        F.lit(saved_model.stage).alias("stage"),
        "score",
        *named(predicted=predicted_class(threshold)),
    )
    return publish_table(scores_df, f"{workspace}/scores", "scores")
