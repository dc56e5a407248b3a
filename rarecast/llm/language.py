"""Language identification using a sparse, calibrated linear model over character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm import ngrams
from rarecast.llm.batches import map_texts
from rarecast.llm.columns import named, text_or_empty, unique_column_name
from rarecast.llm.ftrl import FtrlProximal, fit_temperature, softmax
from rarecast.llm.sampling import collect_training_sample

UNDETERMINED = "und"

_CALIBRATION_STRIDE = 5
_EXCERPT_CHARS = (24, 96)


@dataclass(frozen=True, eq=False)
class LanguageIdModel:
    """A linear language classifier over hashed n-gram buckets.

    ``weights`` has one row per bucket with a nonzero weight, plus a final row of zeros shared by
    all other buckets. ``rows`` maps each bucket to its row in ``weights``.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        starts, buckets, values = ngrams.tf_idf(texts, self.idf)
        terms = self.weights.take(self.rows.take(buckets), axis=0).T * values
        return (
            np.add.reduceat(terms, starts, axis=1).T.astype(np.float64)
            / self.temperature
        )

    def identify(self, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        if self.languages:
            for text_idx, probs in enumerate(softmax(self.logits(texts))):
                if any(map(str.isalpha, texts[text_idx])):
                    predictions[text_idx] = self.languages[probs.argmax()], probs.max()
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )


def fit_language_id(
    documents: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_training_bytes: int = 4 * 2**20,
    learner: FtrlProximal = FtrlProximal(),
) -> LanguageIdModel:
    """Train a language identification model on the labelled rows.

    Document frequencies are computed over all labelled rows. Weights are fitted on a sample of
    distinct, untruncated texts totalling at most ``max_training_bytes``, a budget split equally
    across languages. If the sample is empty, the model predicts ``und`` for every text.
    """
    label = named(label_col).cast("string").alias("label")
    labelled = documents.select(text_or_empty(text_col).alias("text"), label).dropna()
    idf = ngrams.compute_idf(labelled.select("text"))
    sample = collect_training_sample(labelled, "text", "label", max_training_bytes)
    return _fit_and_calibrate(
        sample["text"].to_pylist(), sample["label"].to_pylist(), idf, learner
    )


def with_language(
    documents: DataFrame,
    model: LanguageIdModel,
    text_col: str = "text",
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the most likely language of each full text and its calibrated probability.

    Null texts and texts without letters get ``und`` with score 0. Ties are broken alphabetically.
    Identical texts get identical results, and empty input gives an empty result.
    """
    schema = "struct<language: string, score: double>"
    prediction = map_texts(
        text_or_empty(text_col), model.identify, schema, ngrams.BYTES_PER_STEP
    )
    return documents.withColumns(
        {language_col: prediction.language, score_col: prediction.score}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageIdModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    language_col, score_col = (
        unique_column_name(documents, name) for name in ("language", "score")
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    predictions = with_language(documents, model, text_col, language_col, score_col)
    is_match = F.col(language_col).isin(sorted(allowed_languages)) & (
        F.col(score_col) >= min_score
    )
    return predictions.filter(is_match).drop(language_col, score_col)


def _fit_and_calibrate(
    texts: Sequence[str], labels: Sequence[str], idf: np.ndarray, learner: FtrlProximal
) -> LanguageIdModel:
    """Fit on 80% of each language's texts and calibrate on the held-out 20%."""
    languages = tuple(sorted(set(labels)))
    rng = np.random.default_rng(learner.seed)
    examples, held_out, is_used = [], [], np.zeros(ngrams.N_BUCKETS, bool)
    for class_idx, language in enumerate(languages):
        language_texts = (
            text for text, label in zip(texts, labels) if label == language
        )
        for text_idx, text in enumerate(language_texts, start=1):
            variants = [text, *_sample_excerpts(text, rng)]
            if text_idx % _CALIBRATION_STRIDE == 0:
                held_out += [(variant, class_idx) for variant in variants]
                continue
            for _, buckets, values in (
                ngrams.tf_idf([variant], idf) for variant in variants
            ):
                examples.append((buckets, values, class_idx))
                is_used[buckets] = True
    used_buckets = np.flatnonzero(is_used)
    bucket_to_feature = np.cumsum(is_used) - 1
    examples = [(bucket_to_feature[buckets], *rest) for buckets, *rest in examples]
    weights = learner.fit(examples, (len(used_buckets), len(languages)))

    is_nonzero = weights.any(axis=1)
    bucket_to_row = np.full(ngrams.N_BUCKETS, -1, np.int32)
    bucket_to_row[used_buckets[is_nonzero]] = np.arange(is_nonzero.sum())
    model = LanguageIdModel(
        languages, idf, bucket_to_row, np.pad(weights[is_nonzero], ((0, 1), (0, 0)))
    )
    if not held_out:
        return model
    held_out_texts, class_indices = zip(*held_out)
    temperature = fit_temperature(model.logits(held_out_texts), np.array(class_indices))
    return replace(model, temperature=temperature)


def _sample_excerpts(text: str, rng: np.random.Generator) -> Iterator[str]:
    """Yield short random excerpts as data augmentation, so the model also handles short texts."""
    for length in _EXCERPT_CHARS:
        if len(text) > length:
            start = rng.integers(len(text) - length)
            yield text[start : start + length]
