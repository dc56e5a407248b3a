"""Toxicity detection using a sentence-level support vector machine (SVM) with a string kernel.

The kernel between two sentences is the sum of a subsequence kernel over all pairs of their words,
so a misspelt or padded insult stays similar to the original. It is approximated with Nyström
landmarks, which reduces a sentence's margin to a sum over its words. A document of any length is
scored from its highest sentence margin and the next highest margins. The weight of the latter is
learned from the labels, so an often harmless word can count only alongside other toxic evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.batches import WordCache, unique_with_counts, map_texts, concat_ranges
from rarecast.llm.columns import named, text_or_empty, unique_column_name
from rarecast.llm.sampling import collect_training_sample
from rarecast.llm.sentences import Sentences
from rarecast.llm.string_kernel import LandmarkIndex, SubsequenceKernel

DEFAULT_TOXICITY_THRESHOLD = 0.3

_BYTES_PER_STEP = 2**22
_STEM_LENGTH = 5
_CLEAN_PRIOR = 2
_ATTRIBUTION_ROUNDS = 2
_CONFIDENT_ATTRIBUTION = 1.5
_WITNESS_SCORE_RATIO = 0.3
_NEGATIVE_MINING_ROUNDS = 2
_SENTENCES_PER_STEP = 512
_NEWTON_STEPS = 30
_TOXIC_MARGIN = 2.0
_TOP_K_SENTENCES = 3

# An uninformative feature reduces the log loss by this much in about 1 in 200 samples.
_MIN_LOG_LOSS_GAIN = 4.0


@dataclass(frozen=True)
class SvmSettings:
    """Training settings. ``max_sentences`` caps toxic sentences and each round of clean ones."""

    max_training_bytes: int = 10 * 2**20
    max_sentences: int = 2000
    n_landmarks: int = 320
    cost: float = 5.0
    disguise_cost: float = 15.0
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 42


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """SVM ``coefficients`` and the linear calibration from a text's margin features to log-odds."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    slopes: np.ndarray
    intercept: float

    def word_values(self, words: pa.Array) -> pa.Array:
        """Return word scores rounded to fixed point, so sums do not depend on batch word order."""
        return pa.array(
            np.rint(self.landmarks.combine(words, self.coefficients) * 2**30) / 2**30
        )

    def chances(self, sentences: Sentences, word_scores: pa.Array) -> np.ndarray:
        margin_features = _compute_margin_features(sentences, word_scores.to_numpy())
        return _sigmoid((margin_features * self.slopes).sum(axis=1) + self.intercept)


def fit_toxicity(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    settings: SvmSettings = SvmSettings(),
) -> ToxicityModel:
    """Fit a model on a sample of sentences or whole documents labelled 0 (clean) or 1 (toxic).

    Other labels are ignored and rows are deduplicated. Unless both labels occur on texts that
    contain words, the result is a constant model that scores every text near 0.
    """
    label = named(label_col).try_cast("int").alias("label")
    valid_df = labelled_df.select(named(text_col).alias("text"), label).filter(
        "label IN (0, 1)"
    )
    sample = collect_training_sample(
        valid_df, "text", "label", settings.max_training_bytes
    )
    texts = pa.array(sample["text"].to_pylist(), pa.string())
    return fit_from_examples(texts, sample["label"].to_numpy() == 1, settings)


def with_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a column with the probability that each text is toxic.

    Null texts and texts without words get the model's lowest score. Identical texts get identical
    scores, and an empty input returns an empty DataFrame.
    """
    word_cache = WordCache(documents.sparkSession, model.word_values)

    def score_texts(texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        return pa.array(model.chances(sentences, word_cache(sentences.words)))

    scores = map_texts(text_or_empty(text_col), score_texts, "double", _BYTES_PER_STEP)
    return documents.withColumn(score_col, scores)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all input columns."""
    score_col = unique_column_name(documents, "score")
    scored_df = with_toxicity(documents, model, text_col, score_col)
    return scored_df.filter(F.col(score_col) < threshold).drop(score_col)


def fit_from_examples(
    texts: pa.Array, is_toxic: np.ndarray, settings: SvmSettings = SvmSettings()
) -> ToxicityModel:
    """Derive sentence labels, fit the SVM on them, and calibrate it on the whole texts.

    All sentences of a clean text are negatives, and are added in rounds of hard negative mining.
    The sentences with the highest-scoring words of a toxic text are positives. These are augmented
    with confidently toxic words with a character inserted, which keeps the margin wide enough to
    catch such obfuscations.
    """
    sentences = Sentences.of(texts)
    in_toxic_text = is_toxic[sentences.text_no]
    if not 0 < in_toxic_text[sentences.sentence_no].sum() < len(sentences.sentence_no):
        return ToxicityModel(
            LandmarkIndex(settings.kernel, texts[:0]), np.empty(0), np.zeros(2), -20.0
        )
    rng = np.random.default_rng(settings.seed)
    attribution_rate, attribution = _compute_word_attribution(sentences, is_toxic)
    landmarks, word_scores = _choose_landmarks(
        sentences, in_toxic_text, attribution, settings
    )
    whitening = landmarks.whitening()

    confidence = _compute_sentence_confidence(
        sentences, in_toxic_text, attribution_rate
    )
    toxic_idx = rng.permutation(np.flatnonzero(confidence))[: settings.max_sentences]
    toxic_words = sentences.words.take(
        _select_top_attributed(attribution, settings, _CONFIDENT_ATTRIBUTION)
    )
    obfuscations = _generate_obfuscations(toxic_words, rng)
    similarities = _features(sentences, toxic_idx, landmarks)
    features = (
        np.vstack([*landmarks.similarities(obfuscations), similarities]) @ whitening
    )
    costs = np.append(
        [settings.disguise_cost] * len(obfuscations),
        settings.cost * confidence[toxic_idx],
    )
    n_toxic = len(features)
    clean_idx = np.flatnonzero(~in_toxic_text)
    for _ in range(_NEGATIVE_MINING_ROUNDS):
        hardest_first = clean_idx[
            np.argsort(-sentences.sums(word_scores)[clean_idx], kind="stable")
        ]
        hard_negatives, clean_idx = np.split(hardest_first, [settings.max_sentences])
        features = np.vstack(
            [features, _features(sentences, hard_negatives, landmarks) @ whitening]
        )
        costs = np.append(costs, np.full(len(hard_negatives), settings.cost))
        labels = np.where(np.arange(len(features)) < n_toxic, 1, -1)
        coefficients = whitening @ _fit_svm(features, labels, costs)
        word_scores = landmarks.combine(sentences.words, coefficients)

    slopes, intercept = _fit_calibration(
        _compute_margin_features(sentences, word_scores), is_toxic
    )
    return ToxicityModel(landmarks, coefficients, slopes, intercept)


def _compute_margin_features(
    sentences: Sentences, word_scores: np.ndarray
) -> np.ndarray:
    """Return each text's maximum sentence margin and the excess of its top-k sum over that value.

    Both are capped: blatant insults lie far beyond the margin and would otherwise push the
    threshold above the obfuscated ones.
    """
    margins = sentences.sums(word_scores)
    max_margin = np.minimum(sentences.greatest_per_text(margins), _TOXIC_MARGIN)
    excess_margin = sentences.sum_of_greatest(margins, _TOP_K_SENTENCES) - max_margin
    return np.column_stack([max_margin, np.minimum(excess_margin, _TOXIC_MARGIN)])


def _compute_word_attribution(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's attribution rate (per text containing it) and its total attribution.

    A word starts with a high rate if it, or its stem, occurs mostly in toxic texts. In each round,
    every toxic text distributes one unit of attribution among its words in proportion to their
    rates. Words that only co-occur with an insult quickly approach zero, even if the text has many
    duplicates.
    """
    pairs, _ = unique_with_counts(
        sentences.text_no[sentences.sentence_no] << 32 | sentences.word_no
    )
    text_idx = pairs >> 32
    word_idx = pairs & (2**32 - 1)
    n_words = len(sentences.words)
    stems = pc.utf8_slice_codeunits(sentences.words, 0, _STEM_LENGTH)
    stem_idx = stems.dictionary_encode().indices.to_numpy()
    word_fraction = _compute_toxic_fraction(word_idx, is_toxic[text_idx])
    stem_fraction = _compute_toxic_fraction(stem_idx[word_idx], is_toxic[text_idx])
    attribution_rate = (
        word_fraction**2 * np.maximum(word_fraction, stem_fraction[stem_idx]) ** 6
    )
    smoothed_doc_freq = np.bincount(word_idx) + _CLEAN_PRIOR
    text_idx, word_idx = text_idx[is_toxic[text_idx]], word_idx[is_toxic[text_idx]]
    for _ in range(_ATTRIBUTION_ROUNDS):
        weights = attribution_rate[word_idx]
        attribution = np.bincount(
            word_idx, weights / np.bincount(text_idx, weights)[text_idx], n_words
        )
        attribution_rate = attribution / smoothed_doc_freq
    return attribution_rate, attribution


def _compute_toxic_fraction(term_idx: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return the smoothed fraction of each term's occurrences that are in toxic texts."""
    return np.bincount(term_idx, is_toxic) / (np.bincount(term_idx) + _CLEAN_PRIOR)


def _select_top_attributed(
    attribution: np.ndarray, settings: SvmSettings, threshold: float
) -> np.ndarray:
    top_idx = np.argsort(-attribution, kind="stable")[: settings.n_landmarks // 2]
    return top_idx[attribution[top_idx] > threshold]


def _generate_obfuscations(toxic_words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Return one variant of each word per interior position, with a random digit inserted there."""
    variants = [
        f"{word[:position]}{rng.integers(10)}{word[position:]}"
        for word in toxic_words.to_pylist()
        for position in range(1, len(word))
    ]
    return pa.array(variants, toxic_words.type)


def _compute_sentence_confidence(
    sentences: Sentences, in_toxic_text: np.ndarray, attribution_rate: np.ndarray
) -> np.ndarray:
    """Return the confidence, from 0 to 1, that each sentence is toxic.

    A sentence in a toxic text has nonzero confidence if its maximum word attribution rate is close
    enough to that of the whole text. It has full confidence if that rate reaches the median of the
    toxic texts' maxima. This limits the influence of mislabelled texts.
    """
    sentence_max = np.zeros(len(sentences))
    np.maximum.at(
        sentence_max, sentences.sentence_no, attribution_rate[sentences.word_no]
    )
    sentence_max *= in_toxic_text
    text_max = sentences.greatest_per_text(sentence_max)
    is_witness = sentence_max > _WITNESS_SCORE_RATIO * text_max[sentences.text_no]
    return (
        is_witness
        * np.minimum(sentence_max / np.median(text_max[text_max > 0]), 1) ** 2
    )


def _choose_landmarks(
    sentences: Sentences,
    in_toxic_text: np.ndarray,
    attribution: np.ndarray,
    settings: SvmSettings,
) -> tuple[LandmarkIndex, np.ndarray]:
    """Select the top attributed words and the clean words most similar to them as landmarks.

    Also return every word's similarity to the top attributed words.
    """
    toxic_idx = _select_top_attributed(attribution, settings, 0.0)
    toxic_landmarks = LandmarkIndex(settings.kernel, sentences.words.take(toxic_idx))
    similarity = toxic_landmarks.combine(
        sentences.words, np.minimum(attribution[toxic_idx], 1)
    )
    clean_idx, _ = unique_with_counts(
        sentences.word_no[~in_toxic_text[sentences.sentence_no]]
    )
    similar_idx = clean_idx[
        np.argsort(-similarity[clean_idx], kind="stable")[
            : settings.n_landmarks - len(toxic_idx)
        ]
    ]
    return (
        LandmarkIndex(
            settings.kernel, sentences.words.take(np.union1d(toxic_idx, similar_idx))
        ),
        similarity,
    )


def _features(
    sentences: Sentences, sentence_idx: np.ndarray, landmarks: LandmarkIndex
) -> np.ndarray:
    """Compute the kernel matrix between the selected sentences and the landmarks."""
    features = np.zeros((len(sentence_idx), len(landmarks.words)))
    for offset in range(0, len(sentence_idx), _SENTENCES_PER_STEP):
        batch = sentence_idx[offset : offset + _SENTENCES_PER_STEP]
        starts, ends = (
            np.searchsorted(sentences.sentence_no, batch, side)
            for side in ("left", "right")
        )
        word_idx = sentences.word_no[concat_ranges(starts, ends - starts)]
        unique_idx, inverse = np.unique(word_idx, return_inverse=True)
        similarities = np.vstack(
            list(landmarks.similarities(sentences.words.take(unique_idx)))
        )
        for row, word_positions in zip(
            features[offset:], np.split(inverse, np.cumsum(ends - starts)[:-1])
        ):
            row[:] = similarities[word_positions].sum(axis=0)
    return features


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss by Newton steps on the current support vectors.

    The bias is fixed at -1, which puts a sentence of unknown words on the clean margin.
    """
    weights = np.zeros(features.shape[1])
    ridge = np.eye(features.shape[1]) / 2
    support_mask = np.ones(len(labels), bool)
    for _ in range(_NEWTON_STEPS):
        support_vectors = features[support_mask]
        weighted = support_vectors.T * costs[support_mask]
        weights = np.linalg.solve(
            weighted @ support_vectors + ridge, weighted @ (labels[support_mask] + 1)
        )
        support_mask, previous_mask = (
            labels * (features @ weights - 1) < 1,
            support_mask,
        )
        if np.array_equal(support_mask, previous_mask):
            break
    return weights


def _fit_calibration(
    margin_features: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the slopes and intercept that map margin features to log-odds.

    By default only the maximum margin is used, so one obfuscated insult is enough to flag a text.
    The excess margin is used only if it clearly improves the log loss. Such fits must have
    non-negative slopes, so that an additional insult never lowers the score.
    """
    best_params, best_loss = _fit_platt_scaling(margin_features * [1, 0], is_toxic)
    best_loss -= _MIN_LOG_LOSS_GAIN
    for feature_mask in ([1, 1], [0, 1]):
        params, loss = _fit_platt_scaling(margin_features * feature_mask, is_toxic)
        if params[:-1].min() >= 0 and loss < best_loss:
            best_params, best_loss = params, loss
    return best_params[:-1], float(best_params[-1])


def _fit_platt_scaling(
    margin_features: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit Platt's soft targets and return the parameters (intercept last) and the log loss."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([margin_features, np.ones(len(margin_features))])
    params = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(inputs @ params)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(len(params))
        params += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    log_odds = inputs @ params
    return params, float((np.logaddexp(0, log_odds) - targets * log_odds).sum())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
