"""Language identification with a byte-level CNN trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.llm.batches import with_text_annotations, valid_utf8_text
from heatwise.llm.byte_cnn import Network, Windows, train_network
from heatwise.llm.frames import settle
from heatwise.operators.joins import lookup_join

UNDETERMINED = "und"
MIN_SCORE = 0.4
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The first two bound the sample, which is the only data collected to the driver.

    Attributes:
        max_documents: Maximum number of labelled training documents, roughly balanced across languages.
        excerpt_chars: Number of characters taken from each document, at a hash-derived offset.
        filters_per_width: Controls network size. Increase it, along with the other settings, for many languages.
        n_steps: Number of gradient descent steps.
        seed: Random seed. The same seed and input produce the same model on any cluster.
    """

    max_documents: int = 4000
    excerpt_chars: int = 1024
    filters_per_width: int = 16
    n_steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the trained classifier. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: Network | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its probability, a length-weighted mean over all windows."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows = Windows.of(texts)
        weighted_probs = (
            self.network.probabilities(windows.data) * windows.weight[:, None]
        )
        totals = np.stack(
            [
                np.bincount(windows.owner, column, len(texts))
                for column in weighted_probs.T
            ],
            axis=1,
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        languages = np.where(
            has_letter, np.take(self.languages, totals.argmax(axis=1)), UNDETERMINED
        )
        return languages, np.divide(
            totals.max(axis=1),
            totals.sum(axis=1),
            np.zeros(len(texts)),
            where=has_letter,
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang`` only, skipping rows with a null language or no letters."""
    sample = (
        _sample(docs, config)
        .toArrow()
        .sort_by([("lot", "ascending"), ("lang", "ascending")])
    )
    if sample.num_rows == 0:
        return LanguageModel()
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = Windows.of(sample["text"].combine_chunks())
    hyperparams = (config.filters_per_width, config.n_steps, config.seed)
    return LanguageModel(
        tuple(languages),
        train_network(windows.data, classes[windows.owner], *hyperparams),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), using only the full text and without a shuffle.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model is untrained.
    Ties go to the language that sorts first. Rows are classified independently, and other columns pass through.
    """
    return with_text_annotations(docs, model.predict, "lang_pred string, score double")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows classified as a known language with a score of at least ``min_score``. Rows are unchanged.

    If the model is untrained, only rows whose text has no letters are dropped.
    """
    if model.network is None:
        return docs.filter(valid_utf8_text().rlike(_LETTER))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _sample(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample excerpts from up to ``max_documents`` distinct texts. Selecting by hash avoids shuffling full texts."""
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    text_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(config.seed)), 1)
    hashed = labelled.filter(F.col("text").rlike(_LETTER)).withColumn("lot", text_hash)
    distinct = settle(hashed.select("lang", "lot").distinct())
    with_counts = lookup_join(
        distinct, distinct.groupBy("lang").count(), ["lang"], spread_by=["lot"]
    )
    # Scaling a uniform hash by the language's document count interleaves languages evenly until one is exhausted.
    sampled = with_counts.orderBy(
        F.col("lot").cast("double") * F.col("count"), "lang"
    ).limit(config.max_documents)
    start = 1 + F.col("lot") % F.greatest(
        F.length("text") - config.excerpt_chars + 1, F.lit(1)
    )
    excerpt = F.substring(valid_utf8_text(), start.cast("int"), config.excerpt_chars)
    return (
        hashed.join(F.broadcast(sampled), ["lang", "lot"])
        .groupBy("lang", "lot")
        .agg(F.min(excerpt).alias("text"))
    )
