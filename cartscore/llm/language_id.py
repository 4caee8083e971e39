"""Compression-based language identification: predict the language with the shortest code length."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartscore.llm.context_trees import (
    ByteModel,
    compute_code_lengths,
    build_context_trees,
    texts_counted,
)
from cartscore.llm.frames import sanitise_text, with_kernel_columns

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language prediction by partial matching (PPM) models and their training text counts."""

    languages: list[str]
    models: list[ByteModel]
    text_counts: list[int]
    order: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability and the code length in bits."""
        # A uniform model represents all unknown languages, with the prior of one training text.
        bits = compute_code_lengths(texts, [*self.models, ByteModel()], self.order)
        log_scores = np.array([*map(math.log2, self.text_counts), 0.0]) - bits
        odds = np.exp2(log_scores - log_scores.max(axis=1, keepdims=True))
        rows = np.arange(len(texts))
        unknown_index = len(self.languages)
        best = np.full(len(texts), unknown_index)
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best[has_letters] = log_scores[has_letters, :unknown_index].argmax(axis=1)
        scores = np.where(
            best == unknown_index, 0.0, odds[rows, best] / odds.sum(axis=1)
        )
        return (
            np.array([*self.languages, UNDETERMINED], object)[best],
            scores,
            bits[rows, best],
        )


def fit_language_models(
    documents_df: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    text: str = "text",
    language: str = "lang",
) -> LanguageModels:
    """Fit one model per language on all labelled documents, with contexts of up to `order` bytes.

    The models store at most `max_ngrams` n-grams in total, each up to 32 bytes when broadcast.
    Rows with a null language are skipped, null text is treated as empty, and rows are not
    deduplicated.
    """
    trees = build_context_trees(documents_df, language, text, order, max_ngrams)
    models = [ByteModel.partial_matching(tree) for tree in trees.values()]
    return LanguageModels(
        list(trees), models, [*map(texts_counted, trees.values())], order
    )


def identify_languages(
    documents_df: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and the full text's code length `code_bits`.

    Text that no model compresses, such as text in an unseen script, scores near 0. The result is
    `und` with score 0 if the text is null or has no letters, or if no languages were fitted. Ties
    go to the language that sorts first. All rows are kept, and existing columns with these names
    are overwritten.
    """
    schema = "lang_pred string, score double, code_bits double"
    return with_kernel_columns(
        documents_df, sanitise_text(text), models.predict, schema
    )
