"""Rule-based URL filtering, with a fallback classifier trained on the rule-labelled URLs."""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from cartscore.llm.context_trees import (
    ByteModel,
    compute_code_lengths,
    build_context_trees,
)
from cartscore.llm.frames import sanitise_text, with_kernel_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Margin histogram bin width, in bits. Symbols cost under 500 bits, which bounds the number of bins.
_MARGIN_STEP = 1 / 256


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, restricted to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"A rule needs a host, and the verdict {ALLOW} or {BLOCK}."
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Markov models of allowed and blocked URLs, with a linear calibration from margin to log odds."""

    accepted: ByteModel
    rejected: ByteModel
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    def judge(self, urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each URL's margin (bits per symbol saved by `accepted`) and allow probability."""
        bits = compute_code_lengths(urls, [self.accepted, self.rejected], self.order)
        margins = (bits[:, 1] - bits[:, 0]) / (pc.binary_length(urls).to_numpy() + 1)
        return margins, _sigmoid(self.slope * margins + self.intercept)


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` with its `verdict` (null if none match).

    The host is parsed after the first `://` and ASCII-lowercased. URLs that are null or lack `://`
    get an empty host and path. Block rules take precedence among rules of equal length.
    """
    host, path = (
        regexp_extract(sanitise_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule_name = verdict = lit(None).cast("string")
    for rule in sorted(
        rules, key=lambda rule: (len(str(rule)), rule.verdict, str(rule))
    ):
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match = in_domain & col("path").startswith(rule.path)
        rule_name = when(is_match, str(rule)).otherwise(rule_name)
        verdict = when(is_match, rule.verdict).otherwise(verdict)
    parsed_df = pages.withColumns({"host": lowercase_host, "path": path})
    return parsed_df.withColumns({"rule": rule_name, "verdict": verdict})


def fit_url_model(
    examples: DataFrame,
    order: int = 5,
    max_ngrams: int = 1_000_000,
    url: str = "url",
    verdict_col: str = "verdict",
) -> UrlModel:
    """Fit a URL classifier on all rows labelled allow or block, without deduplicating them.

    80% of the URLs train the two models, which hold at most `max_ngrams` n-grams in total. The other
    20% are held out to calibrate the margin, which would be overconfident on training URLs.
    With no examples, every URL gets a probability of 0.5.
    """
    labelled_df = examples.select(
        sanitise_text(url).alias("url"), col(verdict_col).alias("verdict")
    )
    labelled_df = labelled_df.filter(col("verdict").isin(ALLOW, BLOCK))
    is_holdout = pmod(xxhash64("url"), lit(5)) == 0
    trees = build_context_trees(
        labelled_df.filter(~is_holdout), "verdict", "url", order, max_ngrams
    )
    accepted, rejected = (
        ByteModel.interpolated(trees.get(label, [])) for label in (ALLOW, BLOCK)
    )
    model = UrlModel(accepted, rejected, order)
    histogram = (
        score_urls(labelled_df.filter(is_holdout), model)
        .groupBy((F.round(col("margin") / _MARGIN_STEP) * _MARGIN_STEP).alias("margin"))
        .agg(
            *(
                count_if(col("verdict") == label).alias(label)
                for label in (ALLOW, BLOCK)
            )
        )
        .toArrow()
        .sort_by("margin")
    )
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy() for column in histogram.columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_urls(pages: DataFrame, model: UrlModel, url: str = "url") -> DataFrame:
    """Add `margin` and `allow_probability` for each full URL; a null URL is scored as empty."""
    schema = "margin double, allow_probability double"
    return with_kernel_columns(pages, sanitise_text(url), model.judge, schema)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Assign each page a `verdict` from its matching rule, falling back to the model's prediction.

    Unmatched pages are allowed if their allow probability is at least `min_probability`. By default
    the model is fitted on the pages that match a rule. Adds the columns of `apply_rules` and
    `score_urls`, overwriting any with the same name. All rows are kept, including duplicates.
    """
    labelled_df = apply_rules(pages, rules, url)
    scored_df = score_urls(
        labelled_df, model or fit_url_model(labelled_df, url=url), url
    )
    prediction = when(col("allow_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    return scored_df.withColumn("verdict", coalesce("verdict", prediction))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(
    margins: np.ndarray, n_allowed: np.ndarray, n_blocked: np.ndarray
) -> list[float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep them finite on separable data."""
    targets = n_allowed * (1 - 1 / (n_allowed.sum() + 2)) + n_blocked / (
        n_blocked.sum() + 2
    )
    counts = n_allowed + n_blocked
    features = np.stack([margins, np.ones(len(margins))], axis=1)

    def loss(coefs: np.ndarray) -> float:
        return counts @ np.logaddexp(0, features @ coefs) - targets @ (features @ coefs)

    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (targets - counts * probs)
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return coefs.tolist()
