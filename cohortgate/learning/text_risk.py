"""Re-identification risk scores for free-text comments, trained on manually reviewed comments.

A single identifying detail makes a comment risky, regardless of the surrounding text. The model
therefore stores the flagged rate of each term and scores a comment by its highest-risk term.
Training is count-based: it takes one shuffle, is deterministic and yields an interpretable table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.operators.joins import measured, aggregate_by_key

# Each term's rate is smoothed towards the overall flagged rate by this many pseudo-observations.
PRIOR_WEIGHT = 4
# Scores are rounded to this many decimals, which also bounds the number of distinct scores.
SCORE_DECIMALS = 4


def _extract_terms(comments_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Extract each comment's distinct unigrams and bigrams, masking digits and capitalised words.

    Masking lets the model generalise to unseen names and numbers, and keeps it from storing any.
    """
    masked_text = F.regexp_replace(
        F.regexp_replace("comments", "[0-8]", "9"), r"\p{Lu}\p{Ll}+", "Name"
    )
    tokens = F.regexp_extract_all(masked_text, F.lit(r"\p{L}+|9+(?:[-/]9+)*+|\S"), 0)
    bigrams_expr = (
        "transform(words, (word, n) -> word || ' ' || coalesce(get(words, n + 1), ''))"
    )
    return comments_df.select(*keep_columns, tokens.alias("words")).selectExpr(
        *keep_columns, f"explode(array_distinct(concat(words, {bigrams_expr}))) AS term"
    )


def learn_term_risks(labelled_df: DataFrame) -> DataFrame:
    """Compute counts and ``risk`` per ``term`` from ``comments`` and ``comment_flagged``."""
    comment_counts_df = labelled_df.groupBy("comments").agg(
        F.count("comment_flagged").alias("n_read"),
        F.count_if("comment_flagged").alias("n_flagged"),
    )
    n_reviewed, n_flagged = labelled_df.selectExpr(
        "count(comment_flagged)", "count_if(comment_flagged)"
    ).first()
    prior_count = PRIOR_WEIGHT * (n_flagged + 1) / (n_reviewed + 2)
    return (
        _extract_terms(comment_counts_df.filter("n_read > 0"), "n_read", "n_flagged")
        .groupBy("term")
        .agg(F.sum("n_read").alias("n_read"), F.sum("n_flagged").alias("n_flagged"))
        .withColumn(
            "risk",
            (F.col("n_flagged") + prior_count) / (F.col("n_read") + PRIOR_WEIGHT),
        )
    )


def score_comments(df: DataFrame, term_risks_df: DataFrame) -> DataFrame:
    """Add a ``score`` from 0 to 1. Each distinct comment is scored once, over its whole text."""
    hashed_df = df.withColumn("digest", F.unhex(F.sha2("comments", 256)))
    terms_df = _extract_terms(
        hashed_df.select("digest", "comments").distinct(), "digest"
    )
    matched_terms_df = terms_df.join(
        measured(term_risks_df.select("term", "risk")), "term"
    )
    scores_df = aggregate_by_key(
        matched_terms_df,
        "digest",
        F.round(F.max("risk"), SCORE_DECIMALS).alias("score"),
    )
    return (
        hashed_df.join(scores_df, "digest", "left")
        .drop("digest")
        .fillna(0.0, ["score"])
    )


def ranking_quality(scored: DataFrame) -> dict:
    """Return the ROC AUC of ``score`` against ``comment_flagged``, and the class counts."""
    score_counts_df = scored.groupBy("score").agg(
        F.count_if("comment_flagged"), F.count_if(~F.col("comment_flagged"))
    )
    n_flagged = n_clear = concordant_pairs = 0
    # Safe to collect: there are at most 10^SCORE_DECIMALS + 1 distinct scores.
    for _, flagged, clear in sorted(score_counts_df.collect()):
        concordant_pairs += flagged * (n_clear + clear / 2)
        n_flagged = n_flagged + flagged
        n_clear = n_clear + clear
    auc = concordant_pairs / (n_flagged * n_clear) if n_flagged and n_clear else None
    return {"n_flagged": n_flagged, "n_clear": n_clear, "area_under_roc": auc}
