"""Checks for residual re-identification risk in free text and rare quasi-identifier combinations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortgate.functions.text import ascii_lower
from cohortgate.operators.cohort import PARTICIPANT_KEY
from cohortgate.operators.joins import (
    distinct_keys,
    aggregate_by_key,
    hide_partitioning,
)
from cohortgate.operators.tablesets import (
    TableSet,
    select_existing_columns,
    union_with_table_name,
)
from cohortgate.workspace import materialize, materialize_counted

# Up to this many identifiers per participant are matched directly against each of their comments.
MAX_DIRECT_MATCH_IDENTIFIERS = 32


def get_free_text_values(tables: TableSet, fields: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of free-text fields in each table, for manual review."""
    return union_with_table_name(select_existing_columns(tables, fields)).distinct()


def _build_identifier_variants(randomisations: DataFrame) -> DataFrame:
    """Return each participant's health number and birth date in every format to search for."""
    variants_expr = """stack(3,
        true, replace(nhsnof03, ' ', ''),
        false, date_format(dob, 'dd/MM/yyyy'),
        false, string(dob)) AS (is_number, detail)"""
    identifiers = randomisations.selectExpr(*PARTICIPANT_KEY, variants_expr).filter(
        "detail <> ''"
    )
    return distinct_keys(identifiers, identifiers.columns)


def find_own_identifier_leaks(
    visits: DataFrame,
    randomisations: DataFrame,
    few: int = MAX_DIRECT_MATCH_IDENTIFIERS,
) -> DataFrame:
    """Find comments that contain the participant's own health number or birth date.

    For a skewed key with more than ``few`` identifiers, such as a catch-all patno, testing every
    identifier against every comment would be quadratic. Those comments are instead exploded into
    all substrings of the identifiers' lengths and matched with an equi-join. Both paths are exact.
    """
    entry_cols = ["visit_id", "entered_at", *PARTICIPANT_KEY]
    search_text = "IF(is_number, replace(comments, ' ', ''), comments)"
    comments = visits.filter("comments IS NOT NULL").select(*entry_cols, "comments")
    identifiers = _build_identifier_variants(randomisations)
    skew_flags = aggregate_by_key(
        identifiers, PARTICIPANT_KEY, F.expr(f"count(*) > {few} AS crowded")
    )
    identifiers, n_skewed = materialize_counted(
        identifiers.join(skew_flags, PARTICIPANT_KEY), "crowded"
    )

    matches = (
        comments.join(identifiers.filter("NOT crowded"), PARTICIPANT_KEY)
        .filter(f"contains({search_text}, detail)")
        .select(*entry_cols, "is_number")
    )
    if n_skewed:
        skewed = identifiers.filter("crowded").withColumn("width", F.length("detail"))
        ngrams_expr = (
            f"regexp_extract_all({search_text}, '(?s)(?=(.{{' || width || '}}))')"
        )
        ngram_matches = (
            comments.join(
                distinct_keys(skewed, [*PARTICIPANT_KEY, "is_number", "width"]),
                PARTICIPANT_KEY,
            )
            .selectExpr(*entry_cols, "is_number", f"explode({ngrams_expr}) AS detail")
            .join(skewed, [*PARTICIPANT_KEY, "is_number", "detail"], "left_semi")
        )
        matches = matches.union(ngram_matches.select(*entry_cols, "is_number"))
    return matches.groupBy(*entry_cols).agg(
        F.expr("max(is_number) AS has_health_number"),
        F.expr("max(NOT is_number) AS has_birth_date"),
    )


def find_frequent_phrases(
    df: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Find trimmed, lowercased values that make up at least ``min_share`` of the non-blank rows.

    The first pass counts rows per hash bucket. A frequent phrase must fall in a frequent bucket,
    so the second pass counts only those buckets' phrases and avoids shuffling most unique text.
    """
    phrases = (
        df.filter(F.trim(column) != "")
        .select(ascii_lower(F.trim(column)).alias("phrase"))
        .selectExpr("phrase", "shiftright(hash(phrase), 18) AS bucket")
    )
    # Using the top 14 bits of the hash caps the collect at 16,384 rows, regardless of table size.
    bucket_sizes = dict(phrases.groupBy("bucket").count().collect())
    min_count = ceil(Fraction(str(min_share)) * sum(bucket_sizes.values()))
    frequent_buckets = ", ".join(
        str(bucket) for bucket, size in bucket_sizes.items() if size >= min_count
    )
    return (
        phrases.filter(f"bucket IN ({frequent_buckets or 'NULL'})")
        .groupBy("phrase")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") >= min_count)
    )


def sample_distinct_texts(
    df: DataFrame, column: str, group_col: str, size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct non-empty texts per non-null group.

    Texts are ranked by a seeded hash, so the sample doesn't depend on row order.
    """
    texts = (
        df.filter(F.col(group_col).isNotNull() & (F.col(column) != ""))
        .groupBy(group_col, column)
        .agg(F.count("*").alias("n_rows"))
    )
    # Referencing n_rows keeps both uses of the aggregate identical, so Spark reuses the shuffle.
    populations = aggregate_by_key(
        texts, group_col, F.expr("count_if(n_rows > 0) AS n_population")
    )
    sample_hash = F.xxhash64(F.lit(seed), group_col, column)
    # Up to this threshold Spark applies a partial top-k per task. Above it, a salted pass does so.
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    for n_salts in (1,) if size <= group_limit_threshold else (256, 1):
        window = Window.partitionBy(
            group_col, F.pmod(sample_hash, F.lit(n_salts))
        ).orderBy(sample_hash, column)
        texts = texts.withColumn("place", F.row_number().over(window)).filter(
            f"place <= {size}"
        )
    return texts.drop("place").join(populations, group_col)


def count_small_groups(
    participants: DataFrame, quasi_identifiers: Sequence[str]
) -> DataFrame:
    """Count groups of participants with identical quasi-identifiers, per trial and group size."""
    members = materialize(
        hide_partitioning(participants)
        .select(*PARTICIPANT_KEY, F.struct(*quasi_identifiers).alias("traits"))
        .distinct()
    )
    group_sizes = aggregate_by_key(
        members,
        ["trial", "traits"],
        F.count("*").alias("group_size"),
        F.min("patno").alias("first_member"),
    )
    return (
        members.join(group_sizes, ["trial", "traits"])
        .groupBy("trial", "group_size")
        .agg(
            F.expr("count_if(patno = first_member) AS n_groups"),
            F.count_distinct("patno").alias("n_participants"),
        )
    )
