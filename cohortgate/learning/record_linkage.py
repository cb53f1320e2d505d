"""Link consent forms to participants by initials and birth date, tolerating errors in either.

Instead of comparing forms with participants pairwise, each form generates one lookup key per known
type of data entry error. The keys are joined to an index of the randomisation forms with one row
per match key, so the cost is linear even when thousands share initials and birth date. If a trial
has no more birth dates for a set of initials than there are known date offsets, those dates are
checked directly instead.

Forms with an unambiguous link are the training data for the common birth date offsets and for the
hit rate of each candidate type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import single_value_or_null
from cohortgate.functions.text import letters_only
from cohortgate.operators.cohort import PARTICIPANT_KEY, TRIAL_NUMBER_KEY
from cohortgate.operators.joins import (
    drop_members,
    flag_membership,
    keep_members,
    get_latest_per_key,
    measured,
    aggregate_by_key,
)

# Pseudo-count of misses added to each candidate type, which shrinks the hit rate of rare types.
PRIOR_MISSES = 2

_MATCH_KEY = ["trial", "initials", "born"]
_CANDIDATE_TYPE_COLUMNS = ["initials_from", "born_from", "alone"]
# In a match key, '' marks a value missing from the randomisation form and '*' is a wildcard.
_BIRTH_DAY_EXPR = "coalesce(string(unix_date(dob)), '') AS born"


def with_known_patno(consent_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``known_patno``, set where the form's trial number links to exactly one ``patno``."""
    known_patno = single_value_or_null("patno").alias("known_patno")
    return consent_df.join(
        aggregate_by_key(links_df, TRIAL_NUMBER_KEY, known_patno),
        TRIAL_NUMBER_KEY,
        "left",
    )


def learn_dob_offsets(
    labelled_df: DataFrame, randomisations_df: DataFrame
) -> DataFrame:
    """Count each non-zero birth date offset in ``days`` between linked forms and participants."""
    participants_df = aggregate_by_key(
        randomisations_df, PARTICIPANT_KEY, F.min("dob").alias("dob")
    )
    return (
        labelled_df.withColumnRenamed("known_patno", "patno")
        .join(participants_df, PARTICIPANT_KEY)
        .groupBy(F.datediff("dob", "form_dob").alias("days"))
        .count()
        .filter("days <> 0")
    )


def _build_match_keys(randomisations_df: DataFrame) -> DataFrame:
    participants_df = randomisations_df.filter("patno IS NOT NULL").select(
        *PARTICIPANT_KEY,
        F.coalesce(letters_only("initf03"), F.lit("")).alias("initials"),
        F.expr(_BIRTH_DAY_EXPR),
    )
    return participants_df.selectExpr(
        *PARTICIPANT_KEY,
        "stack(3, initials, born, '*', born, initials, '*') AS (initials, born)",
    )


def _extract_form_details(forms_df: DataFrame) -> DataFrame:
    """Extract each form's initials variants, the preferred one (``best``) and its birth ``day``."""
    return forms_df.select(
        "consent_id",
        "trial",
        letters_only("form_initials").alias("written"),
        letters_only("patientid").alias("coded"),
        F.unix_date("form_dob").alias("day"),
    ).selectExpr(
        "*",
        "coalesce(written, coded, '*') AS best",
        """CASE WHEN written = coded THEN 'both' WHEN written <> coded THEN 'form, not id'
            WHEN written IS NOT NULL THEN 'form' WHEN coded IS NOT NULL THEN 'id'
            ELSE 'unknown' END AS best_from""",
        "coalesce(string(day), '*') AS stated",
        "IF(day IS NULL, 'unknown', 'form') AS stated_from",
    )


def _build_lookup_keys(details_df: DataFrame) -> DataFrame:
    """Build a key per initials variant with the stated birth date, and for ``best`` without it."""
    key_variants = [
        "best, best_from, stated, stated_from",
        "nullif(coded, best), 'id, not form', stated, stated_from",
        "nullif(nullif(reverse(best), best), coded), 'reversed', stated, stated_from",
        "'', 'absent', stated, stated_from",
        "nullif('*', best), 'ignored', stated, stated_from",
        "best, best_from, '', 'absent'",
        "best, best_from, nullif('*', stated), 'ignored'",
    ]
    output_columns = "initials, initials_from, born, born_from"
    return details_df.selectExpr(
        "consent_id",
        "trial",
        f"stack({len(key_variants)}, {', '.join(key_variants)}) AS ({output_columns})",
    )


def _match_by_dob_offset(
    details_df: DataFrame, index_df: DataFrame, offsets_df: DataFrame
) -> DataFrame:
    """Match forms to index rows with their preferred initials and a known birth date offset.

    Each form uses the join with the lower fan-out: explode the offsets and look up the resulting
    dates, or join to all dates for its initials and filter by offset.
    """
    block_key = ["trial", "initials"]
    n_offsets = offsets_df.count()
    dated_index_df = index_df.filter("born NOT IN ('', '*')")
    large_blocks_df = measured(
        aggregate_by_key(dated_index_df, block_key, F.count("*").alias("n")).filter(
            f"n > {n_offsets}"
        )
    )
    forms_df = details_df.filter("day IS NOT NULL").selectExpr(
        "consent_id", "trial", "best AS initials", "best_from AS initials_from", "day"
    )
    # The list size is bounded by the range of birth dates, regardless of the number of forms.
    offsets_array = offsets_df.agg(F.collect_list("days")).scalar()
    by_offset_df = (
        keep_members(forms_df, large_blocks_df, block_key, unique=True)
        .withColumn("shifts", offsets_array)
        .selectExpr("* EXCEPT (shifts)", "explode(shifts) AS days")
        .withColumn("born", F.expr("string(day + days)"))
        .join(
            measured(
                keep_members(dated_index_df, large_blocks_df, block_key, unique=True)
            ),
            _MATCH_KEY,
        )
    )
    by_date_df = (
        forms_df.join(
            measured(
                drop_members(dated_index_df, large_blocks_df, block_key, unique=True)
            ),
            block_key,
        )
        .withColumn("days", F.expr("try_cast(born AS int) - day"))
        .join(measured(offsets_df.select("days")), "days", "left_semi")
    )
    return by_offset_df.unionByName(by_date_df).selectExpr(
        "* EXCEPT (day, days)", "printf('%+d days', days) AS born_from"
    )


def find_candidates(
    forms_df: DataFrame, randomisations_df: DataFrame, offsets_df: DataFrame
) -> DataFrame:
    """Return the lookup keys that match, each with its participant count and lowest ``patno``."""
    aggregations = F.count_distinct("patno").alias("n_people"), F.min("patno").alias(
        "patno"
    )
    index_df = measured(
        aggregate_by_key(
            _build_match_keys(randomisations_df), _MATCH_KEY, *aggregations
        )
    )
    details_df = _extract_form_details(forms_df)
    candidates_df = (
        _build_lookup_keys(details_df)
        .join(index_df, _MATCH_KEY)
        .unionByName(_match_by_dob_offset(details_df, index_df, offsets_df))
    )
    return candidates_df.withColumn("alone", F.expr("n_people = 1"))


def learn_hit_rates(
    candidates_df: DataFrame, labelled_df: DataFrame, randomisations_df: DataFrame
) -> DataFrame:
    """Estimate how often each candidate type's matches include the form's known participant."""
    labels_df = labelled_df.selectExpr("consent_id", "known_patno AS patno")
    labelled_candidates_df = candidates_df.drop("patno").join(labels_df, "consent_id")
    return (
        flag_membership(
            labelled_candidates_df,
            _build_match_keys(randomisations_df),
            [*_MATCH_KEY, "patno"],
            "hit",
        )
        .groupBy(*_CANDIDATE_TYPE_COLUMNS)
        .agg(F.count("*").alias("n_guesses"), F.count_if("hit").alias("n_hits"))
        .withColumn("hit_rate", F.expr(f"n_hits / (n_guesses + {PRIOR_MISSES})"))
    )


def select_best_candidates(
    candidates_df: DataFrame, hit_rates_df: DataFrame
) -> DataFrame:
    """Return each form's ``predicted_patno``, with the probability it is correct as ``score``.

    A unique exact match on initials and birth date always takes precedence over a fuzzy match.
    """
    scored_df = candidates_df.join(
        hit_rates_df, _CANDIDATE_TYPE_COLUMNS, "left"
    ).selectExpr(
        "consent_id",
        "patno AS predicted_patno",
        "coalesce(hit_rate, 0) / n_people AS score",
        """alone AND born_from = 'form' AND initials_from IN ('both', 'form', 'form, not id')
            AS exact""",
    )
    plausible_df = scored_df.filter("exact OR score > 0")
    return get_latest_per_key(plausible_df, "consent_id", ["exact", "score"]).drop(
        "exact"
    )


def linkage_accuracy(predicted: DataFrame) -> dict:
    """Return prediction counts and accuracy for the forms with a known participant."""
    metrics_df = predicted.filter("known_patno IS NOT NULL").selectExpr(
        "count(*) AS n_known",
        "count(predicted_patno) AS n_predicted",
        "count_if(predicted_patno = known_patno) AS n_right",
        "avg(double(predicted_patno <=> known_patno)) AS accuracy",
    )
    return metrics_df.first().asDict()
