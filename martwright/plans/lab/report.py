"""Lab reports built from the output of ``rules.classify_results``.

Results for unknown patients are dropped, and a patient who is registered twice has each result duplicated.
Per-patient counts are aggregated and joined back, which avoids a window partitioned by patient.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from martwright.functions.parsing import parse_float
from martwright.operators.joins import skew_aware_join
from martwright.plans.lab import rules

MIN_ABNORMAL_RESULTS = 2


def full_report(classified_df: DataFrame, people: DataFrame) -> DataFrame:
    """Join each classified result to its patient's phone and name."""
    patients_df = people.select("person_id", "phone", "name").toDF(
        "patient_id", "patient_phone", "patient_name"
    )
    return skew_aware_join(classified_df, patients_df, ["patient_id"]).select(
        *patients_df.columns, "analysis_id", "analysis_name", "conclusion", "is_normal"
    )


def final_report(
    full_report_df: DataFrame, min_abnormal: int = MIN_ABNORMAL_RESULTS
) -> DataFrame:
    """Return the abnormal rows of patients with at least ``min_abnormal`` of them. Counts rows, not distinct tests."""
    abnormal_df = full_report_df.filter(~col("is_normal"))
    flagged_patients_df = (
        abnormal_df.groupBy("patient_id")
        .count()
        .filter(col("count") >= min_abnormal)
        .select("patient_id")
    )
    return skew_aware_join(
        abnormal_df, flagged_patients_df, ["patient_id"], "left_semi"
    ).drop("is_normal")


def registrations(people: DataFrame) -> DataFrame:
    """Count the ``registrations`` per ``patient_id``."""
    return people.groupBy(col("person_id").alias("patient_id")).agg(
        count("*").alias("registrations")
    )


def abnormal_counts(classified_df: DataFrame, registrations_df: DataFrame) -> DataFrame:
    """Return ``abnormal_count`` per patient with abnormal results, weighted by ``registrations`` to match the full report."""
    counts_df = classified_df.filter(~col("is_normal")).groupBy("patient_id").count()
    return counts_df.join(registrations_df, "patient_id").select(
        "patient_id", (col("count") * col("registrations")).alias("abnormal_count")
    )


def compute_abnormal_rates(classified_df: DataFrame, people: DataFrame) -> DataFrame:
    """Summarize the full report per test: total, high, low and positive rows, affected patients and abnormal rate."""
    conclusion_by_col = {
        "high_rows": rules.HIGH,
        "low_rows": rules.LOW,
        "positive_rows": rules.POSITIVE,
    }
    per_patient_df = classified_df.groupBy("patient_id", "analysis_id").agg(
        count("*").alias("result_rows"),
        count_if(~col("is_normal")).alias("abnormal_rows"),
        *(
            count_if(col("conclusion") == conclusion).alias(name)
            for name, conclusion in conclusion_by_col.items()
        ),
    )

    def weighted_sum(name: str) -> Column:
        return F.sum(col(name) * col("registrations"))

    return (
        per_patient_df.join(registrations(people), "patient_id")
        .groupBy("analysis_id")
        .agg(
            *(
                weighted_sum(name).alias(name)
                for name in ("result_rows", *conclusion_by_col)
            ),
            count_if(col("abnormal_rows") > 0).alias("abnormal_patients"),
            (weighted_sum("abnormal_rows") / weighted_sum("result_rows")).alias(
                "abnormal_rate"
            ),
        )
    )


def count_spelling_usage(
    results: DataFrame, tests: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Count each raw value on qualitative tests. A null ``clean_value`` means the spelling is missing from the lookup."""
    qualitative_tests_df = tests.filter(col("is_simple") == rules.QUALITATIVE).select(
        col("id").alias("an_id")
    )
    qualitative_results_df = skew_aware_join(
        results.select("an_id", "an_value"),
        qualitative_tests_df,
        ["an_id"],
        "left_semi",
    )
    usage_df = rules.with_clean_value(
        qualitative_results_df.groupBy("an_value").agg(count("*").alias("result_rows")),
        spellings,
    )
    return usage_df.select(
        col("an_value").alias("raw_value"), "clean_value", "result_rows"
    )


def find_unclassified_results(
    results: DataFrame,
    people: DataFrame,
    tests: DataFrame,
    spellings: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per result that the full report drops or cannot classify, with the first matching ``reason``."""
    patients_df = registrations(people).withColumnRenamed("patient_id", "med_id")
    test_types_df = tests.groupBy(col("id").alias("an_id")).agg(
        bool_or(col("is_simple").eqNullSafe(rules.QUANTITATIVE)).alias("is_measured"),
        bool_or(col("is_simple").eqNullSafe(rules.QUALITATIVE)).alias("is_qualitative"),
    )
    enriched_df = skew_aware_join(
        rules.with_clean_value(results, spellings),
        test_types_df,
        ["an_id"],
        "left",
        profile=results,
    )
    value = col("an_value")
    is_quantitative = col("is_measured")
    is_qualitative = col("is_qualitative")
    reason = (
        when(col("registrations").isNull(), "unknown_patient")
        .when(is_quantitative.isNull(), "unknown_test")
        .when(value.isNull(), "blank_value")
        .when(~is_quantitative & ~is_qualitative, "unknown_kind")
        .when(is_quantitative & parse_float(value).isNull(), "unreadable_number")
        .when(is_qualitative & col("clean_value").isNull(), "unmapped_token")
    )
    return (
        skew_aware_join(enriched_df, patients_df, ["med_id"], "left", profile=results)
        .select(
            "workbook",
            "med_id",
            "an_id",
            "an_value",
            reason.alias("reason"),
            *extra_cols,
        )
        .filter(col("reason").isNotNull())
    )


def summarize_workbook_quality(
    results: DataFrame, unclassified_df: DataFrame
) -> DataFrame:
    """Return the rate of unclassified results per workbook, to prioritize which files to send back for correction."""
    result_counts_df = results.groupBy("workbook").agg(count("*").alias("result_rows"))
    unclassified_counts_df = unclassified_df.groupBy("workbook").agg(
        count("*").alias("unclassified_rows")
    )
    return (
        result_counts_df.join(unclassified_counts_df, "workbook", "left")
        .fillna({"unclassified_rows": 0})
        .withColumn("unclassified_rate", col("unclassified_rows") / col("result_rows"))
    )
