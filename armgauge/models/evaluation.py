"""Train/test splitting by learner, and model evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IDs are mostly hexadecimal, so these suffixes hold out about a quarter of the learners.
TEST_ID_SUFFIXES = ("0", "1", "2", "3")


def assign_split(learner_id: str) -> Column:
    """Assign `test` or `train` from the ID alone, so a learner's split is stable across runs."""
    return F.when(
        F.substring(learner_id, -1, 1).isin(*TEST_ID_SUFFIXES), "test"
    ).otherwise("train")


def area_under_roc(
    df: DataFrame, score: Column, label: str, bins: int = 10_000
) -> Column:
    """Return the ROC AUC as a scalar subquery.

    The AUC is the probability that a positive row has a higher `score` than a negative one.
    Scores must be between 0 and 1, and are bucketed into `bins` bins to avoid sorting the rows.
    Scores in the same bin count as ties.
    """
    histogram = df.groupBy(F.floor(score * bins).alias("step")).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
    )

    def accumulate_bin(acc: Column, bin_counts: Column) -> Column:
        negatives_below = acc["negatives"] + bin_counts["negatives"] / 2
        return F.struct(
            (acc["negatives"] + bin_counts["negatives"]).alias("negatives"),
            (acc["wins"] + bin_counts["positives"] * negatives_below).alias("wins"),
        )

    sorted_bins = F.sort_array(
        F.collect_list(F.struct("step", "positives", "negatives"))
    )
    initial_value = F.struct(F.lit(0.0).alias("negatives"), F.lit(0.0).alias("wins"))
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    concordant_pairs = F.aggregate(sorted_bins, initial_value, accumulate_bin)["wins"]
    return histogram.select(F.try_divide(concordant_pairs, total_pairs)).scalar()
