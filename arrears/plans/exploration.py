"""Queries that profile the accounts table."""

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import exploration
from arrears.operators import distributions, moments, profiling
from arrears.operators.cleaning import clean, decode
from arrears.operators.rows import with_feature_names
from arrears.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from arrears.sources.tables import read_table
from arrears.sources.workspace import materialize, new_scratch_path


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded column's data type and its non-null, null and distinct counts."""
    return profiling.column_profile(
        decode(read_table(spark, data_dir, "card_accounts")), exploration.LEVEL_COLUMNS
    )


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts retained and dropped by cleaning, and the total number of missing values."""
    return profiling.drop_audit(decode(read_table(spark, data_dir, "card_accounts")))


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of each categorical column and the label by descending frequency."""
    return profiling.level_frequencies(
        profiling.crosstab(
            _read_clean_accounts(spark, data_dir), exploration.LEVEL_COLUMNS
        )
    )


def lump_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute level frequencies, merging levels below 1% into 'others'."""
    return profiling.lump_rare_levels(
        profiling.crosstab(
            _read_clean_accounts(spark, data_dir), exploration.LEVEL_COLUMNS
        )
    )


def default_share_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution by sex, education, marital status and repayment status."""
    return profiling.label_shares(
        profiling.crosstab(_read_clean_accounts(spark, data_dir), CATEGORICAL_COLUMNS)
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square independence test between each categorical column and the label, with Cramer's V."""
    return profiling.chi_square_tests(
        profiling.crosstab(_read_clean_accounts(spark, data_dir), CATEGORICAL_COLUMNS)
    )


def histograms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric column per label, using the same bins for both labels."""
    # Binning needs no sort, so scan the materialized values twice and avoid the shuffle of computing value counts.
    parsed_df = materialize(
        _read_clean_accounts(spark, data_dir).select("label", *NUMERIC_COLUMNS)
    )
    return exploration.compute_histograms(
        exploration.unpivot_numeric_columns(parsed_df).selectExpr("*", "1L AS n")
    )


def density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each numeric column per label."""
    return exploration.compute_densities(
        exploration.count_numeric_values(_read_clean_accounts(spark, data_dir))
    )


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and box plot whiskers for each numeric column per label."""
    return exploration.boxes(
        exploration.count_numeric_values(_read_clean_accounts(spark, data_dir))
    )


def approx_quartiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's quartiles per label in a single pass, with at most 0.1% rank error."""
    unpivoted_df = exploration.unpivot_numeric_columns(
        _read_clean_accounts(spark, data_dir)
    )
    return with_feature_names(
        distributions.approx_quartiles(unpivoted_df, exploration.FEATURE_LABEL_KEYS),
        NUMERIC_COLUMNS,
    )


def describe_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return exploration.compute_summary_stats(_read_clean_accounts(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns and the label."""
    return moments.correlation_matrix(
        _read_clean_accounts(spark, data_dir), exploration.CORRELATED_COLUMNS
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling tables and return one summary row per feature."""
    raw_df = read_table(spark, data_dir, "card_accounts")
    return exploration.write_exploration_report(
        raw_df, new_scratch_path(spark, "exploration")
    )


def _read_clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "card_accounts"))
