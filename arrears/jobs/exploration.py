"""Exploratory analysis jobs that build the tables for data profiles, statistical tests and charts from raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.sql import feature_group, literal_array
from arrears.operators import components, distributions, profiling, selection
from arrears.operators.cleaning import clean, decode, drop_incomplete
from arrears.operators.encoding import encode
from arrears.operators.moments import correlation_matrix
from arrears.operators.rows import (
    Lookup,
    full_outer_join,
    unpivot_features,
    with_feature_names,
)
from arrears.schema import (
    BILL_COLUMNS,
    CATEGORICAL_COLUMNS,
    FEATURES,
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
)
from arrears.session import run_concurrently
from arrears.sources.csv_files import write_csv
from arrears.sources.tables import write_table, write_tables
from arrears.sources.workspace import materialize

# Number of bins per numeric column. Payments above MAX_CHART_PAYMENT are excluded, as they would dominate the axis.
CHART_BINS = {
    "limit_bal": 20,
    "age": 20,
    **dict.fromkeys(BILL_COLUMNS, 30),
    **dict.fromkeys(PAYMENT_COLUMNS, 60),
}
MAX_CHART_PAYMENT = 15_000

LEVEL_COLUMNS = (*CATEGORICAL_COLUMNS, "label")
CORRELATED_COLUMNS = (*NUMERIC_COLUMNS, "label")
FEATURE_LABEL_KEYS = ["feature_no", "label"]


def unpivot_numeric_columns(cleaned_df: DataFrame) -> DataFrame:
    """Unpivot to one (label, feature_no, value) row per account and numeric column."""
    return unpivot_features(cleaned_df, NUMERIC_COLUMNS, ["label"])


def count_numeric_values(cleaned_df: DataFrame) -> DataFrame:
    """Compute value counts per numeric column and label. All charts are built from these counts."""
    return distributions.count_values(
        unpivot_numeric_columns(cleaned_df), FEATURE_LABEL_KEYS
    )


def compute_histograms(counts_df: DataFrame) -> DataFrame:
    return with_feature_names(
        distributions.histogram(*_prepare_chart_data(counts_df), by_label=True),
        NUMERIC_COLUMNS,
    )


def compute_densities(counts_df: DataFrame) -> DataFrame:
    return with_feature_names(
        distributions.density(*_prepare_chart_data(counts_df), by_label=True),
        NUMERIC_COLUMNS,
    )


def boxes(counts_df: DataFrame) -> DataFrame:
    return with_feature_names(
        distributions.box_stats(counts_df, FEATURE_LABEL_KEYS), NUMERIC_COLUMNS
    )


def compute_summary_stats(cleaned_df: DataFrame) -> DataFrame:
    counts_df = distributions.count_values(
        unpivot_numeric_columns(cleaned_df), ["feature_no"]
    )
    return with_feature_names(
        distributions.describe(counts_df, ["feature_no"]), NUMERIC_COLUMNS
    )


def write_exploration_report(raw_df: DataFrame, output: str) -> DataFrame:
    """Write all eleven profiling tables, parsing the raw data once, and return a ``summary`` row per feature."""
    spark = raw_df.sparkSession
    decoded_df = materialize(decode(raw_df))
    cleaned_df = drop_incomplete(decoded_df)
    crosstab_df = materialize(profiling.crosstab(cleaned_df, LEVEL_COLUMNS))
    counts_df = count_numeric_values(cleaned_df)
    feature_crosstab_df = crosstab_df.filter("feature != 'label'")
    builders = {
        "box_stats_by_label": lambda: boxes(counts_df),
        "describe_numerics": lambda: compute_summary_stats(cleaned_df),
        "density_by_label": lambda: compute_densities(counts_df),
        "histograms_by_label": lambda: compute_histograms(counts_df),
        "correlation_matrix": lambda: correlation_matrix(
            cleaned_df, CORRELATED_COLUMNS
        ),
        "column_profile": lambda: profiling.column_profile(decoded_df, LEVEL_COLUMNS),
        "drop_audit": lambda: profiling.drop_audit(decoded_df),
        "level_frequencies": lambda: profiling.level_frequencies(crosstab_df),
        "lump_rare_levels": lambda: profiling.lump_rare_levels(crosstab_df),
        "default_share_by_level": lambda: profiling.label_shares(feature_crosstab_df),
        "chi_square_tests": lambda: profiling.chi_square_tests(feature_crosstab_df),
    }
    written_tables = run_concurrently(
        spark, lambda name: write_table(builders[name](), f"{output}/{name}"), builders
    )
    return write_table(
        _build_feature_summary(dict(zip(builders, written_tables))), f"{output}/summary"
    )


def compute_pca_loadings(raw_df: DataFrame) -> DataFrame:
    """Return each feature's loadings on the first five principal components, fitted on all complete accounts."""
    return components.fit_components(encode(clean(raw_df)), FEATURES).loadings(
        raw_df.sparkSession
    )


def write_loadings_report(raw_df: DataFrame, output: str) -> DataFrame:
    """Write the PCA loadings to ``loadings`` as CSV with one column per component, and return them."""
    loadings_df = compute_pca_loadings(raw_df)
    write_csv(components.loadings_by_component(loadings_df), f"{output}/loadings")
    return loadings_df.drop("feature_no")


def selection_report(
    raw_df: DataFrame, n_features: int = selection.RANKED_FEATURES
) -> DataFrame:
    """Return the features that mRMR selects on all complete accounts, with their group, type and relevance."""
    return _build_selection_summary(
        materialize(encode(clean(raw_df), keep=["label"])), n_features
    )


def write_feature_report(raw_df: DataFrame, output: str) -> DataFrame:
    """Write the PCA and feature selection tables, parsing the raw data once, and return per-feature importances.

    ``loading_weight`` is the sum of a feature's absolute loadings on the first five components. ``selection_rank`` and
    ``mutual_info`` are null for features that mRMR doesn't select.
    """
    spark = raw_df.sparkSession
    encoded_df = materialize(encode(clean(raw_df), keep=["label"]))
    pca = components.fit_components(encoded_df, FEATURES)
    selection_df = _build_selection_summary(encoded_df, selection.RANKED_FEATURES)
    loadings_df = pca.loadings(spark)
    tables = {
        "pca_variance": pca.variance_table(spark),
        "pca_loadings": components.loadings_by_component(loadings_df),
        "pca_top_loadings": components.top_loadings(loadings_df),
        "pca_signed_contributors": components.top_signed_loadings(loadings_df),
        "pca_feature_ranking": components.feature_ranking(loadings_df, len(FEATURES)),
        "pca_group_stats": components.group_stats(loadings_df),
        "selection_report": selection_df,
        "selection_group_counts": selection.group_counts(selection_df, len(FEATURES)),
    }
    written_tables = write_tables(tables, output)
    weights_df = written_tables["pca_feature_ranking"].selectExpr(
        "feature",
        f"{feature_group('feature')} AS feature_group",
        "importance AS loading_weight",
    )
    ranks_df = written_tables["selection_report"].selectExpr(
        "feature", "rank_no AS selection_rank", "mutual_info"
    )
    return weights_df.join(ranks_df, "feature", "left")


def _build_selection_summary(encoded_df: DataFrame, n_features: int) -> DataFrame:
    mutual_info = selection.binned_information(encoded_df, FEATURES)
    selected_features = [
        step.feature for step in selection.mrmr_steps(mutual_info, n_features)
    ]
    return selection.selection_summary(
        encoded_df.sparkSession, mutual_info.relevance, selected_features
    )


def _prepare_chart_data(counts_df: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return the value counts without payment outliers, and each feature's chart axis."""
    is_payment = F.col("feature_no").isin(
        [NUMERIC_COLUMNS.index(name) for name in PAYMENT_COLUMNS]
    )
    filtered_df = counts_df.filter(~is_payment | (F.col("value") <= MAX_CHART_PAYMENT))
    bins_expr = (
        f"{literal_array(CHART_BINS[name] for name in NUMERIC_COLUMNS)}[feature_no]"
    )
    return filtered_df, distributions.value_axes(filtered_df, ["feature_no"], bins_expr)


def _build_feature_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the statistics from the written profiling tables into one row per feature."""
    label_corr_df = tables["correlation_matrix"].filter("feature_b = 'label'")
    stats_dfs = [
        tables["column_profile"].selectExpr("column_name AS feature", "n_missing"),
        tables["drop_audit"].selectExpr(
            f"explode({literal_array(NUMERIC_COLUMNS + CATEGORICAL_COLUMNS)}) AS feature",
            "rows_after",
        ),
        tables["level_frequencies"]
        .groupBy("feature")
        .agg(F.count("*").alias("levels")),
        tables["chi_square_tests"].select("feature", "cramers_v"),
        label_corr_df.selectExpr("feature_a AS feature", "correlation"),
    ]
    is_numeric = f"array_contains({literal_array(NUMERIC_COLUMNS)}, feature)"
    features_df = full_outer_join(stats_dfs, ["feature"]).filter(
        "feature NOT IN ('id', 'label')"
    )
    return features_df.selectExpr(
        "feature",
        f"IF({is_numeric}, 'numeric', 'categorical') AS role",
        "n_missing",
        "rows_after AS n_rows",
        f"IF({is_numeric}, NULL, coalesce(levels, 0)) AS n_levels",
        f"IF({is_numeric}, correlation, cramers_v) AS association",
    )
