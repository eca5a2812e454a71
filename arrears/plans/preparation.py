"""Queries that clean and encode accounts and build training sets."""

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import datasets, exports
from arrears.operators import cleaning, encoding, rows, sampling, scaling
from arrears.schema import BILL_COLUMNS, FEATURES, STATUS_COLUMNS
from arrears.sources.splits import SPLIT_KEYS, read_splits, get_train_rows, write_splits
from arrears.sources.tables import read_table, write_table
from arrears.sources.workspace import new_scratch_path


def preview_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw accounts, ordered by id."""
    return rows.preview(read_table(spark, data_dir, "card_accounts"))


def decode_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all accounts, adding ranks for the ordinal categories and a completeness flag."""
    decoded_df = cleaning.decode(read_table(spark, data_dir, "card_accounts"))
    return cleaning.mark_complete(cleaning.with_level_ranks(decoded_df))


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and decode the complete accounts, write them to CSV and read them back."""
    return datasets.clean_accounts(
        read_table(spark, data_dir, "card_accounts"),
        new_scratch_path(spark, "clean-accounts"),
    )


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete accounts from all spreadsheet exports, with their source file and line number."""
    return exports.clean_export_files(
        read_table(spark, data_dir, "export_lines"),
        new_scratch_path(spark, "clean-exports"),
    )


def merge_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into an empty table in batches and return the latest record for each account."""
    return exports.merge_export_files(
        read_table(spark, data_dir, "export_lines"),
        new_scratch_path(spark, "merge-exports"),
    )


def payment_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status flags, months of delay and the average bill for all accounts, including incomplete ones."""
    accounts = cleaning.normalize_columns(read_table(spark, data_dir, "card_accounts"))
    history = cleaning.coerce_numbers(
        accounts.select("id", *STATUS_COLUMNS, *BILL_COLUMNS), BILL_COLUMNS
    )
    return encoding.with_payment_history(history).drop(*BILL_COLUMNS)


def transform_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete accounts with their payment history features, before one-hot encoding."""
    return encoding.with_payment_history(
        cleaning.clean(read_table(spark, data_dir, "card_accounts"))
    )


def encode_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the complete accounts as id, label and the 42 features."""
    return encoding.encode(cleaning.clean(read_table(spark, data_dir, "card_accounts")))


def one_hot_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each customer's market segment and nation, using levels fitted on the table."""
    columns = ["c_mktsegment", "c_nationkey"]
    customers = read_table(spark, data_dir, "customer").select("c_custkey", *columns)
    encoded_df = encoding.one_hot(customers, encoding.fit_levels(customers, columns))
    return encoding.unpivot_dummies(
        write_table(encoded_df, new_scratch_path(spark, "one-hot"))
    )


def build_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified 80/20 train/test split of the encoded accounts and return the stored rows."""
    return datasets.build_training_split(
        read_table(spark, data_dir, "card_accounts"), new_scratch_path(spark, "split")
    )


def build_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three training sets from the raw accounts in one restartable run and return their sizes."""
    return datasets.build_all_datasets(
        read_table(spark, data_dir, "card_accounts"),
        new_scratch_path(spark, "datasets"),
    )


def reload_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the standardized numeric features after a CSV round trip."""
    return datasets.summarize_reloaded_splits(
        read_table(spark, data_dir, "feature_splits"),
        new_scratch_path(spark, "csv-split"),
    )


def restore_split_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test splits to CSV, read them back without a schema and restore the column types."""
    csv_dir = new_scratch_path(spark, "csv-split")
    write_splits(read_table(spark, data_dir, "feature_splits"), csv_dir, "csv")
    restored_df = encoding.restore_types(read_splits(spark, csv_dir, "csv"))
    return restored_df.selectExpr("bigint(id) AS id", "split_name", "label", *FEATURES)


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits without constant features and return each feature's training min, max and ``kept`` flag."""
    splits = read_table(spark, data_dir, "feature_splits")
    return datasets.drop_constant_features(
        splits, new_scratch_path(spark, "varying-features")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of both splits using training set statistics."""
    splits = read_table(spark, data_dir, "feature_splits").select(
        *SPLIT_KEYS, *FEATURES
    )
    return scaling.standardize(splits, scaling.numeric_features(splits, FEATURES))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a stratified fold for 3-, 5- and 10-fold cross-validation."""
    train_df = get_train_rows(read_table(spark, data_dir, "feature_splits"))
    return sampling.stratified_folds(train_df.select("id", "label"), [3, 5, 10])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and class distribution of the train and test splits."""
    return sampling.class_balance(read_table(spark, data_dir, "feature_splits"))
