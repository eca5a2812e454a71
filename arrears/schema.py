"""Column names, category codes and column order for the raw, cleaned and encoded account schemas."""

MONTHS = range(1, 7)
STATUS_COLUMNS = tuple(f"pay_{month}" for month in MONTHS)
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in MONTHS)
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in MONTHS)
NUMERIC_COLUMNS = ("limit_bal", "age", *BILL_COLUMNS, *PAYMENT_COLUMNS)

# Category codes in the raw data. Any other code is treated as a missing value.
CATEGORY_CODES = {
    "sex": {1: "male", 2: "female"},
    "education": {1: "graduate school", 2: "university", 3: "high school", 4: "others"},
    "marriage": {1: "married", 2: "single", 3: "divorce"},
}
# Levels of the ordinal categories, in ascending order.
LEVEL_ORDER = {
    "education": ("high school", "university", "graduate school", "others"),
    "marriage": ("single", "married", "divorce"),
}
# Sentinel repayment statuses. All other values are the number of months late.
NO_CONSUMPTION = -2
PAID_DULY = -1

CATEGORICAL_COLUMNS = (*CATEGORY_CODES, *STATUS_COLUMNS)
CATEGORY_LEVELS = {
    column: tuple(sorted(codes.values())) for column, codes in CATEGORY_CODES.items()
}

# The raw schema uses different column names for the latest status and the label.
RAW_FIRST_STATUS = "pay_0"
RAW_LABEL = "default_payment_next_month"
RAW_NAMES = {"pay_1": RAW_FIRST_STATUS, "label": RAW_LABEL}

ACCOUNT_COLUMNS = (
    "id",
    "limit_bal",
    *CATEGORY_CODES,
    "age",
    *STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
CLEAN_COLUMNS = (*ACCOUNT_COLUMNS, "label")
RAW_COLUMNS = tuple(RAW_NAMES.get(name, name) for name in CLEAN_COLUMNS)

# Data types of the features derived from each monthly status, keyed by column suffix.
HISTORY_TYPES = {"_no_consumption": "boolean", "_paid_duly": "boolean", "_delay": "int"}


def column_name(header: str) -> str:
    """The column that a heading such as ``EDUCATION_high school`` stands for."""
    return header.strip(" ").lower().replace(" ", "_")


# The 42 model features in canonical order. This order also breaks all ties between features.
FEATURE_TYPES = {
    **dict.fromkeys(NUMERIC_COLUMNS, "double"),
    **{
        status + suffix: dtype
        for status in STATUS_COLUMNS
        for suffix, dtype in HISTORY_TYPES.items()
    },
    "avg_bill": "double",
    **{
        column_name(f"{column}_{level}"): "boolean"
        for column in CATEGORY_LEVELS
        for level in CATEGORY_LEVELS[column]
    },
}
FEATURES = tuple(FEATURE_TYPES)

# Matches column names that appear only in encoded tables.
ENCODED_NAME_PATTERN = f"^(?=pay_).*({'|'.join(HISTORY_TYPES)})"

# Feature groups used in reports, each mapped to a regex for its column names.
FEATURE_GROUPS = {
    "Payment_Delays": "^pay_[1-6]_delay$",
    "On_Time_Payments": "^pay_[1-6]_paid_duly$",
    "No_Consumption": "^pay_[1-6]_no_consumption$",
    "Payment_Status": "^pay_[1-6]",
    "Gender": "^sex_",
    "Education": "^education_",
    "Marital_Status": "^marriage_",
    "Demographics_Basic": "^(limit_bal|age)$",
    "Bill_Amounts": "^bill_amt",
    "Payment_Amounts": "^pay_amt",
    "Derived_Features": "^avg_bill$",
}
