"""SQL expression builders for parsing spreadsheet cells and CSV lines.

All regex quantifiers are possessive, so matching is linear in the cell length. Only ASCII case folding is needed,
so ``lower`` is avoided: its first call takes seconds on each executor to load the Unicode tables.
"""

from string import ascii_lowercase, ascii_uppercase

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_integer(text: str) -> str:
    """Check whether the cell consists of ASCII digits with an optional sign."""
    return f"{text} RLIKE r'{_INTEGER_PATTERN}'"


def matches_any_word(text: str, words: str) -> str:
    """Check whether the cell matches one of the pipe-separated words, ignoring case."""
    return rf"{text} RLIKE r'(?i)\A *+(?:{words}) *+\z'"


def parse_decimal(text: str) -> str:
    """Parse a decimal number as a double, returning null if invalid and infinity on overflow.

    A plain cast would also accept '1d', '0x1p3', 'NaN' and 'inf'. Most cells are integers in canonical
    form, and detecting those with a round-trip cast takes a third of the time of the regex.
    """
    integer_candidate = f"IF({text} >= '-' AND {text} < ':' AND NOT contains({text}, '.'), {text}, NULL)"
    return f"""CASE WHEN string(try_cast({integer_candidate} AS BIGINT)) = {text} THEN double(bigint({text}))
                    WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN double({text}) END"""


def parse_boolean_or_decimal(text: str) -> str:
    """Parse case-insensitive true/false as 1/0 and any other value as a decimal number."""
    flag = f"CASE WHEN {matches_any_word(text, 'false')} THEN 0D WHEN {matches_any_word(text, 'true')} THEN 1D END"
    return f"IF({text} >= 'A', {flag}, coalesce({parse_decimal(text)}, {flag}))"


def whole(number: str) -> str:
    """Cast the number to an int, returning null if it is fractional or does not fit in 32 bits."""
    return f"IF(try_cast({number} AS INT) = {number}, try_cast({number} AS INT), NULL)"


def to_binary_label(number: str) -> str:
    """Return the number as an int if it is 0 or 1, otherwise null."""
    return f"CASE {number} WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def trim_to_null(text: str) -> str:
    """Trim surrounding spaces, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def normalize_header(text: str) -> str:
    """Normalize a header to its column name. This is the SQL equivalent of ``schema.column_name``."""
    return f"translate(trim({text}), '{ascii_uppercase} ', '{ascii_lowercase}_')"


def split_csv_line(line: str) -> str:
    """Split a CSV line into a variable-length array of unquoted fields.

    ``from_csv`` requires a fixed schema and does not expose the field count, but these lines have different
    headers and are validated by field count. Lines without quotes use a plain split as a fast path.
    """
    raw_fields = f"regexp_extract_all(concat({line}, ','), r'{_CSV_FIELD_PATTERN}', 1)"
    unquoted = """IF(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""IF(contains({line}, '"'), transform({raw_fields}, cell -> {unquoted}), split({line}, ','))"""
