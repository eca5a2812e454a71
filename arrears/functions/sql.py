"""Names, literals and small arithmetic expressions."""

from collections.abc import Iterable, Mapping

from arrears.schema import FEATURE_GROUPS


def quoted(name: str) -> str:
    """A column name that is safe inside an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float) -> str:
    """A constant of the matching SQL type; doubles keep every bit."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def literal_array(values: Iterable[str | bool | int | float]) -> str:
    return array(map(literal, values))


def map_lookup(key: str, values: Mapping[int | str, str | int | float]) -> str:
    """The entry of a short, non-empty mapping for ``key``, or null."""
    return f"CASE {key} {' '.join(f'WHEN {literal(k)} THEN {literal(v)}' for k, v in values.items())} END"


def vector(columns: Iterable[str]) -> str:
    """The named columns as one array of doubles, booleans as 0 and 1."""
    return (
        f"CAST({array(f'double({quoted(name)})' for name in columns)} AS ARRAY<DOUBLE>)"
    )


def array_to_columns(values: str, names: Iterable[str]) -> list[str]:
    """The entries of an array as output columns with the given names."""
    return [f"get({values}, {no}) AS {quoted(name)}" for no, name in enumerate(names)]


def all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def finite_or_null(value: str) -> str:
    """``value``, or null for NaN and the infinities, which are the numbers that 0 times gives NaN."""
    return f"nanvl(({value}) + 0 * ({value}), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """The quotient, or 0 for a zero denominator."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def zero_below(value: str, smallest: float) -> str:
    """``value`` with floating-point dust, anything of a magnitude below ``smallest``, reported as 0."""
    return f"IF(abs({value}) < {literal(smallest)}, 0D, {value})"


def utc_date(timestamp: str) -> str:
    """The date in UTC, whatever the session's time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def feature_group(name: str) -> str:
    """The family of the feature called ``name``, or 'Other'."""
    cases = (
        f"WHEN {name} RLIKE {literal(rule)} THEN '{group}'"
        for group, rule in FEATURE_GROUPS.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'Other' END"
