"""Strict type conversions for strings read from raw files. Invalid values become null.

Spark's built-in casts are too lenient for feed data: they accept 'NaN', '1d' or '0x1p3' as doubles
and '2024' as a timestamp. Each cast here is therefore guarded by a regex.
"""

from __future__ import annotations

# Candidate types for type inference, narrowest first.
CONVERTIBLE_TYPES = ("bigint", "double", "boolean")

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Matching values have too few digits to overflow, so they need no infinity check.
_PLAIN_DECIMAL = r"-?[0-9]{1,99}+\.?[0-9]*+"
_TRUE = ("true", "t", "yes", "y", "1")
_FALSE = ("false", "f", "no", "n", "0")

# An ISO 8601 date, optionally with a time and a zone. Groups: date, hour, minute, second, fraction.
_DATE_TIME = (
    r"(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)


def _full_match_pattern(pattern: str) -> str:
    """Return a SQL regex literal that anchors `pattern` to the whole string, allowing surrounding spaces."""
    return rf"r'^ *+{pattern} *+\z'"


def convert(expr: str, type_name: str) -> str:
    """Cast the string expression `expr` to a string, bigint, finite double or boolean."""
    if type_name == "string":
        return expr
    if type_name == "bigint":
        return f"if({expr} RLIKE {_full_match_pattern(_INTEGER)}, try_cast({expr} AS bigint), NULL)"
    if type_name == "double":
        cast_expr = f"try_cast({expr} AS double)"
        is_finite = f"{expr} RLIKE {_full_match_pattern(_DECIMAL)} AND abs({cast_expr}) < double('inf')"
        return f"if({expr} RLIKE {_full_match_pattern(_PLAIN_DECIMAL)} OR {is_finite}, {cast_expr}, NULL)"
    if type_name == "boolean":
        normalised = f"lower(trim({expr}))"
        return f"CASE WHEN {normalised} IN {_FALSE} THEN false WHEN {normalised} IN {_TRUE} THEN true END"
    raise ValueError(f"Text cannot be converted to {type_name!r}")


def parse_timestamp_ntz(expr: str) -> str:
    """Parse an ISO 8601 string as a timestamp_ntz, ignoring both its UTC offset and the session time zone.

    A date without a time is parsed as midnight.
    """
    date, hour, minute, second, fraction = (
        f"regexp_extract({expr}, {_full_match_pattern(_DATE_TIME)}, {group})"
        for group in range(1, 6)
    )
    time_parts = ", ':', ".join(
        f"lpad({part}, 2, '0')" for part in (hour, minute, second)
    )
    canonical = f"concat({date}, ' ', {time_parts}, '.', rpad({fraction}, 6, '0'))"
    return f"if({expr} RLIKE {_full_match_pattern(_DATE_TIME)}, try_cast({canonical} AS timestamp_ntz), NULL)"
