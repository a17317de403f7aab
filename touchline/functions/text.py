"""SQL string helpers for keys, labels and literals."""

from __future__ import annotations

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal. The dollar sign is escaped because Spark expands `${...}` in SQL text."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quoted(name: str) -> str:
    """Quote `name` as a column identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate that tests `value` against the string `choices`. Null if `value` is null."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def surrogate_key(*parts: str) -> str:
    """Join the key parts with dashes. Null if any part is null, so an incomplete key never looks valid."""
    return "concat(" + ", '-', ".join(f"string({part})" for part in parts) + ")"


def fixture_label(home: str, away: str) -> str:
    """Format a fixture as '<home> v <away>'. Null if either name is null."""
    return f"concat({home}, ' v ', {away})"


def normalise_name(name: str) -> str:
    """Trim and lowercase a name to remove provider differences in padding and case."""
    return f"lower(trim({name}))"
