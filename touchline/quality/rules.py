"""Declarative data quality rules, evaluated in a single scan per table.

Every rule follows the same steps: filter candidate rows, count them by match and value, and keep the
groups that violate the rule. A table's rules therefore share one pass, which emits a row once for each
rule whose filter it matches and partially aggregates the counts before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.text import literal, is_in
from touchline.operators.relational import aggregate, union_all


@dataclass(frozen=True)
class Rule:
    """A data quality assertion on a table. Create instances with the factory functions below."""

    name: str
    column: str | None = None
    picks: str = "true"  # SQL predicate selecting the rows to count
    by_match: bool = False  # whether to group by match_id
    by_value: str | None = None  # additional grouping column
    breaks: str = (
        "true"  # SQL predicate on the group count n that indicates a violation
    )
    failures: str = "1"  # SQL expression for the number of failures per violating group
    parent: str | None = (
        None  # referenced table; match IDs found in it are not violations
    )


Rules = Mapping[str, Sequence[Rule]]


def not_null(*columns: str) -> list[Rule]:
    """Require each column to be non-null."""
    return [
        Rule("not_null", name, f"{name} IS NULL", by_match=True, failures="n")
        for name in columns
    ]


def unique(column: str) -> Rule:
    """Require non-null values to be unique."""
    return Rule(
        "unique", column, f"{column} IS NOT NULL", by_value=column, breaks="n > 1"
    )


def primary_key(column: str) -> list[Rule]:
    """Require the column to be non-null and unique."""
    return [*not_null(column), unique(column)]


def accepted_values(column: str, values: Iterable[str]) -> Rule:
    """Require non-null values to be in `values`, so a new category is caught before it affects a mart."""
    return Rule(
        "accepted_values", column, f"NOT {is_in(column, values)}", by_value=column
    )


def match_foreign_key(parent: str) -> Rule:
    """Require every non-null match_id to exist in the `parent` table."""
    return Rule(
        "relationships",
        "match_id",
        "match_id IS NOT NULL",
        by_match=True,
        failures="n",
        parent=parent,
    )


def unique_within_match(name: str, column: str) -> Rule:
    """Require the composite key (match_id, `column`) to be unique, treating null as a value."""
    return Rule(name, by_match=True, by_value=column, breaks="n > 1")


def rows_per_match(name: str, expected_count: int) -> Rule:
    """Require exactly `expected_count` rows for every match in the table."""
    return Rule(name, by_match=True, breaks=f"n <> {expected_count}")


def forbid_rows(name: str, condition: str) -> Rule:
    """Require that no row matches the SQL `condition`. Rows where it evaluates to null pass."""
    return Rule(name, picks=condition, by_match=True, failures="n")


def find_violations(tables: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """Return (model, rule, column_name, match_id, value, n) for each group of n rows that violates a rule.

    match_id and value are null when the rule does not group by them.
    """
    return _find_violating_groups(tables, rules).selectExpr(
        *_build_rule_label_exprs(rules), "match_id", "value", "n"
    )


def check_results(tables: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """Return (model, rule, column_name, failures, passed) for every rule, even if other rules fail."""
    failures_df = _find_violating_groups(tables, rules).selectExpr(
        "check", f"{_build_rule_attribute_expr(rules, 'failures')} AS failures"
    )
    all_checks_df = failures_df.sparkSession.range(
        len(_enumerate_rules(rules)), numPartitions=1
    )
    totals_df = aggregate(
        failures_df.union(all_checks_df.selectExpr("int(id)", "0L")),
        ["check"],
        "sum(failures) AS failures",
    )
    return totals_df.selectExpr(
        *_build_rule_label_exprs(rules), "failures", "failures = 0 AS passed"
    )


def _enumerate_rules(rules: Rules) -> list[tuple[int, str, Rule]]:
    checks = [
        (model, rule) for model, model_rules in rules.items() for rule in model_rules
    ]
    return [(check_id, model, rule) for check_id, (model, rule) in enumerate(checks)]


def _build_rule_attribute_expr(rules: Rules, attribute: str) -> str:
    """Build a SQL CASE expression that evaluates a rule's `attribute` based on the `check` ID."""
    cases = " ".join(
        f"WHEN {check_id} THEN {getattr(rule, attribute)}"
        for check_id, _, rule in _enumerate_rules(rules)
    )
    return f"CASE check {cases} END"


def _build_rule_label_exprs(rules: Rules) -> list[str]:
    """Build SQL expressions that look up labels by `check` ID, so the labels need not be shuffled."""
    label_values = zip(
        *((model, rule.name, rule.column) for _, model, rule in _enumerate_rules(rules))
    )
    return [
        f"string(array({', '.join(literal(value) if value else 'NULL' for value in values)})[check]) AS {label}"
        for label, values in zip(("model", "rule", "column_name"), label_values)
    ]


def _select_rows_to_check(
    df: DataFrame, checks: Sequence[tuple[int, Rule]]
) -> DataFrame:
    has_match_id = "match_id" in df.columns
    check_exprs = [
        f"""if({rule.picks}, named_struct(
            'check', {check_id},
            'match_id', bigint({"match_id" if rule.by_match and has_match_id else "NULL"}),
            'value', string({rule.by_value or "NULL"})), NULL)"""
        for check_id, rule in checks
    ]
    candidates_df = df.filter(" OR ".join(f"({rule.picks})" for _, rule in checks))
    return candidates_df.selectExpr(f"inline(array({', '.join(check_exprs)}))").filter(
        "check IS NOT NULL"
    )


def _find_violating_groups(tables: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    checks = _enumerate_rules(rules)
    # Models that refer to the same DataFrame share a single scan.
    checks_by_table = defaultdict(list)
    for check_id, model, rule in checks:
        checks_by_table[tables[model]].append((check_id, rule))
    candidates_df = union_all(
        _select_rows_to_check(df, table_checks)
        for df, table_checks in checks_by_table.items()
    )
    violations_df = aggregate(
        candidates_df, ["check", "match_id", "value"], "count(*) AS n"
    ).filter(_build_rule_attribute_expr(rules, "breaks"))
    for parent in sorted({rule.parent for _, _, rule in checks if rule.parent}):
        parent_keys_df = tables[parent].selectExpr("match_id AS known_match_id")
        references_parent = violations_df["check"].isin(
            [check_id for check_id, _, rule in checks if rule.parent == parent]
        )
        violations_df = violations_df.join(
            parent_keys_df,
            references_parent
            & (violations_df["match_id"] == parent_keys_df["known_match_id"]),
            "left_anti",
        )
    return violations_df
