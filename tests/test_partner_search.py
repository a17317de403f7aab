"""Test that suggestions for a date with many fixtures equal brute-force results with far fewer comparisons."""

import random
from datetime import date

import duckdb

from tests.support import assert_rows
from touchline.operators.relational import create_literal_df
from touchline.partner import suggestions

FIXTURE_SCHEMA = "match_date date, home_team_name string, away_team_name string"


def test_suggestions_match_brute_force_with_fewer_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    # Synthetic club names, many of which share a suffix.
    towns = [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 10))) for _ in range(75)
    ]
    clubs = [
        f"{town} {rng.choice(['united', 'city', 'rovers', 'fc'])}" for town in towns
    ]

    def add_typos(name):
        for _ in range(rng.choice([0, 0, 1, 3, 4, 5, 7])):
            pos = rng.randrange(len(name))
            name = name[:pos] + rng.choice(["", "x", f"x{name[pos]}"]) + name[pos + 1 :]
        return name.strip()

    match_rows = [
        (n, date(2025, 1, rng.choice([2] * 9 + [1, 4])), *rng.sample(clubs, 2))
        for n in range(400)
    ]
    partner_rows = [
        (n, date(2025, 1, 2), *map(add_typos, rng.sample(names, 2)))
        for n, _, *names in match_rows
    ]

    partner_names = sorted({name for row in partner_rows for name in row[2:]})
    all_pairs_sql = (
        "SELECT a, b, levenshtein(a, b) FROM unnest($1) x(a), unnest($2) y(b)"
    )
    distances = {
        (a, b): edits
        for a, b, edits in duckdb.execute(
            all_pairs_sql, [partner_names, clubs]
        ).fetchall()
    }
    expected = []
    for partner_id, partner_date, partner_home, partner_away in partner_rows:
        candidates = []
        for match_id, match_date, home, away in match_rows:
            direct_distance = (
                distances[partner_home, home] + distances[partner_away, away]
            )
            swapped_distance = (
                distances[partner_home, away] + distances[partner_away, home]
            )
            if (
                min(direct_distance, swapped_distance) <= 8
                and abs(partner_date - match_date).days <= 1
            ):
                candidates.append(
                    (
                        min(direct_distance, swapped_distance),
                        abs(partner_date - match_date).days,
                        match_id,
                        swapped_distance < direct_distance,
                    )
                )
        for rank, (edits, days_apart, match_id, is_swapped) in enumerate(
            sorted(candidates)[:3], start=1
        ):
            expected.append((partner_id, rank, match_id, edits, days_apart, is_swapped))

    original_compare = suggestions.compared_fixtures
    captured_dfs = []
    monkeypatch.setattr(
        suggestions,
        "compared_fixtures",
        lambda *args: captured_dfs.append(original_compare(*args)) or captured_dfs[0],
    )
    partner_df = create_literal_df(
        spark, partner_rows, f"partner_match_id bigint, {FIXTURE_SCHEMA}"
    )
    unmapped_df = partner_df.selectExpr(
        "partner_match_id", "bigint(NULL) AS match_id", "'unmapped' AS status"
    )
    matches_df = create_literal_df(
        spark, match_rows, f"match_id bigint, {FIXTURE_SCHEMA}"
    )
    assert_rows(
        suggestions.suggest_matches(partner_df, matches_df, unmapped_df), expected
    )
    assert captured_dfs[0].count() < 0.08 * len(match_rows) * len(partner_rows)
