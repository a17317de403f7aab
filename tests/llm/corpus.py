"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import create_map, lit

from tests.support import collect_rows
from touchline.functions.text import quoted
from touchline.operators.relational import create_literal_df

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    *"row node size group block family score computed position text_key spans keep salt order origin first".split(),
    *"is_first leaks redacted identified changes json fact_id n a b words cells c d _salt _range _serial".split(),
    "Token_Ids",
    "dotted.name",
    "back`tick",
]


def make_random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Apply `n_edits` random word substitutions, deletions or insertions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"e{rng.random()}"], [words[index], f"e{rng.random()}"]]
        )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "x"),
    (905, "Ünïcödé ΣΑΣ 漢字かな 🙂🙂 é ́ it's \x00\x01\x1c\x85  ½ ١٢٣ <|endoftext|>"),
    (906, "a" * 70_000),
    (907, make_random_text(907, 60_000)),
    (908, make_random_text(908, 30)),
    (908, make_random_text(908, 30)),
    (909, make_random_text(909, 30)),
    (909, make_random_text(910, 30)),
    (None, make_random_text(911, 30)),
    (None, None),
    (-(2**63), make_random_text(912, 30)),
    (2**63 - 1, make_random_text(913, 30)),
]


def documents(spark, rows, n_partitions=3):
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df):
    """Add extra columns whose names collide with the operators' internal columns."""
    unhashable_col = create_map(lit(1), lit(2)).alias("map")
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS), unhashable_col
    )


def assert_extra_columns_preserved(result_df, replaced=()):
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]
    assert set(collect_rows(result_df.select(*map(quoted, preserved_columns)))) == {
        tuple(preserved_columns)
    }
