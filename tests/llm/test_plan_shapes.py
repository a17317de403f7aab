"""Tests for physical plan properties that matter at scale but go unnoticed on small corpora."""

import re

import pyarrow as pa
import pytest

from touchline.llm import (
    bpe,
    chat,
    decontamination,
    fingerprints,
    language,
    pii,
    sharding,
    substrings,
)
from touchline.llm.queries import read_table
from touchline.sources.scratch import CheckpointManager

MAP_OPERATORS = {
    "encode": lambda docs_df: bpe.encode(
        docs_df, {bytes([n]): n for n in range(256)}
    ).where("size(token_ids) > 5"),
    "personal data": lambda docs_df: pii.find_spans(docs_df).where("size(pii) > 0"),
    "language": lambda docs_df: language.filter_by_language(
        docs_df, language.LanguageModel(pa.array(["a"]), ["aa"], 0)
    ),
}
NATIVE_OPERATORS = {
    "sharding": (
        "documents",
        lambda docs_df: sharding.assign_shards(
            docs_df, sharding.build_uniform_layout(16)
        ),
    ),
    "chat": (
        "conversations",
        lambda turns_df: chat.audit_examples(chat.expand_replies(turns_df)),
    ),
    "fingerprints": (
        "documents",
        lambda docs_df: fingerprints.with_changes(docs_df, "text", "source"),
    ),
}


@pytest.fixture
def plan_of(spark, sample_feeds, capsys, monkeypatch):
    """Return a function that captures the physical plans of an operator and all of its checkpoints."""
    original_store = CheckpointManager.store

    def explain_and_store(checkpoints, df, *superseded):
        df.explain()
        return original_store(checkpoints, df, *superseded)

    def capture_plans(table, operator):
        capsys.readouterr()
        operator(read_table(spark, sample_feeds, table)).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(CheckpointManager, "store", explain_and_store)
    return capture_plans


@pytest.mark.parametrize("name", MAP_OPERATORS)
def test_filtered_map_operator_avoids_shuffle_and_evaluates_udf_once(plan_of, name):
    plan = plan_of("documents", MAP_OPERATORS[name])
    assert (
        "Exchange" not in plan
        and plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operators_use_no_python_udfs(plan_of, name):
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|NestedLoop|Cartesian",
        plan_of(*NATIVE_OPERATORS[name]),
    )


def test_short_conversations_are_expanded_and_audited_with_one_shuffle(plan_of):
    plan = plan_of(
        "conversations",
        lambda turns_df: chat.audit_examples(
            chat.expand_replies_by_length(turns_df)[0]
        ),
    )
    assert plan.count("Exchange") == 1


def test_search_operators_avoid_cross_joins_and_single_partition_shuffles(
    spark, sample_feeds, plan_of
):
    benchmark_df = read_table(spark, sample_feeds, "benchmark")
    for operator in (
        substrings.remove_repeats,
        lambda docs_df: decontamination.find_leaks(docs_df, benchmark_df),
    ):
        assert not re.search(
            "SinglePartition|NestedLoop|Cartesian", plan_of("documents", operator)
        )
