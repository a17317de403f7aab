"""Tests that each pipeline stage applies its changes and preserves clean documents. Contact data is synthetic."""

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    with_conflicting_columns,
    apply_random_edits,
)
from tests.llm.test_bpe import tiktoken_ids
from tests.llm.test_language import make_sentence
from tests.support import assert_rows, collect_rows
from touchline.llm.queries import read_table
from touchline.operators.relational import create_literal_df
from touchline.sources.scratch import materialize

BENCHMARK_ITEM = make_sentence("aa", "item", 30)


def write_corpus(spark, corpus_dir, rows):
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string, lang string")
    with_conflicting_columns(
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_or_modifies_only_targeted_rows(spark, tmp_path):
    clean_rows = [
        (n, make_sentence(lang, n, 200), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    clean_rows += [
        (None, make_sentence("aa", -50, 90), None),
        (20, make_sentence("bb", -60, 40_000), "bb"),
    ]
    non_alpha_rows = [(30, None, "aa"), (31, "", None), (32, "1 2 3", "bb")]
    duplicate_rows = [
        (40, clean_rows[0][1], "aa"),
        (41, apply_random_edits(clean_rows[1][1], 0, 2), "bb"),
        clean_rows[2],
    ]
    contaminated_row = (50, f"{make_sentence('aa', -70, 99)} {BENCHMARK_ITEM}", "aa")
    prefix = make_sentence("bb", -80, 50)
    pii_row = (60, f"{prefix} be@bo.example", "bb")
    redacted_row = (60, f"{prefix} <EMAIL>", "bb")
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *non_alpha_rows, *duplicate_rows, contaminated_row, pii_row],
    )

    docs_df = read_table(spark, corpus_dir)
    remaining_by_stage = [
        [*duplicate_rows, contaminated_row, pii_row],
        [contaminated_row, pii_row],
        [pii_row],
        [redacted_row],
    ]
    for (_, stage), remaining_rows in zip(corpus_pipeline.STAGES, remaining_by_stage):
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert_rows(
            output_df.select("doc_id", "text", "lang", "n_chars"),
            [(*row, len(row[1])) for row in clean_rows + remaining_rows],
        )
        docs_df = output_df
    assert_extra_columns_preserved(docs_df)

    doc_ids, texts, _ = zip(*clean_rows, redacted_row)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    expected = [
        (doc_id, str(ids), len(ids), True)
        for doc_id, ids in zip(doc_ids, tiktoken_ids(texts))
    ]
    assert_rows(
        encoded_df.selectExpr("doc_id", "string(token_ids)", "n_tokens", "round_trip"),
        expected,
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
