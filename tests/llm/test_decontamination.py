"""Test alignment against a reference Smith-Waterman implementation, and detection of exact, edited and partial leaks."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    make_random_text,
)
from tests.support import assert_rows, collect_rows
from touchline.llm import queries
from touchline.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakCriteria,
    align,
    drop_contaminated,
    find_leaks,
)

ITEM = make_random_text(1, 40)
OTHER_ITEM = make_random_text(2, 20)


def smith_waterman(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if item_word == passage_word else -MISMATCH),
                    prev_row[j + 1] - GAP,
                    row[j] - GAP,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_alignment_matches_smith_waterman():
    rng = random.Random(0)
    pairs = [
        [rng.choices(range(4), k=rng.randrange(size)) for size in (15, 40)]
        for _ in range(500)
    ]
    alignments = align(
        *(pa.array(sequences, pa.list_(pa.int64())) for sequences in zip(*pairs))
    ).to_pylist()
    for (item, passage), alignment in zip(pairs, alignments):
        aligned_span = passage[alignment["start"] : alignment["end"]]
        assert (
            alignment["score"]
            == smith_waterman(item, passage)
            == smith_waterman(item, aligned_span)
        )


def test_alignment_peak_memory_is_below_half_the_batch_size():
    words = np.arange(20_000)
    passages = pa.array([words] * 200)
    excerpts = pa.array([words[start : start + 5] for start in range(200)])
    tracemalloc.start()
    alignments = align(excerpts, passages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert alignments.to_pylist() == [
        {"score": 5 * MATCH, "start": start, "end": start + 5} for start in range(200)
    ]
    assert peak_bytes < passages.nbytes / 2


def test_detects_exact_edited_and_partial_copies_without_false_positives(spark):
    words = ITEM.split()
    contaminated_rows = [
        (
            1,
            f"{make_random_text(3, 500)} {ITEM} {make_random_text(4, 500)} {OTHER_ITEM}",
        ),
        (2, ",\n".join(words).upper()),
        (3, f"{make_random_text(5, 50)} {apply_random_edits(ITEM, 0, 8)}"),
        (
            4,
            " ".join("changed" if i % 4 == 3 else word for i, word in enumerate(words)),
        ),
        (5, f"{make_random_text(6, 50_000)} {' '.join(words[10:25])}"),
        (None, OTHER_ITEM),
        (909, OTHER_ITEM),
        (909, OTHER_ITEM),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (
            6,
            f"{make_random_text(7, 99)} {' '.join(words[:5])} {make_random_text(8, 99)}",
        ),
        (7, " ".join(reversed(words))),
    ]
    docs = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    benchmark_df = with_conflicting_columns(
        items(
            spark,
            [
                (10, ITEM),
                (10, ITEM),
                (None, OTHER_ITEM),
                (12, None),
                (13, ""),
                (14, "x"),
            ],
        )
    )

    leaks_df = find_leaks(docs, benchmark_df)
    expected = [
        (1, 10),
        (1, None),
        (2, 10),
        (3, 10),
        (4, 10),
        (5, 10),
        (None, None),
        (909, None),
    ]
    assert_rows(leaks_df.select("doc_id", "item_id"), expected)
    spans_df = leaks_df.filter("doc_id = 1").select(
        "similarity", "start_word", "end_word"
    )
    assert_rows(spans_df, [(1, 500, 540), (1, 1040, 1060)])
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert decontaminated_df.columns == docs.columns
    assert_extra_columns_preserved(decontaminated_df)


def test_seeds_of_frequently_leaked_item_are_not_pruned(spark):
    docs = documents(spark, [(n, f"{OTHER_ITEM} n{n}") for n in range(12_000)])
    assert find_leaks(docs, items(spark, [(1, OTHER_ITEM)])).count() == 12_000


def test_template_threshold_excludes_matches_on_shared_prompt_only(spark):
    template = make_random_text(20, 25)
    questions = [(n, f"{template} {make_random_text(100 + n, 12)}") for n in range(40)]
    benchmark_df = items(
        spark,
        [
            *questions,
            *((100 + n, ITEM) for n in range(10)),
            (200, make_random_text(20, 5)),
        ],
    )
    docs = documents(
        spark,
        [
            (1, f"{template} {make_random_text(21, 50)}"),
            (2, questions[7][1]),
            (3, apply_random_edits(ITEM, 0, 4)),
        ],
    )
    assert find_leaks(docs, benchmark_df).filter("doc_id = 1").count() == 41
    expected = [(1, 200), (2, 200), (2, 7), *((3, 100 + n) for n in range(10))]
    assert_rows(
        find_leaks(docs, benchmark_df, LeakCriteria(template_items=5)).select(
            "doc_id", "item_id"
        ),
        expected,
    )


def test_empty_documents_or_benchmark_yield_no_leaks(spark):
    assert (
        collect_rows(find_leaks(documents(spark, []), items(spark, [(1, ITEM)]))) == []
    )
    assert collect_rows(
        drop_contaminated(documents(spark, [(1, ITEM)]), items(spark, []))
    ) == [(1, ITEM)]


def test_leak_query_finds_all_verbatim_copies_in_sample_data(spark, sample_feeds):
    doc_rows, benchmark_rows = (
        collect_rows(queries.read_table(spark, sample_feeds, name))
        for name in ("documents", "benchmark")
    )
    verbatim_pairs = {
        (doc[0], item[0])
        for doc in doc_rows
        for item in benchmark_rows
        if item[1] in doc[1]
    }
    detected_pairs = set(
        collect_rows(
            queries.benchmark_leaks(spark, sample_feeds).select("doc_id", "item_id")
        )
    )
    assert (
        verbatim_pairs
        and verbatim_pairs <= detected_pairs
        and len(detected_pairs) < 2 * len(verbatim_pairs)
    )
