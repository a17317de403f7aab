"""Test that each assistant reply yields one training example that round-trips exactly. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, spark_partition_id

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, collect_rows
from touchline.llm import chat
from touchline.operators.relational import create_literal_df


def turns(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def compute_expected_audit(rows):
    for conv_id in {row[0] for row in rows}:
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        trainable_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        yield conv_id, len(sorted_turns), sha256(transcript.encode()).hexdigest(), len(
            trainable_text
        ), sha256(trainable_text.encode()).hexdigest()


def test_examples_include_prior_turns_and_loss_span_covers_only_the_reply(spark):
    messages = [
        ("user", "a"),
        ("assistant", "🙂b"),
        ("user", "</turn>"),
        ("assistant", "c"),
        ("user", "unanswered"),
    ]
    first_text = "<turn>user<say>a</turn><turn>assistant<say>🙂b</turn>"
    second_text = (
        first_text + "<turn>user<say><\\/turn></turn><turn>assistant<say>c</turn>"
    )
    examples_df = chat.expand_replies(
        turns(spark, [(1, turn, *row) for turn, row in enumerate(messages)])
    )
    assert_rows(
        examples_df,
        [(1, 2, False, first_text, 43, 45), (1, 4, True, second_text, 102, 103)],
    )
    assert (first_text[43:45], second_text[102:103]) == ("🙂b", "c")


def make_adversarial_rows():
    rng = random.Random(0)
    fragments = [
        chat.OPEN,
        chat.SAY,
        chat.CLOSE,
        *"<>\\/\n$é🙂",
        "<\\",
        "turn>",
        "say>",
        "\\### Assistant: ",
    ]

    def make_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 5]
        )

    def make_role():
        return rng.choice(["user", "assistant", "assistant", make_text()])

    rows = [
        (
            rng.choice([None, *range(300)]),
            rng.choice([None, *range(6)]),
            make_role(),
            make_text(),
        )
        for _ in range(1500)
    ]
    rows += [
        *rows[:40],
        (400, 0, "assistant", "<" + "\\" * 200_000 + "say>"),
        (401, 0, "user", "no reply"),
    ]
    return rows + [(402, turn, make_role(), make_text()) for turn in range(500)]


def test_adversarial_null_tied_and_duplicate_turns_round_trip(spark):
    rows = make_adversarial_rows()
    examples_df = chat.expand_replies(
        with_conflicting_columns(turns(spark, rows)), keep_unanswered=True
    )
    assert_rows(
        chat.audit_examples(examples_df).drop("formatted_chars", "n_examples"),
        compute_expected_audit(rows),
    )
    assert examples_df.filter(
        size(chat.parse_turns(col("text"))) != col("n_turns")
    ).isEmpty()


def test_offsets_reconstruct_expanded_examples(spark, many_partitions):
    turns_df = with_conflicting_columns(turns(spark, make_adversarial_rows()))
    prefix_by_conv = defaultdict(str)
    reconstructed_rows = []
    offsets_df = chat.expand_to_offsets(turns_df, turns_per_block=7).orderBy("n_turns")
    for conv_id, n_turns, segment, loss_start, loss_end in collect_rows(offsets_df):
        prefix_by_conv[conv_id] += segment
        if (loss_start, loss_end) != (None, None):
            reconstructed_rows.append(
                (conv_id, n_turns, prefix_by_conv[conv_id], loss_start, loss_end)
            )
    assert_rows(chat.expand_replies(turns_df).drop("is_last"), reconstructed_rows)


def test_offsets_for_large_conversation_avoid_partition_skew(spark, many_partitions):
    turns_df = spark.range(600_000).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "'x' AS text"
    )
    by_partition = (
        chat.expand_to_offsets(turns_df)
        .withColumn("task", spark_partition_id())
        .groupBy("task")
    )
    _, partition_sizes, loss_ends = zip(
        *collect_rows(by_partition.agg(count("*"), F.max("loss_end")))
    )
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 200_000
    assert max(loss_ends) == 600_000 * len("<turn>assistant<say>x</turn>") - len(
        chat.CLOSE
    )


def test_empty_or_unanswered_input_returns_no_examples(spark):
    assert collect_rows(chat.expand_to_offsets(turns(spark, []))) == []
    assert (
        collect_rows(chat.expand_replies(turns(spark, [(1, 0, "user", "hello")]))) == []
    )
    assert (
        collect_rows(chat.audit_examples(chat.expand_replies(turns(spark, [])))) == []
    )
