"""Convert conversations into training examples, one per reply, using built-in Spark expressions.

Each turn is formatted as `<turn>role<say>text</turn>`. If a role or text contains one of these three markers,
it is escaped with a backslash after the `<`, and a marker that already has backslashes gets one more. All other
content is unchanged, so text cannot inject a turn and escaping is always reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from touchline.llm.batches import text_or_empty
from touchline.operators.ranking import with_global_row_number
from touchline.operators.relational import aggregate, union_all

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:/?turn|say)>)"


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def expand_replies(
    turns: DataFrame, trainable_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per `trainable_role` turn from (conv_id, turn, role, text) rows.

    Returns (conv_id, n_turns, is_last, text, loss_start, loss_end). `text` contains the first `n_turns`
    turns, and only the code points in [`loss_start`, `loss_end`), the last turn's text, are trainable.
    Turns after the last reply are dropped, unless `keep_unanswered` adds an example with an empty loss mask.

    Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty, null ids form one conversation, and extra columns are ignored.
    The last example contains the whole conversation, which must therefore fit in a single value.
    `expand_to_offsets` has no such limit.
    """
    return union_all(expand_replies_by_length(turns, trainable_role, keep_unanswered))


def expand_replies_by_length(
    turns: DataFrame,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 64,
) -> list[DataFrame]:
    """Return the `expand_replies` examples as two DataFrames, for short and long conversations respectively.

    Short conversations are expanded without repartitioning, so grouping their examples by `conv_id` needs no shuffle.
    Output size is quadratic in conversation length, so conversations with more than `examples_per_task` examples
    are split into chunks of that size and repartitioned across the cluster.
    """
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(struct(*_turn_sort_keys()))).alias("turns")
    )

    def build_target(turn: Column, index: Column) -> Column:
        is_trainable = turn["role"] == trainable_role
        reply_chars = when(is_trainable, length(escape(turn["text"]))).otherwise(0)
        is_target = is_trainable | (lit(keep_unanswered) & (index + 1 == size("turns")))
        return when(
            is_target,
            struct((index + 1).alias("n_turns"), reply_chars.alias("reply_chars")),
        )

    conversation_targets = conversations.select(
        "conv_id",
        transform("turns", _format_turn).alias("written"),
        array_compact(transform("turns", build_target)).alias("targets"),
    ).withColumn("last", expr("try_element_at(targets, -1).n_turns"))
    is_long = size("targets") > examples_per_task
    chunked_targets = (
        conversation_targets.filter(is_long)
        .withColumn(
            "first", explode(sequence(lit(1), size("targets"), lit(examples_per_task)))
        )
        .withColumn("targets", F.slice("targets", col("first"), examples_per_task))
        .repartition("conv_id", "first")
        .drop("first")
    )
    return [
        _build_examples(conversation_targets.filter(~is_long)),
        _build_examples(chunked_targets),
    ]


def expand_to_offsets(
    turns: DataFrame, trainable_role: str = "assistant", turns_per_block: int = 10_000
) -> DataFrame:
    """Represent the `expand_replies` examples as offsets, following the same rules but emitting each turn once.

    Returns (conv_id, n_turns, piece, loss_start, loss_end) per turn, where `n_turns` is its position in the
    conversation. A reply represents the example formed by concatenating all pieces up to and including its own,
    and its loss offsets are relative to that text. Other turns have null offsets.

    Turns are numbered by a range-partitioned sort and running totals are computed per block, so no conversation
    has to fit in a single task.
    """
    normalized_turns = turns.select(
        "conv_id", *_turn_sort_keys(), spark_partition_id().alias("origin")
    )
    formatted_turns = with_global_row_number(
        normalized_turns, normalized_turns.columns
    ).select(
        expr(
            f"(conv_id AS conv_id, position div {turns_per_block:d} AS number) AS block"
        ),
        "position",
        _format_turn(struct("role", "text")).alias("piece"),
        when(col("role") == trainable_role, length(escape(col("text")))).alias(
            "reply_chars"
        ),
    )
    conversation_window = "OVER (PARTITION BY block.conv_id ORDER BY block.number)"
    block_offsets = aggregate(
        formatted_turns, ["block"], "count(*) AS turns", "sum(length(piece)) AS chars"
    ).selectExpr(
        "block",
        *(
            f"sum({name}) {conversation_window} - {name} AS {name}_before"
            for name in ("turns", "chars")
        ),
    )
    block_window = "OVER (PARTITION BY block ORDER BY position)"
    text_end = f"chars_before + sum(length(piece)) {block_window} - {len(CLOSE)}"
    return formatted_turns.join(block_offsets, "block").selectExpr(
        "block.conv_id",
        f"turns_before + count(*) {block_window} AS n_turns",
        "piece",
        f"{text_end} - reply_chars AS loss_start",
        f"if(reply_chars IS NULL, NULL, {text_end}) AS loss_end",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into the original (role, text) of each turn."""
    formatted_turns = split(text, CLOSE)
    turn_parts = transform(
        array_remove(formatted_turns, ""), lambda turn: split(turn, f"{OPEN}|{SAY}")
    )
    return transform(
        turn_parts,
        lambda parts: struct(
            unescape(parts[1]).alias("role"), unescape(parts[2]).alias("text")
        ),
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts for reconciling examples with their source turns.

    `turns_sha256` hashes the role and text of each turn in the last example, each followed by a newline.
    `loss_sha256` hashes the trainable text of all examples in order.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_examples = examples.withColumn(
        "turns", when(col("is_last"), parse_turns(col("text")))
    ).select(
        "conv_id",
        array_size("turns").cast("long").alias("n_read"),
        sha2(array_join(lines, ""), 256).alias("digest"),
        struct("n_turns", trainable_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    totals = parsed_examples.groupBy("conv_id").agg(
        F.max("n_read").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        concat_ws("", sort_array(collect_list("reply"))["text"]).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return totals.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def _turn_sort_keys() -> list[Column]:
    role = coalesce(col("role").cast("string"), lit(""))
    return [
        isnull("turn").alias("unnumbered"),
        col("turn"),
        role.alias("role"),
        text_or_empty().alias("text"),
    ]


def _build_examples(conversation_targets: DataFrame) -> DataFrame:
    targets = conversation_targets.selectExpr(
        "conv_id", "written", "last", "inline(targets)"
    )
    return targets.withColumn(
        "text", expr("concat_ws('', slice(written, 1, n_turns))")
    ).selectExpr(
        "conv_id",
        "bigint(n_turns) AS n_turns",
        "n_turns = last AS is_last",
        "text",
        f"bigint(length(text) - {len(CLOSE)} - reply_chars) AS loss_start",
        f"bigint(length(text) - {len(CLOSE)}) AS loss_end",
    )


def _format_turn(turn: Column) -> Column:
    return concat(
        lit(OPEN), escape(turn["role"]), lit(SAY), escape(turn["text"]), lit(CLOSE)
    )
