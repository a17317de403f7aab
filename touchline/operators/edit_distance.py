"""Generate candidate pairs for edit-distance matching without comparing every pair of strings.

Each string is split into `max_edits + 1` segments. At least one segment is unchanged by the edits and stays
near its original offset, so an equi-join of segments with substrings has no false negatives (Li, Deng, Wang
and Feng, "Pass-Join", 2011). This also distributes a skewed block across many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from touchline.operators.relational import create_literal_df
from touchline.operators.skew import salted_join

# A frequent segment, such as the suffix of "United", matches many substrings, so limit its rows per task.
SEGMENTS_PER_TASK = 250


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate pairs with the same `block`, including all whose `text` is within `max_edits` edits.

    The result contains the remaining columns of both inputs. A pair can appear once per segment, and the
    caller must still verify its edit distance.
    """
    num_segments = max_edits + 1
    exploded = left.selectExpr(
        "*", "length(text) AS _length", f"explode(sequence(0, {max_edits})) AS _piece"
    )
    segments = exploded.selectExpr(
        "*", f"int(_piece * _length div {num_segments}) AS _start"
    ).selectExpr(
        "* EXCEPT (text)",
        f"substring(text, _start + 1, int((_piece + 1) * _length div {num_segments}) - _start) AS _letters",
    )

    # The broadcast table's size depends only on max_edits: about 1,000 rows for max_edits=8.
    offsets = create_literal_df(
        left.sparkSession,
        _places(max_edits),
        "_rest int, _piece int, _shift int, _stretch int",
    )
    right_with_length = right.selectExpr(
        "*", "length(text) AS _other_length", f"length(text) % {num_segments} AS _rest"
    )
    probes = (
        right_with_length.join(broadcast(offsets), "_rest")
        .selectExpr(
            "* EXCEPT (_rest, _shift, _stretch)",
            f"int(_other_length div {num_segments}) * _piece + _shift AS _found",
            f"int(_other_length div {num_segments}) + _stretch AS _width",
        )
        .filter("_found >= 0 AND _width >= 0 AND _found + _width <= _other_length")
        .selectExpr(
            "* EXCEPT (text, _width)", "substring(text, _found + 1, _width) AS _letters"
        )
    )

    # A true match has an unchanged segment i with at most i edits before it and max_edits - i after it.
    shift_expr = "(_found - _start)"
    position_filter = f"abs({shift_expr}) <= _piece AND abs(_other_length - _length - {shift_expr}) <= {max_edits} - _piece"
    join_keys = ["block", "_piece", "_letters"]
    # Force a sort-merge join: Spark's size estimates ignore the row fan-out and could trigger a broadcast.
    pairs = salted_join(
        segments, probes, join_keys, rows_per_task=SEGMENTS_PER_TASK, strategy="merge"
    )
    return pairs.filter(position_filter).drop(
        *join_keys, "_length", "_start", "_other_length", "_found"
    )


def _places(max_edits: int) -> list[tuple[int, int, int, int]]:
    """Return the substring offsets to probe, as (length remainder, segment index, shift, stretch) tuples.

    With `q, remainder = divmod(length, num_segments)`, segment i of a similar string may match the
    substring of length q + stretch that starts at i * q + shift.
    """
    num_segments = max_edits + 1
    offsets = set()
    for remainder in range(num_segments):
        for segment in range(num_segments):
            for prefix_delta in range(-segment, segment + 1):
                for suffix_delta in range(segment - max_edits, max_edits - segment + 1):
                    left_remainder = remainder - prefix_delta - suffix_delta
                    start = segment * left_remainder // num_segments
                    end = (segment + 1) * left_remainder // num_segments
                    offsets.add((remainder, segment, start + prefix_delta, end - start))
    return sorted(offsets)
