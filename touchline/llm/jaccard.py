"""Exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

If A is the text-by-shingle incidence matrix, A times its transpose gives every pairwise overlap. Almost all
overlaps are below the threshold, so rows are grouped into blocks and only candidate tiles are computed:

1. Prefix filtering: shingles are sorted rarest first. Two similar texts must share several shingles within a
   prefix whose length depends on their sizes (Bayardo et al., 2007; Xiao et al., 2008; Wang et al., 2012). Only
   these prefixes are shuffled, and a text is kept only if enough of its prefix is shared with texts of
   compatible size.
2. Clustering: texts that share a high-frequency shingle are clustered around a central text. Every other text
   forms a singleton group, so no shingle pairs more than a few texts.
3. Pruning: multiplying the groups' prefixes accumulates overlap counts. Pairs of groups that cannot reach the
   overlap required for their sizes are discarded.
4. Verification: each group is multiplied with its remaining partners over full shingle sets, block by block.

Identical texts share one row of A. Texts are identified by 64-bit hashes and shingles by 58-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json

from touchline.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    unique_column_name,
    slice_text_batches,
)
from touchline.llm.lookup import (
    BroadcastBloomFilter,
    join_on_doc_key,
    select_keyed_texts,
    text_key,
)
from touchline.llm.words import ASCII_LOWER, ngram_hashes, split_words
from touchline.operators.graphs import connected_components, compute_component_labels
from touchline.operators.ranking import with_group_row_number
from touchline.operators.relational import aggregate
from touchline.operators.skew import salted_join
from touchline.sources.scratch import materialize

# Target number of texts per block. Blocks hold fewer if the texts have over a thousand shingles each.
BLOCK_TEXTS = 256
_SHINGLES_PER_TEXT = 1024
_PANEL_COLUMNS = 4096
_SHINGLE_BITS, _SKETCH_CELLS = 58, 1 << 22
# Ranks below this are reserved for shingles with no observed repeats.
_FIRST_REPEATED_RANK = 16
# Texts are clustered when they share a shingle with more prefix entries than this.
_SMALL_GROUP_SIZE = 8
# Shingles observed at least this often are salted, so their entries are never collected in a single task.
_FREQUENCY_THRESHOLD = 64


def find_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return (doc_id, text_key, n_shingles, component_id, component_size, is_first) for each input row.

    Words are split on ASCII whitespace, and A-Z are lowercased. Each text is represented by its set of shingles; a
    text shorter than one shingle is treated as a single shingle. Texts are linked if their Jaccard similarity is at
    least `threshold`, and `component_id` is the minimum `doc_id` in the connected component. Null texts and texts
    without words are never linked.

    Duplicate rows are preserved. To determine `is_first`, null ids sort last and ties are broken by a hash of the
    text. Extra columns are ignored.

    Diagonal tiles are computed first. Large components found this way need no further internal comparisons, so the
    cost of a group of near-duplicates is linear in its size. Only members that narrowly miss the threshold are
    still compared with all the others, in tiles of bounded size.
    """
    tiled_join = _TiledSimilarityJoin(docs, shingle_words, threshold, block_texts)
    diagonal_links = materialize(
        tiled_join.multiply(
            tiled_join.diagonal_tiles(), _spanning_links, "a bigint, b bigint"
        )
    )
    tiles = tiled_join.remaining_tiles(connected_components(diagonal_links))
    labels = connected_components(
        diagonal_links.union(
            tiled_join.multiply(tiles, _spanning_links, "a bigint, b bigint")
        )
    )

    labelled = tiled_join.rows.filter("size > 0").join(labels, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    component_stats = aggregate(
        labelled,
        ["component"],
        "min(struct(doc_id IS NULL, doc_id, node)) AS first",
        "count(*) AS n",
    )
    # Spark can split a skewed key when joining a materialized table, but not when joining directly to an aggregate.
    nonempty_docs = labelled.join(
        materialize(component_stats.filter("n > 1")), "component", "left"
    ).selectExpr(
        "doc_id",
        "node",
        "size",
        "coalesce(first.doc_id, doc_id)",
        "coalesce(n, 1)",
        "n IS NULL OR doc_id <=> first.doc_id AND node = first.node",
    )
    empty_docs = tiled_join.rows.filter("size = 0").selectExpr(
        "doc_id", "node", "size", "doc_id", "1L", "true"
    )
    return nonempty_docs.union(empty_docs).toDF(
        "doc_id", "text_key", "n_shingles", "component_id", "component_size", "is_first"
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return one (key_a, key_b, similarity) row for each linked pair of distinct texts.

    Links are defined as in `find_duplicate_components`, and the keys are its `text_key` values. A group of
    near-duplicates produces a quadratic number of pairs, which `find_duplicate_components` avoids.
    """
    tiled_join = _TiledSimilarityJoin(docs, shingle_words, threshold, block_texts)
    return tiled_join.multiply(
        tiled_join.all_tiles(),
        _all_links,
        "key_a bigint, key_b bigint, similarity double",
    )


def link_counts(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return (doc_id, text_key, n_links) for each input row, where `n_links` counts the other rows linked to it.

    Links are defined as in `find_duplicate_components`. Identical texts and duplicate rows count as links, and a row
    without words has none. Each tile emits one count per text instead of pairs, but unlike in
    `find_duplicate_components`, every tile within a group of near-duplicates must be computed.
    """
    tiled_join = _TiledSimilarityJoin(docs, shingle_words, threshold, block_texts)
    duplicates = materialize(
        aggregate(
            tiled_join.rows.filter("size > 0"), ["node"], "count(*) AS copies"
        ).filter("copies > 1")
    )
    tiles = tiled_join.all_tiles().join(duplicates, "node", "left").fillna(1, "copies")
    partial_counts = tiled_join.multiply(
        tiles, _count_linked_rows, "node bigint, n bigint"
    )
    totals = materialize(
        aggregate(
            partial_counts.union(duplicates.selectExpr("node", "copies - 1")),
            ["node"],
            "sum(n) AS n",
        )
    )
    with_counts = salted_join(tiled_join.rows, totals, ["node"], "left")
    return with_counts.selectExpr(
        "doc_id", "node AS text_key", "coalesce(n, 0) AS n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each component from `find_duplicate_components`, preserving all columns.

    Rows without words are always kept. If several rows share the first id and text, the one whose JSON
    representation sorts first is kept.
    """
    duplicates = find_duplicate_components(docs, shingle_words, threshold).filter(
        "component_size > 1"
    )
    key_counts = aggregate(
        duplicates, ["doc_id", "text_key", "is_first"], "count(*) AS n"
    )
    flag_col = unique_column_name(docs, "is_first")
    duplicate_keys = materialize(
        key_counts.filter("n > 1 OR NOT is_first")
        .drop("n")
        .withColumnRenamed("is_first", flag_col)
    )
    unique_docs = (
        join_on_doc_key(docs, duplicate_keys)
        .filter(f"{flag_col} IS NULL")
        .drop(flag_col)
    )
    if duplicate_keys.filter(flag_col).isEmpty():
        return unique_docs
    tied_docs = join_on_doc_key(docs, duplicate_keys.filter(flag_col), "inner").drop(
        flag_col
    )
    candidates = tied_docs.select("doc_id", text_key(), struct("*").alias("row"))
    first_rows = with_group_row_number(
        candidates.withColumn("json", to_json("row")),
        ["doc_id", "text_key"],
        ["json"],
        limit=1,
    )
    return unique_docs.union(first_rows.select("row.*"))


def shingle_sets(
    texts: pa.Array, shingle_words: int, ranks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, distinct shingle hashes of each text.

    If `ranks` gives the rank of each sketch cell, a shingle's rank is packed into the bits above its hash. Among
    shingles with no observed repeats, longer ones rank first because long words are rare.
    """
    words = split_words(texts, ASCII_LOWER)
    word_counts = words.counts()
    # Pad each text so that a short text still produces one complete shingle.
    pad_indices = np.repeat(words.bounds[1:], shingle_words - 1)
    n_shingles = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    positions = concat_ranges(
        words.bounds[:-1] + (shingle_words - 1) * np.arange(len(word_counts)),
        n_shingles,
    )
    shingles = ngram_hashes(np.insert(words.hashes(), pad_indices, 0), shingle_words)[
        positions
    ] >> np.uint64(64 - _SHINGLE_BITS)
    if ranks is not None:
        char_offsets = lengths_to_offsets(
            np.insert(words.ends - words.starts, pad_indices, 0)
        )
        length_rank = np.clip(
            22
            - 2
            * (char_offsets[shingle_words:] - char_offsets[:-shingle_words])[positions]
            // shingle_words,
            0,
            _FIRST_REPEATED_RANK - 1,
        )
        rank = np.maximum(
            ranks[shingles.view(np.int64) & _SKETCH_CELLS - 1], length_rank
        )
        shingles |= rank.view(np.uint64) << np.uint64(_SHINGLE_BITS)
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
    )
    return offsets - np.searchsorted(duplicate_indices, offsets), np.delete(
        shingles, duplicate_indices
    ).view(np.int64)


class _TiledSimilarityJoin:
    """Plans and computes tiles from materialized tables. `node` is a text's key and `size` is its shingle count."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, block_texts: int
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._words = shingle_words
        self._block_texts = block_texts
        self._ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._texts = select_keyed_texts(docs).withColumnRenamed("text_key", "node")
        self.rows, sketch = _compute_shingle_stats(self._texts, shingle_words)
        self._entries = materialize(
            _shared_prefixes(self._texts, shingle_words, self._ratio, sketch)
        )

        # Each high-frequency shingle votes for a cluster centre: the text in which it sorts earliest,
        # which is the one with the least unique content.
        centre_expr = "max(struct(rest / size, node)).node AS centre"
        shingle_stats = aggregate(
            self._entries, ["shingle"], centre_expr, "count(*) AS n"
        )
        votes = self._entries.join(
            materialize(shingle_stats.filter(f"n > {_SMALL_GROUP_SIZE}")),
            "shingle",
            "left",
        )
        clusters = aggregate(
            votes, ["node", "size"], "max(rest) AS rest", "mode(centre, true) AS group"
        )
        self._families = self._with_blocks(clusters.filter("group IS NOT NULL"))

    def diagonal_tiles(self) -> DataFrame:
        """Return the tiles that pair each block of a cluster with itself.

        To connect the blocks, each also includes the cluster centre and a sample of texts from other blocks.
        """
        replica_block = (
            "if(shiftright(node, 32) & 7 = 0, pmod(xxhash64(node), blocks), block)"
        )
        assignments = self._families.withColumn(
            "block", expr("pmod(node, blocks)")
        ).selectExpr(
            "group",
            f"inline(array((node, block), (group AS node, block), (node, {replica_block} AS block)))",
        )
        side_flags = "true AS on_left", "true AS on_right", "true AS own"
        return assignments.distinct().selectExpr(
            "group", "block", "block AS partner_block", "node", *side_flags
        )

    def remaining_tiles(self, labels: DataFrame) -> DataFrame:
        """Return tiles that may link texts not yet connected by the diagonal tiles' (node, component) `labels`."""
        large_components = aggregate(labels, ["component"], "count(*) AS n").filter(
            f"n > {self._block_texts // 4}"
        )
        labelled = self._families.join(
            labels.join(materialize(large_components), "component", "left_semi"),
            "node",
            "left",
        )
        group_expr = "coalesce(component, xxhash64(group))"
        is_open = "component IS NULL AND blocks > 1"
        members = labelled.selectExpr(
            "node", "size", "rest", f"{group_expr} AS group", f"{is_open} AS open"
        )
        return self._tiles_between(self._with_blocks(members))

    def all_tiles(self) -> DataFrame:
        return self._tiles_between(self._families.withColumn("open", lit(True)))

    def multiply(
        self, tiles: DataFrame, build_output: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Find the links in each tile and apply `build_output` to them. Only texts used by a tile are shuffled."""
        shingle_words = self._words
        threshold = self._ratio

        def find_links(tile: pa.Table) -> pa.Table:
            offsets, shingles = shingle_sets(
                tile["text"].combine_chunks(), shingle_words
            )
            nodes = tile["node"].to_numpy()
            in_group = tile["own"].to_numpy()
            sizes = np.diff(offsets)
            left, right = (
                np.flatnonzero(tile[side].to_numpy())
                for side in ("on_left", "on_right")
            )
            overlap = _intersection_sizes(sizes, shingles, left, right)
            union = sizes[left, None] + sizes[right] - overlap
            # Pairs within the tile's own group appear in both orders, so keep only one.
            pair_mask = ~in_group[right] | (nodes[left, None] < nodes[right])
            a, b = np.nonzero(
                pair_mask
                & (overlap * threshold.denominator >= union * threshold.numerator)
            )
            return build_output(tile, left[a], right[b], overlap[a, b] / union[a, b])

        tiles = materialize(tiles)
        maybe_in_tile = BroadcastBloomFilter(tiles.select("node")).may_hold(col("node"))
        texts = (
            self._texts.filter(maybe_in_tile)
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        return (
            tiles.join(texts, "node")
            .groupBy("group", "block", "partner_block")
            .applyInArrow(find_links, schema)
        )

    def _blocks_needed(self) -> str:
        return f"ceil(sum(greatest(size, {_SHINGLES_PER_TEXT})) / {_SHINGLES_PER_TEXT * self._block_texts})"

    def _suffices(self, overlap: str, total_size: str) -> str:
        """Return a SQL predicate for whether `overlap` links two texts whose sizes sum to `total_size`."""
        num = self._ratio.numerator
        denom = self._ratio.denominator
        return f"({overlap}) * {denom + num} >= ({total_size}) * {num}"

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        """Add a `blocks` column with the number of blocks that each member's group is partitioned into."""
        members = materialize(members)
        large_groups = materialize(
            aggregate(members, ["group"], f"{self._blocks_needed()} AS blocks").filter(
                "blocks > 1"
            )
        )
        return members.join(large_groups, "group", "left").fillna(1, "blocks")

    def _partners(self, members: DataFrame) -> DataFrame:
        """Return candidate (group, partner) pairs with enough prefix overlap, and the minimum text size in each.

        The `partner` is the smaller of the two groups. A group is paired with itself if it is still `open`.
        An ungrouped text uses its node as its group id.
        """
        num = self._ratio.numerator
        denom = self._ratio.denominator
        suffix_ratio = self._ratio - _prefix_margin(self._ratio)
        entries = self._entries.join(members.drop("size", "rest"), "node", "left")
        side_expr = (
            "(coalesce(blocks, 0) AS blocks, coalesce(group, node) AS id) AS side"
        )
        size_aggs = "min(size) AS least", "max(size) AS most", "max(rest) AS rest"
        group_entries = aggregate(entries, ["shingle", side_expr, "open"], *size_aggs)
        size_filter = f"x.least * {num} <= y.most * {denom} AND y.least * {num} <= x.most * {denom}"
        join_condition = f"x.shingle = y.shingle AND {size_filter} AND (x.side > y.side OR x.side = y.side AND x.open)"
        pairs = aggregate(
            group_entries.alias("x").join(
                group_entries.alias("y"), expr(join_condition)
            ),
            ["x.side AS host", "y.side AS guest"],
            "count(*) AS shared",
            "min(x.least) AS group_size",
            "min(y.least) AS partner_size",
            "min(x.least + y.least) AS sizes",
            f"(max(greatest(x.most, y.most)) * {suffix_ratio.numerator} - 1) div {suffix_ratio.denominator} AS longest_suffix",
            "max(least(x.rest, y.rest)) AS after_first",
            "min(least(x.rest, y.rest)) AS after_last",
        )
        # The last shared entry is only known when both sides are single texts.
        max_overlap = "least(shared + longest_suffix, 1 + after_first, if(host.blocks = 0, shared + after_last, NULL))"
        return pairs.filter(self._suffices(max_overlap, "sizes")).selectExpr(
            "host.id AS group",
            "greatest(1, host.blocks) AS blocks",
            "guest.id AS partner",
            "group_size",
            "partner_size",
        )

    def _tiles_between(self, members: DataFrame) -> DataFrame:
        """Return the tiles that pair each group's blocks with blocks built from all its partners.

        Batching partners into shared blocks lets a group be shuffled once for many small partners. A member is
        pruned if it has too many unique shingles to link with even the smallest text on the other side.
        """
        partner_members = members.selectExpr("group AS partner", "node", "size", "rest")
        partners = self._partners(members).join(partner_members, "partner", "left")
        partners = partners.filter(
            f"node IS NULL OR {self._suffices('1 + rest', 'size + group_size')}"
        )
        node_exprs = (
            "coalesce(node, partner) AS node",
            "coalesce(size, partner_size) AS size",
        )
        partner_nodes = materialize(
            partners.selectExpr(
                "group", "blocks", *node_exprs, "partner = group AS own"
            )
        )
        partner_aggs = (
            f"{self._blocks_needed()} AS partner_blocks",
            "min(size) AS partner_size",
        )
        group_stats = materialize(
            aggregate(partner_nodes, ["group", "blocks"], *partner_aggs)
        )
        group_members = group_stats.join(members.drop("blocks"), "group", "left")
        left = group_members.filter(
            f"node IS NULL OR {self._suffices('1 + rest', 'size + partner_size')}"
        ).selectExpr(
            "group",
            "pmod(coalesce(node, 0), blocks) AS block",
            "explode(sequence(0, partner_blocks - 1)) AS partner_block",
            "coalesce(node, group) AS node",
            "true AS on_left",
            "false AS on_right",
            "true AS own",
        )
        right = partner_nodes.join(group_stats.drop("blocks"), "group").selectExpr(
            "group",
            "explode(sequence(0, blocks - 1))",
            "pmod(node, partner_blocks)",
            "node",
            "false",
            "true",
            "own",
        )
        return left.union(right)


def _compute_shingle_stats(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, np.ndarray]:
    """Return (doc_id, node, size) for each row, and a fixed-size count sketch of shingles repeated within a batch.

    The sketch only determines the shingle order, which does not affect which links are found.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 << 20):
            offsets, shingles = shingle_sets(batch["text"], shingle_words)
            shingles.sort()
            repeated, counts = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            doc_sizes = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            cells = pa.record_batch(
                {"cell": repeated & _SKETCH_CELLS - 1, "n": counts + 1}
            )
            columns = [
                pa.ListArray.from_arrays([0, len(part)], part.to_struct_array())
                for part in (doc_sizes, cells)
            ]
            yield pa.record_batch(columns, ["sized", "cells"])

    schema = "sized array<struct<doc_id bigint, node bigint, size bigint>>, cells array<struct<cell bigint, n bigint>>"
    batch_stats = materialize(texts.mapInArrow(compute_batch_stats, schema))
    cell_counts = aggregate(
        batch_stats.selectExpr("inline(cells)"), ["cell"], "sum(n) AS n"
    ).toArrow()
    sketch = np.zeros(_SKETCH_CELLS, np.int64)
    sketch[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return batch_stats.selectExpr("inline(sized)"), sketch


def _prefix_margin(threshold: Fraction) -> Fraction:
    """Return the fraction of a shingle set by which its prefix exceeds the minimum length.

    Linked texts must share more than this fraction of their shingles within their prefixes.
    """
    return min((1 - threshold) / 5, threshold / 2)


def _shared_prefixes(
    texts: DataFrame, shingle_words: int, threshold: Fraction, sketch: np.ndarray
) -> DataFrame:
    """Return (shingle, node, size, rest) for prefix entries that may be shared with a text of compatible size.

    `rest` is the number of the text's shingles that sort after this one.
    """

    def count_to_rank(count: np.ndarray | float) -> np.ndarray:
        return np.where(
            count > 0, _FIRST_REPEATED_RANK + np.log2(np.clip(count, 1, 2.0**47)), 0
        ).astype(np.uint8)

    ranks = texts.sparkSession.sparkContext.broadcast(count_to_rank(sketch))
    num = threshold.numerator
    denom = threshold.denominator
    margin = _prefix_margin(threshold)
    suffix_ratio = threshold - margin

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slice_text_batches(batches):
            unseen = {
                node: idx
                for idx, node in enumerate(batch["node"].to_numpy().tolist())
                if node not in seen
            }
            seen.update(unseen)
            batch = batch.take(pa.array(unseen.values(), pa.int64()))
            offsets, shingles = shingle_sets(batch["text"], shingle_words, ranks.value)
            sizes = np.diff(offsets)
            prefix_lengths = np.minimum(
                sizes,
                sizes
                - (sizes * suffix_ratio.numerator - 1) // suffix_ratio.denominator,
            )
            yield pa.record_batch(
                {
                    "shingle": shingles[concat_ranges(offsets[:-1], prefix_lengths)],
                    "node": np.repeat(batch["node"].to_numpy(), prefix_lengths),
                    "size": np.repeat(sizes, prefix_lengths),
                    "rest": np.repeat(sizes, prefix_lengths)
                    - concat_ranges(1, prefix_lengths),
                }
            )

    entries = texts.select("node", "text").mapInArrow(
        extract_prefixes, "shingle bigint, node bigint, size bigint, rest bigint"
    )
    is_frequent = f"shiftrightunsigned(shingle, {_SHINGLE_BITS}) >= {count_to_rank(max(_FREQUENCY_THRESHOLD, 8 * sketch.mean()))}"
    window = "OVER (PARTITION BY shingle, salt ORDER BY size, node)"
    has_neighbour = f"lag(node) {window} <> node OR lag(node) {window} IS NULL AND lead(node) {window} IS NOT NULL"
    size_filter = f"lag(size) {window} * {denom} >= size * {num} OR size * {denom} >= lead(size) {window} * {num}"
    has_min_overlap = f"count(*) OVER (PARTITION BY node) * {margin.denominator} > size * {margin.numerator}"
    return (
        entries.selectExpr("*", f"if({is_frequent}, node, NULL) AS salt")
        .withColumn(
            "keep",
            expr(f"{has_neighbour} OR salt IS NOT NULL AND lag(node) {window} IS NULL"),
        )
        .filter("keep")
        .withColumn("keep", expr(f"salt IS NOT NULL OR {size_filter}"))
        .filter("keep")
        .withColumn("keep", expr(has_min_overlap))
        .filter("keep")
        .drop("salt", "keep")
    )


def _intersection_sizes(
    sizes: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the `left` and `right` rows by multiplying panels of shared columns."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_prev = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = equals_prev[:-1] | equals_prev[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~equals_prev[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    overlap = np.zeros((len(left), len(right)), np.int64)
    for panel_start in range(0, n_columns, _PANEL_COLUMNS):
        start, stop = np.searchsorted(
            columns, [panel_start, panel_start + _PANEL_COLUMNS]
        )
        panel = np.zeros(
            (len(sizes), min(_PANEL_COLUMNS, n_columns - panel_start)), np.float32
        )
        panel[rows[start:stop], columns[start:stop] - panel_start] = 1
        overlap += (panel[left] @ panel[right].T).astype(np.int64)
    return overlap


def _spanning_links(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Reduce a tile's links to at most one per text, preserving its connected components."""
    nodes = tile["node"].to_numpy()
    roots = nodes[compute_component_labels(len(nodes), a, b)]
    return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})


def _count_linked_rows(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Count the rows linked to each text in the tile, weighting each neighbour by its number of `copies`."""
    copies = tile["copies"].to_numpy()
    counts = np.zeros(len(tile), np.int64)
    np.add.at(counts, a, copies[b])
    np.add.at(counts, b, copies[a])
    return pa.table({"node": tile["node"], "n": counts}).filter(counts > 0)


def _all_links(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    src, dst = nodes[a], nodes[b]
    return pa.table(
        {
            "key_a": np.minimum(src, dst),
            "key_b": np.maximum(src, dst),
            "similarity": similarity,
        }
    )
