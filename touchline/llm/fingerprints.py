"""Fingerprints for identifying which paragraphs differ between two versions of a text.

A sketch is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Each paragraph's digest is
hashed to one cell in each of three rows. A cell stores a count, the XOR of its digests and the XOR of their
checksums. Subtracting two sketches cancels the shared paragraphs. The difference is decoded by peeling: a
pure cell holds a single digest, and removing that digest can make other cells pure. If peeling stalls, the
comparison is retried with wider sketches.

Only non-empty cells are stored. Apart from the two DataFrame operators, the functions here take and return
SQL expressions. They operate on a single row, in time roughly linear in its number of paragraphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from touchline.functions.text import literal
from touchline.llm.batches import unique_column_name

SKETCH_DEPTH = 3
# Cells per row in a fingerprint: enough to recover about 60 differing paragraphs without a retry.
SKETCH_WIDTH = 32
GROWTH, RETRIES, PEELS = 4, 14, 24

# Paragraph separator regexes. Use the sentence separator for texts whose line breaks have been stripped.
LINE_SEPARATOR = "\n"
SENTENCE_SEPARATOR = "\n|(?<=[.!?]) |(?<=[。！？])"

_EMPTY_DIGESTS = "cast(array() AS array<bigint>)"
_CELL_FIELDS = ("place", "count", "digest", "checksum")


def with_fingerprint(
    docs: DataFrame, width: int = SKETCH_WIDTH, separator: str = LINE_SEPARATOR
) -> DataFrame:
    """Add a `fingerprint` column computed over the full text. Null, empty or blank texts get an empty fingerprint.

    Texts with the same set of paragraphs have the same fingerprint, regardless of order or duplicates.
    """
    return docs.withColumn(
        "fingerprint",
        expr(fingerprint(sketch(paragraph_digests("text", separator), width))),
    )


def with_changes(
    df: DataFrame,
    old_col: str,
    new_col: str,
    width: int = SKETCH_WIDTH,
    separator: str = LINE_SEPARATOR,
) -> DataFrame:
    """Diff the texts in `old_col` and `new_col`, adding the fields returned by `compare` as columns.

    Null texts are treated as empty. Rows are compared independently, so null ids and duplicate rows are preserved.
    """
    result_col = unique_column_name(df, "changes")
    versions = (version(text, width, separator) for text in (old_col, new_col))
    compared = df.withColumn(result_col, expr(compare(*versions, width)))
    fields = {
        name: col(result_col)[name]
        for name in ("removed", "added", "width", "likeness")
    }
    return compared.withColumns(fields).drop(result_col)


def paragraph_digests(text: str, separator: str = LINE_SEPARATOR) -> str:
    """Return the distinct 64-bit digests of a text's trimmed, non-blank paragraphs."""
    paragraphs = rf"transform(split(coalesce(string({text}), ''), {literal(separator)}), line -> btrim(line, ' \t\r'))"
    return f"array_distinct(transform(array_remove({paragraphs}, ''), paragraph -> xxhash64(paragraph)))"


def sketch(digests: str, width: int | str = SKETCH_WIDTH) -> str:
    """Build a sketch as a sorted array of non-empty (place, count, digest, checksum) cells."""
    return _sum_by_cell(_entries(digests, 1, width))


def fingerprint(cells: str) -> str:
    """Serialize a sketch to a string whose maximum length is independent of document size."""
    hex_fields = ", ".join(f"hex(c.{name})" for name in _CELL_FIELDS)
    return f"concat_ws(',', transform({cells}, c -> concat_ws(':', {hex_fields})))"


def read_fingerprint(text: str) -> str:
    """Deserialize a string produced by `fingerprint` into a sketch."""
    cell = _cell(
        *(
            f"conv(split_part(c, ':', {part}), 16, -10)"
            for part in range(1, len(_CELL_FIELDS) + 1)
        )
    )
    return f"transform(array_remove(split({text}, ','), ''), c -> {cell})"


def difference(
    old_sketch: str, new_sketch: str, width: int | str = SKETCH_WIDTH
) -> str:
    """Decode the `removed` and `added` digests from two sketches. `complete` is true if all were recovered."""
    negated = f"transform({new_sketch}, c -> {_cell('c.place', '-c.count', 'c.digest', 'c.checksum')})"
    subtracted = _sum_by_cell(f"concat({old_sketch}, {negated})")
    remaining = _sum_by_cell(
        f"concat(now.cells, {_entries('removed', -1, width)}, {_entries('added', 1, width)})"
    )
    peel_step = _let(
        f"""({remaining} AS cells, concat(now.removed, removed) AS removed, concat(now.added, added) AS added,
            size(removed) + size(added) = 0 AS stalled)""",
        removed=_pure_cell_digests("now.cells", 1),
        added=_pure_cell_digests("now.cells", -1),
    )
    return f"""aggregate(
        sequence(1, {PEELS}),
        ({subtracted} AS cells, {_EMPTY_DIGESTS} AS removed, {_EMPTY_DIGESTS} AS added, false AS stalled),
        (now, step) -> if(now.stalled OR size(now.cells) = 0, now, {peel_step}),
        now -> (sort_array(now.removed) AS removed, sort_array(now.added) AS added, size(now.cells) = 0 AS complete))"""


def version(
    text: str, width: int = SKETCH_WIDTH, separator: str = LINE_SEPARATOR
) -> str:
    """Build the `compare` input for one text: its sketch `cells`, plus its `digests` for building wider sketches."""
    digests = paragraph_digests(text, separator)
    return _let(
        f"(digests AS digests, {sketch('digests', width)} AS cells)", digests=digests
    )


def compare(old_version: str, new_version: str, width: int = SKETCH_WIDTH) -> str:
    """Return (removed, added, width, likeness) for two `version` structs, widening the sketches until they decode.

    `likeness` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """
    next_width = f"(tried.width * {GROWTH})"
    retry_diff = difference(
        sketch("pair.old.digests", next_width),
        sketch("pair.new.digests", next_width),
        next_width,
    )
    intersection_size = "size(pair.old.digests) - size(tried.found.removed)"
    union_size = "size(pair.old.digests) + size(tried.found.added)"
    reconciled = f"""aggregate(
        sequence(1, {RETRIES}),
        ({difference('pair.old.cells', 'pair.new.cells', width)} AS found, {width}L AS width),
        (tried, retry) -> if(tried.found.complete, tried, ({retry_diff} AS found, {next_width} AS width)),
        tried -> if(
            tried.found.complete,
            (tried.found.removed AS removed, tried.found.added AS added, tried.width AS width,
                coalesce(try_divide({intersection_size}, {union_size}), 1D) AS likeness),
            raise_error('No sketch could be peeled')))"""
    return _let(reconciled, pair=f"({old_version} AS old, {new_version} AS new)")


def _cell(*values: str) -> str:
    return f"({', '.join(f'bigint({value}) AS {name}' for name, value in zip(_CELL_FIELDS, values))})"


def _let(body: str, **bindings: str) -> str:
    """Bind names to values within `body`, so each value is evaluated once however often it is referenced."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _entries(digests: str, count: int, width: int | str) -> str:
    """Return the cell updates that insert each digest `count` times."""
    cell_indices = (
        f"{row} * {width} + pmod(xxhash64({row}, d), {width})"
        for row in range(SKETCH_DEPTH)
    )
    cells = ", ".join(
        _cell(cell_idx, str(count), "d", "xxhash64(d)") for cell_idx in cell_indices
    )
    return f"flatten(transform({digests}, d -> array({cells})))"


def _sum_by_cell(entries: str) -> str:
    """Sum `entries` by cell, dropping cells whose entries cancel out."""
    merged_cell = _cell(
        "a.place", "a.count + b.count", "a.digest ^ b.digest", "a.checksum ^ b.checksum"
    )
    run_tail = "slice(ordered, head + 2, coalesce(get(heads, run + 1), size(ordered)) - head - 1)"
    sums = _let(
        f"transform(heads, (head, run) -> aggregate({run_tail}, ordered[head], (a, b) -> {merged_cell}))",
        ordered=f"sort_array({entries})",
        heads="filter(transform(ordered, (c, i) -> if(c.place <=> get(ordered, i - 1).place, -1, i)), i -> i >= 0)",
    )
    return f"filter({sums}, c -> c.count <> 0 OR c.checksum <> 0)"


def _pure_cell_digests(cells: str, sign: int) -> str:
    """Return the digests of pure (single-digest) cells with the given sign."""
    return f"array_distinct(filter({cells}, c -> c.count = {sign} AND c.checksum = xxhash64(c.digest)).digest)"
