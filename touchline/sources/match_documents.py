"""Read the nested JSON document of each match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from touchline.sources.schemas import DOCUMENT_COLUMNS, DOCUMENT_FILES, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


def read_documents(files_df: DataFrame) -> DataFrame:
    """Parse each (path, content) file into a row with provenance columns, `accepted` and the document's fields.

    A file is accepted if it contains exactly one complete JSON object whose integer id matches its path.
    Fields of the wrong type are null, as are all fields of a rejected file.
    """
    parsed_df = files_df.select(
        "*",
        from_json("content", to_ddl(DOCUMENT_COLUMNS), _STRICT_JSON_OPTIONS).alias(
            "document"
        ),
        # With no data fields in the schema, only syntax errors populate the corrupt record column.
        from_json("content", "_misfit string", _STRICT_JSON_OPTIONS).alias("syntax"),
    )
    # from_json ignores trailing content. To detect it, build an array of the content followed by its own hash,
    # which it cannot contain. The content is a single value if and only if the hash is the second element.
    is_single_value = """get_json_object(concat('[', content, ',"', md5(content), '"]'), '$[1]') = md5(content)"""
    path_matches_id = f"path = {DOCUMENT_FILES.path_of('document.id')}"
    return parsed_df.selectExpr(
        "path",
        f"if({path_matches_id} AND syntax._misfit IS NULL AND {is_single_value}, document, NULL) AS document",
    ).selectExpr(
        "path AS _source_file",
        "localtimestamp() AS _loaded_at",
        "document IS NOT NULL AS accepted",
        *(f"document.{name}" for name in DOCUMENT_COLUMNS),
    )


def get_accepted_documents(documents_df: DataFrame) -> DataFrame:
    """Return the documents that passed validation, for use by downstream models."""
    return documents_df.filter("accepted").drop("accepted")


def get_rejected_files(documents_df: DataFrame) -> DataFrame:
    """Return the rejected files in the same schema as the CSV reader's parse errors."""
    return documents_df.filter("NOT accepted").selectExpr(
        "_source_file AS path",
        "bigint(NULL) AS line_number",
        "'rejected_document' AS problem",
        "string(NULL) AS column_name",
        "string(NULL) AS raw_value",
    )


def describe_documents(documents_df: DataFrame) -> DataFrame:
    """Return one summary row per file with its validation status and match details."""
    minutes_expr = "array_compact(players.playing_time.total.minutes_played)"
    return documents_df.selectExpr(
        "_source_file",
        "accepted",
        "id AS match_id",
        "date_time",
        "competition_edition.competition.name AS competition_name",
        "home_team.short_name AS home_team_name",
        "away_team.short_name AS away_team_name",
        "bigint(array_size(players)) AS listed_players",
        f"aggregate({minutes_expr}, double(NULL), (total, played) -> coalesce(total, 0D) + played) AS total_minutes",
    )
