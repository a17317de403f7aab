"""Tests for reading CSV and JSON files. All file content is synthetic, and much of it is deliberately malformed."""

import csv
import json
import random
import re
from datetime import datetime

import pytest

from tests.builders import write_files
from tests.support import assert_rows, connect_duckdb, collect_rows, run_sql_spec
from touchline.functions.conversions import convert, parse_timestamp_ntz
from touchline.ingest import csv_profile, loading
from touchline.ingest.queries import stg_events_inferred_schema
from touchline.operators.relational import create_literal_df
from touchline.sources import csv_files
from touchline.sources.match_documents import read_documents, get_rejected_files
from touchline.sources.schemas import EVENT_FILES, PHASE_FILES, NoFilesError

A, B, C = (f"dynamic_events/{name}.csv" for name in "abc")


def files(spark, contents):
    return create_literal_df(spark, contents.items(), "path string, content string")


@pytest.mark.parametrize(
    ("kind", "taken", "refused"),
    [
        (
            "bigint",
            {" +07 ": 7, "-9223372036854775808": -(2**63)},
            ["1.0", "1e3", "9223372036854775808", "\t1", "٣"],
        ),
        (
            "double",
            {"1": 1.0, " -.5": -0.5, "2.": 2.0, "1E-2": 0.01},
            ["NaN", "inf", "1e999", "1d", "0x1p3", ".", "1,5"],
        ),
        (
            "boolean",
            {"TRUE": True, " y ": True, "1": True, "No": False, "f": False},
            ["1.0", "maybe", "on", "01"],
        ),
    ],
)
def test_conversions_are_strict(spark, kind, taken, refused):
    text_df = create_literal_df(
        spark, [(text,) for text in [*taken, *refused, "", " "]], "text string"
    )
    assert dict(
        collect_rows(text_df.selectExpr("text", convert("text", kind)))
    ) == taken | dict.fromkeys([*refused, "", " "])


def test_parse_timestamp_ntz_preserves_local_time(spark):
    expected = {
        "2024-08-10T23:30:15-05:00": datetime(2024, 8, 10, 23, 30, 15),
        " 2024-08-10 23:30Z ": datetime(2024, 8, 10, 23, 30),
        "2024-08-10T233015,1234567+0100": datetime(2024, 8, 10, 23, 30, 15, 123456),
        "2024-02-29": datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-08-10T25:00",
                "2024-08-10T",
                "2024-8-1",
                "2024",
                "now",
                "",
                None,
            ]
        ),
    }
    text_df = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_rows(text_df.selectExpr("text", parse_timestamp_ntz("text"))))
        == expected
    )


def test_line_parsing_matches_csv_module_on_random_input(spark):
    rng = random.Random(2)
    tokens = ["a", "b", "é", " ", ",", ",", ",", '"', '"', "\\", "\n", "\r\n"]
    headers = ["a,b\n", '\ufeff"b",a,b,c\r\n', "\n\r\nc,a\n", ""]
    contents = {
        str(n): rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for n in range(600)
    }

    expected = []
    for path, content in contents.items():
        lines = enumerate(re.split("\r?\n", content.removeprefix("\ufeff")), start=1)
        parsed = [
            (line_number, next(csv.reader([line])))
            for line_number, line in lines
            if line
        ]
        for line_number, fields in parsed[1:]:
            header = parsed[0][1]
            record = {name: text for name, text in reversed(list(zip(header, fields)))}
            non_empty = {name: text for name, text in record.items() if text}
            a = non_empty.pop("a", None)
            b = non_empty.pop("b", None)
            expected.append(
                (path, line_number, a, b, non_empty, len(fields) != len(header))
            )

    df = csv_files.read_columns(files(spark, contents), {"a": "string", "b": "string"})
    df = csv_files.with_extra_fields(df, csv_files.get_file_headers(df))
    actual = df.selectExpr(
        "_source_file", "_line_number", "a", "b", "_further", "size(_problems) > 0"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'a "quoted", long note ' * 50_000
    content = 'note,n\n"' + note.replace('"', '""') + '",1\n'
    df = csv_files.read_columns(
        files(spark, {A: content}), {"note": "string", "n": "bigint"}
    )
    assert collect_rows(df.select("note", "n")) == [(note, 1)]


def test_large_file_is_parsed_across_multiple_partitions(
    raw_zone, tmp_path, many_partitions
):
    content = "\nn,padding\r\n" + "".join(f"{n},{'x' * 400}\r\n" for n in range(25_000))
    write_files(tmp_path / "raw", {A: content, B: "n\n-1"})
    df = csv_files.read_columns(raw_zone.read(EVENT_FILES), {"n": "bigint"})
    actual = collect_rows(df.selectExpr("n", "_line_number", "spark_partition_id()"))
    assert sorted(row[:2] for row in actual) == [(n, n + 3) for n in range(-1, 25_000)]
    assert len({partition_id for _, _, partition_id in actual}) > 4


def test_load_maps_columns_by_name_and_keeps_extra_columns(
    spark, tmp_path, raw_zone, warehouse
):
    contents = {
        A: "match_id,period\n1,2\n",
        B: "period,PERIOD,x.y `z`,match_id,,_source_file\n1,second,odd,7,blank,fake\nhalf,,,8\n",
        C: "only_a_header",
        "dynamic_events/empty.csv": "",
        "dynamic_events/a.csv.tmp": "match_id\n99\n",
    }
    write_files(tmp_path / "raw", contents)
    staged_df = loading.load_csv_files(
        raw_zone.read(EVENT_FILES), EVENT_FILES, warehouse
    )

    assert staged_df.filter("_loaded_at IS NULL").isEmpty()
    extra_columns = ["PERIOD_", "`x.y ``z```", "_", "_source_file_", "only_a_header"]
    assert_rows(
        staged_df.select("_source_file", "match_id", "period", *extra_columns),
        [
            (A, 1, 2, *[None] * 5),
            (B, 7, 1, "second", "odd", "blank", "fake", None),
            (B, 8, *[None] * 6),
        ],
    )
    assert_rows(
        warehouse.read("audit", "dynamic_events_problems"),
        [
            (B, 3, "field_count", None, None),
            (B, 3, "bad_value", "period", "half"),
            (C, None, "no_declared_column", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("kind", "inferred"),
    [(EVENT_FILES, False), (PHASE_FILES, False), (EVENT_FILES, True)],
)
def test_headerless_files_do_not_fail_load(spark, warehouse, kind, inferred):
    first_lines = [
        ",".join(f"{file_idx}.{col_idx}" for col_idx in range(322))
        for file_idx in range(16)
    ]
    headerless = {
        f"{kind.folder}/{n}.csv": f"{line}\n{line}\n"
        for n, line in enumerate(first_lines)
    }
    files_df = files(
        spark, {f"{kind.folder}/good.csv": "match_id\n7\n", **headerless}
    ).coalesce(1)
    if inferred:
        df = loading.read_with_inferred_types(files_df, kind)
    else:
        df = loading.load_csv_files(files_df, kind, warehouse)
        problems_df = warehouse.read("audit", f"{kind.folder}_problems").select(
            "path", "problem"
        )
        assert_rows(problems_df, [(path, "no_declared_column") for path in headerless])
    assert len(df.columns) > 16 * 322
    assert_rows(
        df.selectExpr("match_id", "string(`15.321`)"),
        [(7, None), (None, "15.321"), *[(None, None)] * 15],
    )


def test_file_headers_include_all_null_column(spark):
    df = csv_files.read_columns(
        files(spark, {A: "n,unused\n\n1,\n2,\n"}), {"n": "bigint"}
    )
    assert collect_rows(csv_files.get_file_headers(df)) == [(A, ["n", "unused"])]


def test_failed_strict_load_preserves_existing_table(spark, warehouse):
    loading.load_csv_files(
        files(spark, {A: "received\nyes\n"}), EVENT_FILES, warehouse, strict=True
    )
    with pytest.raises(
        csv_files.MalformedRecordError, match="3 bad_value received maybe"
    ):
        loading.load_csv_files(
            files(spark, {A: "received\nno\nmaybe\n"}),
            EVENT_FILES,
            warehouse,
            strict=True,
        )
    assert_rows(
        warehouse.read("staging", "stg_dynamic_events").select("received"), [(True,)]
    )


def test_load_raises_when_no_files_match(raw_zone, warehouse):
    with pytest.raises(NoFilesError, match=r"dynamic_events/\*\.csv"):
        loading.load_csv_files(raw_zone.read(EVENT_FILES), EVENT_FILES, warehouse)


def test_type_inference_considers_every_value(spark):
    contents = {
        A: "bits,late,flag,word,none\n" + "1,2,0,3,\n" * 5000,
        B: "word,flag,late,late\nx,yes,2.5,ignored\n",
    }
    assert_rows(
        csv_profile.infer_column_types(files(spark, contents)).drop("file_type"),
        [
            ("bits", "bigint", 1, 5000),
            ("late", "double", 2, 5001),
            ("flag", "boolean", 2, 5001),
            ("word", "string", 2, 5001),
            ("none", "string", 1, 0),
        ],
    )


def test_inferred_schema_preserves_all_values(spark, awkward_feeds):
    inferred_types = run_sql_spec(
        connect_duckdb(awkward_feeds), "infer_csv_column_types"
    )
    profile = inferred_types.filter("file_type = 'dynamic_events'").fetchall()
    df = stg_events_inferred_schema(spark, awkward_feeds).drop(
        "_source_file", "_line_number"
    )
    assert dict(df.dtypes) == {name: dtype for _, name, dtype, _, _ in profile}
    table = df.toArrow()
    assert all(
        len(table) - table[name].null_count == non_null_count
        for _, name, _, _, non_null_count in profile
    )


def test_header_drift_baseline_is_most_common_header_with_ties_broken_by_path(spark):
    contents = {B: "x,y,z\n", A: "\ufeffy,x,y,w\r\n1,2,3,4", C: "\n\n"}
    assert_rows(
        csv_profile.header_drift(files(spark, contents)).drop("file_type"),
        [(A, 3, 0, 0, False), (B, 3, 1, 1, True), (C, 0, 0, 3, False)],
    )


def test_accepts_only_single_valid_json_object_with_id_matching_filename(spark):
    valid = [
        '{"id": 1}',
        '{"id": 1, "home_team_score": "two"}',
        '{"id":1,"x":1,"x":2,"home_team_score":"two"}',
        '{"players": {"a": [1]}, "home_team": [], "stadium": 5, "id": 1}',
        json.dumps({"new": [{"id": 2}], "id": 1}, indent=2) + "\n",
    ]
    invalid = [
        "",
        "null",
        '{"id": 2}',
        '{"id": "1"}',
        '{"id": 1.0}',
        '[{"id": 1}]',
        '{"id": 1} trailing',
        '{"id": 1}{"id": 1}',
        '{"id": 1}, {"id": 1}',
        '{"id":1},{"id":8}]',
        '{"id": 1}]',
        '{"id": 1},',
        '{"id": 1, "x": NaN}',
        '{"id": 1, "x": "line\nbreak"}',
        '{"id": 1, "players": [{"id": 5}',
        """{"id": 1, "stadium": {"name": 'single quotes'}}""",
    ]
    rows = [("match_info/1_match.json", text) for text in valid + invalid]
    documents_df = read_documents(
        create_literal_df(spark, rows, "path string, content string")
    )
    assert [row["accepted"] for row in documents_df.collect()] == [True] * len(
        valid
    ) + [False] * len(invalid)
    assert documents_df.filter(
        "NOT accepted AND (id IS NOT NULL OR players IS NOT NULL)"
    ).isEmpty()
    assert get_rejected_files(documents_df).count() == len(invalid)
