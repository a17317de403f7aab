"""Correctness and efficiency tests for wide staging, which types every provider column. All files are synthetic."""

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_feed,
    make_provider_rows,
    make_two_matches,
    write_feeds,
)
from tests.support import assert_rows
from touchline.ingest.loading import staged_columns
from touchline.models.catalog import with_upstream
from touchline.operators.relational import create_literal_df
from touchline.plans import inventory
from touchline.plans.queries import update_warehouse
from touchline.sources import csv_files
from touchline.sources.csv_files import get_file_headers, problems, with_extra_fields
from touchline.sources.schemas import EVENT_FILES
from touchline.streaming.queries import LAYER, stream_ingest_event_files

FIRST, SECOND = (f"dynamic_events/{match}_dynamic_events.csv" for match in (8, 9))


def test_update_infers_types_for_extra_columns_in_new_files(spark, tmp_path, warehouse):
    documents, events = make_two_matches()[:2]
    new_files = make_provider_rows({FIRST: "match_id,pace\n8,2.5\n"})
    feeds = write_feeds(
        tmp_path / "in",
        match_info=documents,
        dynamic_events=events,
        match_index=[{"id": 8}],
        provider_files=new_files,
    )
    update_warehouse(spark, feeds, warehouse_dir=warehouse.root, wide=True)
    staged_df = warehouse.read("staging", "stg_dynamic_events").select(
        "match_id", "pace"
    )
    assert_rows(staged_df, [(8, 2.5), *((row["match_id"], None) for row in events)])


def test_restarted_stream_preserves_schema_without_data_loss(
    spark, tmp_path, warehouse
):
    source_dir = tmp_path / "in" / "provider_files.parquet"
    source_dir.mkdir(parents=True)
    batches = [
        {FIRST: "match_id,pace,Pace\n8,2.5,7\n"},
        {SECOND: "spin,pace,match_id\nleft,3,9\n,fast,9\n"},
    ]
    for batch_idx, files in enumerate(batches):
        pq.write_table(
            make_arrow_feed("provider_files", make_provider_rows(files)),
            source_dir / f"{batch_idx}.parquet",
        )
        stream_ingest_event_files(
            spark, str(source_dir.parent), warehouse.root, wide=batch_idx == 0
        )

    stored_df = warehouse.read(LAYER, "arrived_events")
    result_df = with_extra_fields(stored_df, get_file_headers(stored_df)).selectExpr(
        "match_id", "Pace", "pace_", "_further['spin']"
    )
    assert_rows(
        result_df, [(8, 7, 2.5, None), (9, None, 3.0, "left"), (9, None, None, None)]
    )
    assert_rows(problems(stored_df), [(SECOND, 3, "bad_value", "pace", "fast")])


def test_type_inference_parses_only_files_with_extra_columns(spark, monkeypatch):
    original_lines, captured_dfs = csv_files.lines, []

    def capture_lines(*args, **kwargs):
        captured_dfs.append(original_lines(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(csv_files, "lines", capture_lines)
    contents = {
        FIRST: "match_id,period\n8,1\n",
        SECOND: "period,pace,bare\nhalf,3\n2,2.5,,surplus\n",
    }
    files_df = create_literal_df(spark, contents.items(), "path string, content string")
    assert staged_columns(files_df, EVENT_FILES, wide=True) == {
        **EVENT_FILES.columns,
        "bare": "string",
        "pace": "double",
    }
    assert_rows(
        captured_dfs[0].select("path", "line_number"),
        [(SECOND, 1), (SECOND, 2), (SECOND, 3)],
    )


def test_columns_missing_from_file_are_null(spark):
    contents = {FIRST: "b\n1\nx\n", SECOND: "d,c,a\nyes,y,2\n"}
    files_df = create_literal_df(spark, contents.items(), "path string, content string")
    df = csv_files.read_columns(
        files_df, {"a": "bigint", "b": "bigint", "c": "bigint", "d": "boolean"}
    )
    assert_rows(
        df.select(*"abcd"),
        [(None, 1, None, None), (None, None, None, None), (2, None, None, True)],
    )
    assert_rows(
        problems(df),
        [(FIRST, 3, "bad_value", "b", "x"), (SECOND, 2, "bad_value", "c", "y")],
    )


def test_repartition_for_parsing_rebalances_skewed_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    files_df = (
        spark.range(400 * cores, numPartitions=cores)
        .filter("id < 400")
        .selectExpr("string(id) AS path")
    )
    tasks_df = csv_files.repartition_for_parsing(files_df, cores).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in tasks_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= max(400 / cores, 25)
    assert (
        csv_files.repartition_for_parsing(files_df, csv_files.SPLITS_PER_CORE * cores)
        is files_df
    )


def test_catalogue_uses_vectorised_reads_for_wide_table(
    spark, warehouse, capsys, monkeypatch
):
    [model] = with_upstream(["stg_dynamic_events"])
    dtypes = {n: ("bigint", "string", "double")[n % 3] for n in range(120)}
    wide_df = spark.range(100).selectExpr(
        *(f"{dtype}(if(id < {n}, id, NULL)) AS c{n}" for n, dtype in dtypes.items())
    )
    warehouse.store(model.layer, model.name, wide_df.coalesce(1))
    original_collect = type(wide_df).collect

    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    monkeypatch.setattr(type(wide_df), "collect", explain_and_collect)
    catalogue_df = inventory.catalogue(warehouse, [model]).select(
        "column_name", "data_type", "row_count", "filled_rows"
    )
    assert sorted(catalogue_df.collect()) == sorted(
        (f"c{n}", dtype, 100, min(n, 100)) for n, dtype in dtypes.items()
    )
    plans = capsys.readouterr().out
    assert "Batched: true" in plans and "Batched: false" not in plans
