"""Jobs that store steps give the same rows when tasks die part of the way through and run again."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark.sql import DataFrameReader

import corpus_pipeline
from tests.support import assert_same_rows, collect_rows
from touchline.llm import queries
from touchline.session import get_session

JOBS = (
    queries.stored_token_ids,
    queries.document_shards,
    queries.repeated_passages,
    corpus_pipeline.run,
)
# A task's thread is named after its index and attempt.
IS_FIRST_ATTEMPT = (
    "contains(reflect('java.lang.Thread', 'currentThread'), ' task 0.0 ')"
)


def calm_and_disturbed(folder):
    """Per job: its rows, its rows when a task dies at the tenth row of every table, and how many tasks died."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = get_session("local[4,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    read = DataFrameReader.parquet
    tracker = spark.sparkContext.statusTracker()
    results = []

    def faulty(reader, *paths):
        dies = f"monotonically_increasing_id() & 4294967295 = 9 AND {IS_FIRST_ATTEMPT}"
        return read(reader, *paths).filter(f"assert_true(NOT ({dies})) IS NULL")

    def rows(job):
        return collect_rows(job(spark, folder).selectExpr("to_json(struct(*))"))

    for job in JOBS:
        spark.sparkContext.setJobGroup(job.__name__, job.__name__)
        calm = rows(job)
        with patch.object(DataFrameReader, "parquet", faulty):
            disturbed = rows(job)
        runs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job.__name__))
        stages = filter(
            None,
            map(
                tracker.getStageInfo, {stage for run in runs for stage in run.stageIds}
            ),
        )
        results.append((calm, disturbed, sum(stage.numFailedTasks for stage in stages)))
    spark.stop()
    return results


def test_failed_tasks_change_no_result(sample_feeds):
    # The shared session allows a task only one attempt, and a process can hold only one session.
    with ProcessPoolExecutor(1, get_context("spawn")) as process:
        results = process.submit(calm_and_disturbed, sample_feeds).result()
    for calm, disturbed, failed_tasks in results:
        assert calm and failed_tasks
        assert_same_rows(disturbed, calm)
