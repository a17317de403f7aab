"""Build, store and check the warehouse's models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession

from touchline.ingest.loading import load_documents, staged_columns
from touchline.models.catalog import ALL_MODELS, CORE_MODELS, Model
from touchline.operators.relational import aggregate, create_literal_df, union_all
from touchline.quality.rules import check_results, forbid_rows
from touchline.sources import csv_files
from touchline.sources.match_documents import get_rejected_files
from touchline.sources.raw_zone import RawZone
from touchline.sources.schemas import (
    DOCUMENT_FILES,
    EVENT_FILES,
    PHASE_FILES,
    FileType,
    matches_any_file_type,
)
from touchline.sources.warehouse import Warehouse
from touchline.threads import submit, run_concurrently

# A raw input DataFrame, or a callable that loads one concurrently with the other sources.
Source = DataFrame | Callable[[], DataFrame]

_FILE_TYPES = {
    "documents": DOCUMENT_FILES,
    "events": EVENT_FILES,
    "phases": PHASE_FILES,
}

_CHECK_SCHEMA = (
    "model string, rule string, column_name string, failures bigint, passed boolean"
)
_LOG_SCHEMA = (
    "layer string, model string, status string, row_count bigint, checks bigint, failed_checks bigint,"
    " build_ok boolean"
)
_PROBLEM_SCHEMA = "path string, line_number bigint, problem string, column_name string, raw_value string"

_PARSE_ERROR_TYPES = ("rejected_document", "bad_value")

# Every row fails this rule, so its failure count gives the row count in the same scan as the checks.
_ROW_COUNT_RULE = forbid_rows("row_count", "true")


@dataclass(frozen=True)
class ModelResult:
    """The build result of one model. A skipped model has no row count or check results."""

    model: Model
    row_count: int | None = None
    checks: Sequence[Row] = ()

    @property
    def failed_checks(self) -> int | None:
        return (
            None
            if self.row_count is None
            else sum(not check["passed"] for check in self.checks)
        )

    @property
    def status(self) -> str:
        if self.row_count is None:
            return "skipped"
        return "failed" if self.failed_checks else "passed"


@dataclass(frozen=True)
class BuildReport:
    """The result of every model, and counts of raw file problems by type."""

    outcomes: Sequence[ModelResult]
    file_problems: Mapping[str, int] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        """Whether every model passed, every document was accepted and every value was parsed."""
        parse_errors = self.file_problems.keys() & set(_PARSE_ERROR_TYPES)
        return not parse_errors and all(
            outcome.status == "passed" for outcome in self.outcomes
        )

    def checks(self, spark: SparkSession) -> DataFrame:
        """Return one row per check that ran."""
        return create_literal_df(
            spark,
            [row for outcome in self.outcomes for row in outcome.checks],
            _CHECK_SCHEMA,
        )


def build_from_folder(
    raw_zone: RawZone,
    warehouse: Warehouse,
    models: Sequence[Model] = CORE_MODELS,
    gated: bool = False,
    wide: bool = False,
) -> BuildReport:
    """Build the models from every file in a raw zone; see `build_from_files`."""
    return build_from_files(raw_zone.read, warehouse, models, gated, wide)


def build_from_files(
    read_files: Callable[[FileType], DataFrame],
    warehouse: Warehouse,
    models: Sequence[Model] = CORE_MODELS,
    gated: bool = False,
    wide: bool = False,
) -> BuildReport:
    """Build the models from the (path, content) rows that `read_files` returns for each file type.

    It is called for every required type before any write, so a `NoFilesError` leaves the warehouse unchanged.

    Staging keeps CSV columns that no model declares as text, for `csv_files.with_extra_fields`. With
    `wide`, each gets its own column instead, at the cost of an extra pass over the files for schema inference.
    """
    inputs = {
        name: file_type
        for name, file_type in _FILE_TYPES.items()
        if any(name in model.inputs for model in models)
    }

    def parse_files(files: DataFrame, file_type: FileType) -> DataFrame:
        if file_type is DOCUMENT_FILES:
            return load_documents(files, warehouse)
        return csv_files.read_columns(files, staged_columns(files, file_type, wide))

    def create_source(file_type: FileType) -> Source:
        return partial(parse_files, read_files(file_type), file_type)

    sources = run_concurrently(
        warehouse.spark,
        *(partial(create_source, file_type) for file_type in inputs.values()),
    )
    return build(dict(zip(inputs, sources)), warehouse, models, gated)


def build(
    sources: Mapping[str, Source],
    warehouse: Warehouse,
    models: Sequence[Model] = CORE_MODELS,
    gated: bool = False,
) -> BuildReport:
    """Overwrite the models' tables and run their data quality checks.

    By default a failed check is recorded and the build continues. In a `gated` build, a model is skipped and
    keeps its existing table unless all of its upstream dependencies have passed.

    The report is also written to the `audit` layer: `build_log`, `check_results`, and `file_problems`,
    which holds rejected documents and CSV parsing problems. Only the rows for these models and their
    files are replaced, and the log's `build_ok` covers every stored model. A model's log row is deleted first, so
    a missing row means its build is in progress or was interrupted.
    """
    audit = _AuditWriter(warehouse, models)
    # Batching checks by layer takes fewer Spark jobs, but a gate must not wait for unrelated models in the layer.
    batches = [
        list(batch)
        for _, batch in groupby(
            models, lambda model: model.name if gated else model.layer
        )
    ]
    with ThreadPoolExecutor(len(sources) + len(models) + len(batches) + 1) as pool:
        runner = _BuildRunner(pool, sources, warehouse)
        for batch in batches:
            for model in batch:
                runner.store(model, gated)
            runner.check(batch)
        file_problems = runner.start(audit.record_file_problems, runner.table)
    report = BuildReport(
        [runner.outcome(model.name) for model in models], file_problems.result()
    )
    run_concurrently(
        warehouse.spark,
        partial(audit.record_checks, report),
        partial(audit.record_log, report),
    )
    return report


def store_models(
    sources: Mapping[str, Source],
    warehouse: Warehouse,
    models: Sequence[Model] = CORE_MODELS,
) -> None:
    """Overwrite the models' tables without running their checks."""
    with ThreadPoolExecutor(len(sources) + len(models)) as pool:
        runner = _BuildRunner(pool, sources, warehouse)
        for model in models:
            runner.store(model)
        for model in models:
            runner.table(model.name)


def check_warehouse(
    warehouse: Warehouse,
    models: Sequence[Model] = CORE_MODELS,
    elsewhere: Mapping[str, DataFrame] | None = None,
) -> BuildReport:
    """Run every check on the stored tables, without rebuilding or writing anything.

    `elsewhere` maps model names to tables stored outside the warehouse.
    """
    tables = dict(elsewhere or {})
    tables |= {
        model.name: warehouse.read(model.layer, model.name)
        for model in models
        if model.name not in tables
    }
    return BuildReport(list(_run_model_checks(tables.get, models).values()))


class _BuildRunner:
    """Runs the writes and checks of one build, each in its own thread that blocks on its dependencies."""

    def __init__(
        self, pool: Executor, sources: Mapping[str, Source], warehouse: Warehouse
    ):
        self.start = partial(submit, pool, warehouse.spark)
        self._warehouse = warehouse
        self._tables = {
            name: self.start(_resolve_source, source)
            for name, source in sources.items()
        }
        self._checks: dict[str, Future] = {}

    def table(self, name: str) -> DataFrame | None:
        """Block until a source or stored model is ready and return it, or None if the model was skipped."""
        return self._tables[name].result()

    def outcome(self, name: str) -> ModelResult:
        return self._checks[name].result()[name]

    def store(self, model: Model, gated: bool = False) -> None:
        dependencies = [
            name
            for name in (*model.inputs, *model.guarded_by)
            if gated and name in self._checks
        ]
        self._tables[model.name] = self.start(self._store, model, dependencies)

    def check(self, models: Sequence[Model]) -> None:
        future = self.start(_run_model_checks, self.table, models)
        self._checks.update({model.name: future for model in models})

    def _store(self, model: Model, dependencies: Sequence[str]) -> DataFrame | None:
        if any(self.outcome(name).status != "passed" for name in dependencies):
            return None
        df = model.build(*map(self.table, model.inputs))
        return self._warehouse.store(model.layer, model.name, df, model.partition_by)


class _AuditWriter:
    """Updates the audit tables for one build, preserving the results of models outside that build."""

    def __init__(self, warehouse: Warehouse, models: Sequence[Model]):
        self._warehouse, self._models = warehouse, models
        self._other_files_readable = True
        self._other_logs = self._rows_besides(
            "build_log", [model.name for model in models]
        )
        if self._other_logs:
            self._write(
                "build_log",
                [(*row[:-1], False) for row in self._other_logs],
                _LOG_SCHEMA,
            )
        elif (log_table := warehouse.table("audit", "build_log")).exists():
            log_table.drop()

    def record_file_problems(self, table: Callable[[str], DataFrame]) -> dict[str, int]:
        """Replace the problem rows for the file types just read, and return their counts by problem type."""
        models_by_source = {
            name: model
            for model in self._models
            for name in model.inputs
            if name in _FILE_TYPES
        }
        problem_dfs = [create_literal_df(self._warehouse.spark, [], _PROBLEM_SCHEMA)]
        for name, model in models_by_source.items():
            if name == "documents":
                problem_dfs.append(get_rejected_files(table(name)))
            elif "_problems" in (df := table(model.name)).columns:
                unrecognised = csv_files.find_unrecognised_files(
                    csv_files.get_file_headers(df), _FILE_TYPES[name].columns
                )
                problem_dfs += [csv_files.problems(df), unrecognised]
        is_new = (
            matches_any_file_type(map(_FILE_TYPES.get, models_by_source), "path")
            if models_by_source
            else "false"
        )
        if (existing := self._warehouse.table("audit", "file_problems")).exists():
            problem_dfs.append(existing.read().filter(f"NOT {is_new}"))
        stored = self._warehouse.store("audit", "file_problems", union_all(problem_dfs))
        counts = aggregate(stored, ["problem", is_new], "count(*)").collect()
        self._other_files_readable = all(
            new or problem not in _PARSE_ERROR_TYPES for problem, new, _ in counts
        )
        return {problem: count for problem, new, count in counts if new}

    def record_checks(self, report: BuildReport) -> None:
        """Replace the check results of rebuilt models. Skipped models keep their existing tables and results."""
        built = [outcome for outcome in report.outcomes if outcome.status != "skipped"]
        retained = self._rows_besides(
            "check_results", [outcome.model.name for outcome in built]
        )
        self._write(
            "check_results",
            [*retained, *(row for outcome in built for row in outcome.checks)],
            _CHECK_SCHEMA,
        )

    def record_log(self, report: BuildReport) -> None:
        rows = [row[:-1] for row in self._other_logs] + [
            (
                o.model.layer,
                o.model.name,
                o.status,
                o.row_count,
                len(o.model.rules),
                o.failed_checks,
            )
            for o in report.outcomes
        ]
        logged_models = {name for _, name, *_ in rows}
        for model in ALL_MODELS:
            if (
                model.name not in logged_models
                and self._warehouse.table(model.layer, model.name).exists()
            ):
                rows.append(
                    (model.layer, model.name, "unchecked", None, len(model.rules), None)
                )
        build_ok = (
            report.ok
            and self._other_files_readable
            and all(status == "passed" for _, _, status, *_ in rows)
        )
        self._write("build_log", [(*row, build_ok) for row in rows], _LOG_SCHEMA)

    def _rows_besides(self, name: str, models: Sequence[str]) -> list[Row]:
        table = self._warehouse.table("audit", name)
        return (
            [row for row in table.read().collect() if row["model"] not in models]
            if table.exists()
            else []
        )

    def _write(self, name: str, rows: Sequence[Sequence], schema: str) -> None:
        self._warehouse.table("audit", name).replace(
            create_literal_df(self._warehouse.spark, rows, schema).coalesce(1)
        )


def _resolve_source(source: Source) -> DataFrame:
    return source() if callable(source) else source


def _run_model_checks(
    table: Callable[[str], DataFrame | None], models: Sequence[Model]
) -> dict[str, ModelResult]:
    outcomes = {model.name: ModelResult(model) for model in models}
    built_models = [model for model in models if table(model.name) is not None]
    if built_models:
        rules = {model.name: [_ROW_COUNT_RULE, *model.rules] for model in built_models}
        tables = {
            name: table(name)
            for model in built_models
            for name in (model.name, *model.parents)
        }
        results = {row[:3]: row for row in check_results(tables, rules).collect()}
        for model in built_models:
            row_count_result, *checks = (
                results[model.name, rule.name, rule.column]
                for rule in rules[model.name]
            )
            outcomes[model.name] = ModelResult(
                model, row_count_result["failures"], checks
            )
    return outcomes
