"""Land a provider's match files, build and check the warehouse, and query it."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.ingest import loading
from touchline.ingest.landing import land_from_folder
from touchline.models.catalog import ALL_MODELS, CORE_MODELS, Model, with_upstream
from touchline.plans import inventory
from touchline.plans.build import BuildReport, build_from_folder, check_warehouse
from touchline.quality.reconcile import compare_events_across_layers
from touchline.registry import discover_feed_queries
from touchline.reports import sheets
from touchline.session import get_session
from touchline.sources.csv_files import MalformedRecordError
from touchline.sources.raw_zone import RawZone
from touchline.sources.schemas import (
    ALL_FILE_TYPES,
    CORE_FILE_TYPES,
    CSV_FILE_TYPES,
    NoFilesError,
)
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import MissingTableError, Warehouse

# Maps each report name to its function, input models and accepted options.
REPORTS = {
    "match_player_sheet": (
        sheets.match_player_sheet,
        ["player_match_metrics"],
        ["match_id"],
    ),
    "match_top_run_rates": (
        sheets.match_top_run_rates,
        ["player_match_metrics"],
        ["match_id"],
    ),
    "match_phase_profile": (
        sheets.match_phase_profile,
        ["team_phase_summary"],
        ["match_id"],
    ),
    "fixture_team_sheet": (sheets.fixture_team_sheet, ["team_match_summary"], []),
    "season_team_table": (sheets.season_team_table, ["team_season_summary"], []),
    "team_rate_ranking": (sheets.team_rate_ranking, ["team_season_summary"], []),
    "run_type_distribution": (sheets.run_type_distribution, ["int_off_ball_runs"], []),
    "top_runners": (sheets.top_runners, ["player_match_metrics"], []),
    "team_player_rows": (
        sheets.team_player_rows,
        ["player_match_metrics"],
        ["team_name"],
    ),
    "dataset_coverage": (
        sheets.dataset_coverage,
        ["player_match_metrics", "team_match_summary", "team_season_summary"],
        [],
    ),
}

_OPTIONS = {
    "--provider": {
        "required": True,
        "help": "folder with the provider's matches.json and files",
    },
    "--raw": {"required": True, "help": "folder of landed files"},
    "--warehouse": {"required": True, "help": "folder of stored tables"},
    "--all": {"action": "store_true", "help": "include phases of play and possessions"},
    "--force": {
        "action": "store_true",
        "help": "fetch files again even if they have landed",
    },
    "--select": {
        "nargs": "+",
        "metavar": "MODEL",
        "help": "only these models and what they read",
    },
    "--gated": {
        "action": "store_true",
        "help": "skip every model that depends on a failed one",
    },
    "--wide": {
        "action": "store_true",
        "help": "give every CSV column a typed column of its own in staging",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse files with a bad value or a record of the wrong length",
    },
    "--match-id": {"type": int, "help": "only this match"},
    "--team-name": {"help": "the team to list"},
    "--rows": {
        "type": int,
        "default": 100,
        "help": "how many rows to print (default 100)",
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder instead of printing"
    },
    "--feeds": {"required": True, "help": "folder of Parquet feed tables"},
    "--raw-dir": {"help": "where the job lands files (default: a new working folder)"},
    "--warehouse-dir": {
        "help": "where the job keeps its tables (default: a new working folder)"
    },
    "job": {
        "choices": list(discover_feed_queries()),
        "metavar": "job",
        "help": "a name from the jobs command",
    },
    "file_type": {"choices": [file_type.folder for file_type in CSV_FILE_TYPES]},
    "name": {"choices": list(REPORTS)},
    "statement": {"help": "Spark SQL over the tables, which go by their model names"},
}


def _ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """land the provider's missing files"""
    file_types = ALL_FILE_TYPES if options.all else CORE_FILE_TYPES
    report = land_from_folder(
        RawZone(spark, options.provider),
        RawZone(spark, options.raw),
        file_types,
        options.force,
    )
    report.groupBy("action").count().orderBy("action").show()
    unavailable = report.filter("action = 'unavailable'").selectExpr(
        "path AS unavailable"
    )
    if not unavailable.isEmpty():
        unavailable.orderBy("unavailable").show(truncate=False)
    return True


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """build and check the models from the landed files"""
    raw_zone = RawZone(spark, options.raw)
    warehouse = Warehouse(spark, options.warehouse)
    return _print_report(
        build_from_folder(
            raw_zone, warehouse, _select_models(options), options.gated, options.wide
        )
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> bool:
    """ingest, then build"""
    return _ingest(spark, options) and _build(spark, options)


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """check the stored models without changing them"""
    return _print_report(
        check_warehouse(Warehouse(spark, options.warehouse), _select_models(options))
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> bool:
    """stage one type of CSV file, with a column for every name in any header"""
    (file_type,) = (
        csv_type for csv_type in CSV_FILE_TYPES if csv_type.folder == options.file_type
    )
    warehouse = Warehouse(spark, options.warehouse)
    staged = loading.load_csv_files(
        RawZone(spark, options.raw).read(file_type),
        file_type,
        warehouse,
        options.strict,
    )
    problems = warehouse.read("audit", f"{file_type.folder}_problems")
    print(
        f"{staged.count()} rows in {len(staged.columns)} columns, {problems.count()} problems"
    )
    return True


def _tables(spark: SparkSession, options: argparse.Namespace) -> bool:
    """list the stored tables with their row counts"""
    return _output_rows(Warehouse(spark, options.warehouse).row_counts(), options)


def _report(spark: SparkSession, options: argparse.Namespace) -> bool:
    """run a ready-made report on the stored marts"""
    build_report, inputs, parameters = REPORTS[options.name]
    warehouse = Warehouse(spark, options.warehouse)
    layers = {model.name: model.layer for model in ALL_MODELS}
    tables = (warehouse.read(layers[name], name) for name in inputs)
    df = build_report(*tables, **{name: getattr(options, name) for name in parameters})
    if "position" in df.columns:
        df = df.orderBy(df.columns[: df.columns.index("position") + 1])
    return _output_rows(df, options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """run a SQL query on the stored tables"""
    Warehouse(spark, options.warehouse).register_views()
    return _output_rows(spark.sql(options.statement), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """run any job, stream or analysis on a folder of Parquet feeds"""
    job = discover_feed_queries()[options.job]
    failures = []
    available_kwargs = {**vars(options), "on_failure": failures.append}
    accepted_params = {
        "raw_dir",
        "warehouse_dir",
        "wide",
        "on_failure",
    } & inspect.signature(job).parameters.keys()
    _output_rows(
        job(
            spark,
            options.feeds,
            **{name: available_kwargs[name] for name in accepted_params},
        ),
        options,
    )
    for failure in failures:
        print(f"FAILED: {failure}")
    return not failures


def _audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    """list the matches whose event counts differ between the stored layers"""
    mismatches = materialize(
        compare_events_across_layers(Warehouse(spark, options.warehouse)).filter(
            "status <> 'reconciled'"
        )
    )
    _output_rows(mismatches.orderBy("status", "match_id", "event_type"), options)
    return mismatches.filter("status = 'intermediate_differs'").isEmpty()


def _catalog(spark: SparkSession, options: argparse.Namespace) -> bool:
    """describe the stored models' columns, types, filled rows, checks and lineage"""
    return _output_rows(
        inventory.catalogue(
            Warehouse(spark, options.warehouse), _select_models(options)
        ),
        options,
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> bool:
    """drop every table, and print what can be deleted once no job is running"""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.clean()
    for row in inventory.find_reclaimable_storage(
        warehouse, RawZone(spark, options.raw_dir)
    ).collect():
        print(*row, sep="\t")
    return True


_COMMANDS = {
    "ingest": (_ingest, ["--provider", "--raw", "--all", "--force"]),
    "build": (
        _build,
        ["--raw", "--warehouse", "--all", "--select", "--gated", "--wide"],
    ),
    "update": (
        _update,
        [
            "--provider",
            "--raw",
            "--warehouse",
            "--all",
            "--force",
            "--select",
            "--gated",
            "--wide",
        ],
    ),
    "test": (_test, ["--warehouse", "--all", "--select"]),
    "stage": (_stage, ["file_type", "--raw", "--warehouse", "--strict"]),
    "tables": (_tables, ["--warehouse", "--rows", "--output"]),
    "report": (
        _report,
        ["name", "--warehouse", "--match-id", "--team-name", "--rows", "--output"],
    ),
    "sql": (_sql, ["statement", "--warehouse", "--rows", "--output"]),
    "run": (
        _run,
        [
            "job",
            "--feeds",
            "--raw-dir",
            "--warehouse-dir",
            "--wide",
            "--rows",
            "--output",
        ],
    ),
    "audit": (_audit, ["--warehouse", "--rows", "--output"]),
    "catalog": (_catalog, ["--warehouse", "--all", "--select", "--rows", "--output"]),
    "clean": (_clean, ["--warehouse", "--raw-dir"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a build or check failed, or its input was missing or malformed."""
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser(
        "models", help="describe every model: its grain, lineage and rules"
    )
    subparsers.add_parser("jobs", help="list what the run command can run")
    options = parser.parse_args(argv)

    if options.command == "models":
        print(*map(_describe_model, ALL_MODELS), sep="\n\n")
        return 0
    if options.command == "jobs":
        print(
            *(
                f"{name:34}{job.__doc__.splitlines()[0]}"
                for name, job in discover_feed_queries().items()
            ),
            sep="\n",
        )
        return 0
    handler, _ = _COMMANDS[options.command]
    try:
        return (
            0
            if handler(SparkSession.getActiveSession() or get_session(), options)
            else 1
        )
    except (NoFilesError, MalformedRecordError, MissingTableError) as error:
        parser.exit(1, f"{error}\n")


def _select_models(options: argparse.Namespace) -> Sequence[Model]:
    if options.select:
        return with_upstream(options.select)
    return ALL_MODELS if options.all else CORE_MODELS


def _output_rows(df: DataFrame, options: argparse.Namespace) -> bool:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
    return True


def _print_report(report: BuildReport) -> bool:
    for outcome in report.outcomes:
        row_count_text = (
            "" if outcome.row_count is None else f"{outcome.row_count:>15,} rows"
        )
        print(f"{outcome.status:8}{outcome.model.name:28}{row_count_text}")
        for check in outcome.checks:
            if not check["passed"]:
                print(
                    f"{'':10}{check['rule']}({check['column_name'] or ''}): {check['failures']} failures"
                )
    for problem, count in sorted(report.file_problems.items()):
        print(f"{problem}: {count}, listed in audit/file_problems")
    print("OK" if report.ok else "FAILED")
    return report.ok


def _describe_model(model: Model) -> str:
    rules = (
        ", ".join(f"{rule.name}({rule.column or ''})" for rule in model.rules) or "none"
    )
    return (
        f"{model.layer}.{model.name}\n"
        f"  one row per: {model.grain}\n"
        f"  built from:  {', '.join(model.inputs)}\n"
        f"  rules:       {rules}"
    )
