"""Catalog of warehouse models, with their layers, inputs and data quality rules.

To add a model, write its build function and register it here after its upstream models. Builds, checks and
the CLI are all driven by these lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from touchline.functions.text import is_in, quoted
from touchline.models import intermediate, marts, staging, vocabulary
from touchline.quality.rules import (
    Rule,
    Rules,
    accepted_values,
    match_foreign_key,
    forbid_rows,
    not_null,
    primary_key,
    rows_per_match,
    unique_within_match,
)
from touchline.sources.match_documents import get_accepted_documents

EVENT_GROUP = "_event_group"


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table.

    `inputs` names the arguments of `build`: upstream models, or the raw sources 'documents', 'events' and
    'phases'. In a gated build, the model also waits for the checks on the models in `guarded_by`.
    `partition_by` lists the partition columns of the stored table. `selection` is set for models that only filter
    and project events, so they can be validated and counted without a separate scan.
    """

    layer: str
    name: str
    grain: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    rules: Sequence[Rule] = ()
    guarded_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    selection: intermediate.EventSelection | None = None

    @property
    def parents(self) -> list[str]:
        """The parent tables referenced by this model's foreign key rules."""
        return [rule.parent for rule in self.rules if rule.parent]


def _passthrough(rows: DataFrame) -> DataFrame:
    return rows


def _with_event_group(events: DataFrame) -> DataFrame:
    """Add the partition column. Unknown event types share one partition so a bad file cannot create thousands."""
    is_known_type = is_in("event_type", vocabulary.EVENT_TYPES)
    return events.selectExpr(
        "*", f"if({is_known_type}, event_type, 'other') AS {EVENT_GROUP}"
    )


def _prune_event_partitions(events: DataFrame, *event_types: str) -> DataFrame:
    """Read only the partitions for `event_types`, if the table has the partition column."""
    return (
        events.filter(is_in(EVENT_GROUP, event_types))
        if EVENT_GROUP in events.columns
        else events
    )


def _make_mart_builder(
    build_mart: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable[..., DataFrame]:
    return lambda player_matches, matches, events: build_mart(
        intermediate.with_match_context(player_matches, matches),
        _prune_event_partitions(events, *vocabulary.COUNTED_EVENT_TYPES),
    )


RECEIVED_WITHIN_MADE = forbid_rows(
    "received_within_made", "runs_received > off_ball_runs"
)
_KNOWN_MATCH_RULE = match_foreign_key("stg_matches")

# The match marts count all event types in a single scan of staging, but rely on the checks of the per-type tables.
_MATCH_MART_INPUTS = ("int_player_matches", "stg_matches", "stg_dynamic_events")
_EVENT_TABLES = ("int_off_ball_runs", "int_passing_options", "int_on_ball_engagements")

CORE_MODELS = (
    Model(
        "staging",
        "stg_matches",
        grain="match",
        inputs=["documents"],
        build=lambda documents: staging.matches(get_accepted_documents(documents)),
        rules=[
            *primary_key("match_id"),
            *not_null("match_date", "home_team_name", "away_team_name"),
        ],
    ),
    Model(
        "staging",
        "stg_match_players",
        grain="match and listed player",
        inputs=["documents"],
        build=lambda documents: staging.stage_match_players(
            get_accepted_documents(documents)
        ),
        rules=not_null("match_id", "player_id"),
    ),
    Model(
        "staging",
        "stg_dynamic_events",
        grain="match and event",
        inputs=["events"],
        build=_with_event_group,
        partition_by=[EVENT_GROUP],
        rules=[
            *not_null("event_id", "match_id", "event_type", "_source_file"),
            accepted_values("event_type", vocabulary.EVENT_TYPES),
            unique_within_match("grain", "event_id"),
        ],
    ),
    Model(
        "intermediate",
        "int_player_matches",
        grain="match and player who played",
        inputs=["stg_matches", "stg_match_players"],
        build=intermediate.player_matches,
        rules=[
            *primary_key("player_match_id"),
            *not_null("match_id", "player_id", "team_name", "minutes_played"),
            accepted_values("position_group", vocabulary.POSITION_GROUPS),
            _KNOWN_MATCH_RULE,
        ],
    ),
    Model(
        "intermediate",
        "int_off_ball_runs",
        grain="run",
        inputs=["stg_dynamic_events"],
        build=lambda events: intermediate.off_ball_runs(
            _prune_event_partitions(events, vocabulary.RUN)
        ),
        selection=intermediate.RUNS,
        rules=[
            *primary_key("run_id"),
            *not_null("match_id", "player_id", "run_type"),
            accepted_values("run_type", vocabulary.RUN_TYPES),
            _KNOWN_MATCH_RULE,
        ],
    ),
    Model(
        "intermediate",
        "int_passing_options",
        grain="passing option",
        inputs=["stg_dynamic_events"],
        build=lambda events: intermediate.passing_options(
            _prune_event_partitions(events, vocabulary.OPTION)
        ),
        selection=intermediate.PASSING_OPTIONS_SPEC,
        rules=[
            *primary_key("passing_option_id"),
            *not_null("match_id", "player_id"),
            _KNOWN_MATCH_RULE,
        ],
    ),
    Model(
        "intermediate",
        "int_on_ball_engagements",
        grain="engagement",
        inputs=["stg_dynamic_events"],
        build=lambda events: intermediate.on_ball_engagements(
            _prune_event_partitions(events, vocabulary.ENGAGEMENT)
        ),
        selection=intermediate.ENGAGEMENTS_SPEC,
        rules=[
            *primary_key("engagement_id"),
            *not_null("match_id", "engagement_type"),
            accepted_values("engagement_type", vocabulary.ENGAGEMENT_TYPES),
            _KNOWN_MATCH_RULE,
        ],
    ),
    Model(
        "marts",
        "player_match_metrics",
        grain="match and player who played",
        inputs=_MATCH_MART_INPUTS,
        build=_make_mart_builder(marts.player_match_metrics),
        rules=[
            *primary_key("player_match_id"),
            *not_null("player_name", "minutes_tip", "off_ball_runs"),
            RECEIVED_WITHIN_MADE,
        ],
        guarded_by=_EVENT_TABLES,
    ),
    Model(
        "marts",
        "team_match_summary",
        grain="match and team",
        inputs=_MATCH_MART_INPUTS,
        build=_make_mart_builder(marts.team_match_summary),
        rules=[
            *primary_key("team_match_id"),
            *not_null("team_name"),
            rows_per_match("two_teams", 2),
        ],
        guarded_by=_EVENT_TABLES,
    ),
    Model(
        "marts",
        "team_season_summary",
        grain="team",
        inputs=["team_match_summary"],
        build=marts.team_season_summary,
        rules=[
            *primary_key("team_id"),
            *not_null("team_name", "matches_in_sample", "minutes_tip"),
        ],
    ),
)

PHASE_MODELS = (
    Model(
        "staging",
        "stg_phases_of_play",
        grain="match and phase",
        inputs=["phases"],
        build=_passthrough,
        rules=not_null("match_id", "index", "_source_file"),
    ),
    Model(
        "intermediate",
        "int_phases_of_play",
        grain="phase",
        inputs=["stg_phases_of_play"],
        build=intermediate.phases_of_play,
        rules=[
            *primary_key("phase_id"),
            *not_null("match_id"),
            accepted_values("in_possession_phase", vocabulary.PHASE_TYPES),
            _KNOWN_MATCH_RULE,
        ],
    ),
    Model(
        "marts",
        "team_phase_summary",
        grain="match, team and type of phase",
        inputs=["int_phases_of_play"],
        build=marts.team_phase_summary,
    ),
)

POSSESSION_MODELS = (
    Model(
        "intermediate",
        "int_player_possessions",
        grain="possession",
        inputs=["stg_dynamic_events"],
        build=lambda events: intermediate.select_player_possessions(
            _prune_event_partitions(events, vocabulary.POSSESSION)
        ),
        selection=intermediate.POSSESSIONS_SPEC,
        rules=[
            *primary_key("possession_id"),
            *not_null("match_id", "player_id"),
            _KNOWN_MATCH_RULE,
        ],
    ),
    Model(
        "marts",
        "player_possession_summary",
        grain="player",
        inputs=["int_player_possessions"],
        build=marts.player_possession_summary,
        rules=primary_key("player_id"),
    ),
)

ALL_MODELS = (*CORE_MODELS, *PHASE_MODELS, *POSSESSION_MODELS)


def with_upstream(
    names: Iterable[str], models: Sequence[Model] = ALL_MODELS
) -> list[Model]:
    """Return the named models and all upstream models that they or their rules depend on, in build order."""
    required = set(names)
    if unknown := required - {model.name for model in models}:
        raise ValueError(f"There is no model named {', '.join(sorted(unknown))}")
    for model in reversed(models):
        if model.name in required:
            required.update(model.inputs, model.parents)
    return [model for model in models if model.name in required]


def get_direct_dependencies(
    model: Model, models: Sequence[Model] = ALL_MODELS
) -> list[str]:
    """Return the models that must pass before `model` is built, excluding the inputs of its `guarded_by` models."""
    models_by_name = {other.name: other for other in models}
    transitive_deps = {
        name for guard in model.guarded_by for name in models_by_name[guard].inputs
    }
    return sorted(
        models_by_name.keys() & {*model.inputs, *model.guarded_by} - transitive_deps
    )


def derive(
    sources: Mapping[str, DataFrame], models: Iterable[Model]
) -> dict[str, DataFrame]:
    """Return the sources and models as lazy DataFrames keyed by name, without materializing anything."""
    tables = dict(sources)
    for model in models:
        tables[model.name] = model.build(*(tables[name] for name in model.inputs))
    return tables


def derive_for_checks(
    sources: Mapping[str, DataFrame], rules: Rules
) -> tuple[dict[str, DataFrame], Rules]:
    """Return derived tables and equivalent rules, rewritten so that all event tables are validated in one scan.

    The event tables are replaced by a single table with all of their columns, and each rule is restricted to
    the rows of its own model.
    """
    models = with_upstream(rules)
    tables, rules = derive(sources, models), dict(rules)
    selections = {
        model.name: model.selection
        for model in models
        if model.selection and model.name in rules
    }
    if not selections:
        return tables, rules
    events = tables["stg_dynamic_events"]
    columns = dict.fromkeys(map(quoted, events.columns))
    for name, selection in selections.items():
        columns |= dict.fromkeys(
            column for column in selection.columns if column not in events.columns
        )
        rules[name] = [
            replace(rule, picks=f"({selection.condition}) AND ({rule.picks})")
            for rule in rules[name]
        ]
    return (
        tables
        | dict.fromkeys(
            ["stg_dynamic_events", *selections], events.selectExpr(*columns)
        ),
        rules,
    )
