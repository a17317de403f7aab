"""Accepted values documented by the tracking provider. The data quality checks report any others."""

RUN = "off_ball_run"
OPTION = "passing_option"
ENGAGEMENT = "on_ball_engagement"
POSSESSION = "player_possession"

# The event types that the player and team marts count.
COUNTED_EVENT_TYPES = (RUN, OPTION, ENGAGEMENT)
EVENT_TYPES = (*COUNTED_EVENT_TYPES, POSSESSION)

RUN_TYPES = (
    "behind",
    "coming_short",
    "cross_receiver",
    "dropping_off",
    "overlap",
    "pulling_half_space",
    "pulling_wide",
    "run_ahead_of_the_ball",
    "support",
    "underlap",
)
ENGAGEMENT_TYPES = ("pressing", "pressure", "counter_press", "recovery_press", "other")
POSITION_GROUPS = (
    "Center Forward",
    "Central Defender",
    "Full Back",
    "Midfield",
    "Wide Attacker",
    "Other",
)
PHASE_TYPES = (
    "build_up",
    "create",
    "finish",
    "direct",
    "chaotic",
    "set_play",
    "transition",
    "quick_break",
)

# SQL predicates for filtering the combined event table by event type.
IS_RUN, IS_OPTION, IS_ENGAGEMENT, IS_POSSESSION = (
    f"event_type = '{name}'" for name in EVENT_TYPES
)
IS_COUNTED = f"event_type IN {COUNTED_EVENT_TYPES}"
