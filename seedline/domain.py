"""Domain constants shared by all jobs: seasons, sources, rounds, features and keys."""

# Default season range for imports. The last season is also the default forecast target.
FIRST_SEASON = 2003
LAST_SEASON = 2018

# The two external sources of team ratings.
EFFICIENCY = "efficiency"
POWER = "power"
SOURCES = (EFFICIENCY, POWER)

# Names of knockout rounds 1 to 6. Smaller brackets start in a later round.
ROUND_NAMES = (
    "Round of 64",
    "Round of 32",
    "Sweet Sixteen",
    "Elite Eight",
    "National Semifinals",
    "National Championship",
)
FINAL_ROUND = len(ROUND_NAMES)
# Round name for games played before any bracket starts.
QUALIFYING = "Qualifying"

# Model features, in a fixed order. Each is the team's value minus the opponent's.
ENTRY_FEATURES = ("rpi", "seed")
EFFICIENCY_FEATURES = (
    "luck",
    "eff_rank",
    "adj_o",
    "adj_d",
    "adj_t",
    "sos_o",
    "sos_d",
    "ncsos_em",
)
POWER_FEATURES = ("predictor",)
RATING_FEATURES = EFFICIENCY_FEATURES + POWER_FEATURES
FEATURES = ENTRY_FEATURES + RATING_FEATURES

# Maps the name column for each side of a game or matchup to the prefix of its value columns.
ROLE_PREFIXES = {"team": "team_", "opponent": "opp_"}

DEFAULT_MODEL = "house"
LEARNED_MODEL = "learned"
DEFAULT_SEED = 0

GAME_KEY = ("league_id", "season", "game_date", "winner")
TEAM_KEY = ("league_id", "season", "team")
PAGE_KEY = ("league_id", "source", "season", "division_no")
ALIAS_KEY = ("league_id", "source", "alias_name")
MATCHUP_KEY = ("bracket_id", "round_no", "matchup_no")


def seasons_through(last_season: int) -> range:
    """Return the seasons that have ratings, up to and including ``last_season``."""
    return range(FIRST_SEASON, last_season + 1)
