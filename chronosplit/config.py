"""Domain constants shared by the operators.

These are properties of the timing data, not tuning knobs: checkpoint names
used by the imputation model, the start and finish line names, and the
event-name vocabulary that identifies half marathons and marathons.
"""

# Participation key and reading key.
PARTICIPATION = ("athlete_id", "race_id", "event_id")
READING_KEY = PARTICIPATION + ("split",)
# An athlete in one race, whatever the event: what timekeepers correct.
RUNNER = ("athlete_id", "race_id")


def keyed(scope: str) -> list[str]:
    """The participation key and ``scope``, the column whose rows are modelled together."""
    return list(dict.fromkeys([*PARTICIPATION, scope]))


# Start line and finish line checkpoint names, compared as exact text.
START_SPLIT = "Salida"
FINISH_SPLIT = "Meta"

# Checkpoints whose segment times the imputation model uses, in course order.
MODEL_SPLITS = ("5K", "10K", "15K", "20K", "Meta")

# Kilometres credited to each model checkpoint by the cumulative-basis speed
# (5, 10, 15, 20 km and the full marathon distance at the finish).
CUMULATIVE_KM = {"5K": 5.0, "10K": 10.0, "15K": 15.0, "20K": 20.0, "Meta": 42.195}

# Normalised event names (trimmed, lower case, accents removed, single
# spaces) and the standard event type each one stands for.
EVENT_STD_NAMES = {
    "media": ("media maraton", "mitja marato", "21k", "half marathon"),
    "maraton": ("maraton", "marato", "42k", "marathon"),
}
DEFAULT_EVENT_TYPES = ("media", "maraton")

# Seconds in a 365.25-day year, the unit of age at race.
SECONDS_PER_YEAR = 31_557_600.0

# Imputation defaults: share of complete rows hidden, hash seed, neighbour
# grid and weightings.
MASK_FRACTION = 0.05
MASK_SEED = 42
GRID_K = (3, 5, 7, 10, 15)
GRID_WEIGHTS = ("uniform", "distance")
