"""Default arguments shared across queries."""

import os
from datetime import date

from kerbstone.models.boosting import BoostingSettings

# Data received before this date is treated as historical; the rest is treated as new.
CUTOVER = date(2015, 1, 1)

ROUNDS_ENV_VAR = "KERBSTONE_ROUNDS"


def default_settings() -> BoostingSettings:
    """Return the production settings. Set ``KERBSTONE_ROUNDS`` to override the boosting rounds."""
    return BoostingSettings(
        rounds=int(os.environ.get(ROUNDS_ENV_VAR, BoostingSettings.rounds))
    )
