"""Default parameters shared by the jobs.

The jobs take these as keyword arguments; the values here are only what a
caller gets when it does not pass its own.
"""

import datetime

# Run date of the nightly build: "yesterday" is AS_OF - 1 day.  The data of the
# fleet ends on 2024-12-31, so the default run is the morning after.
AS_OF = datetime.date(2025, 1, 1)

# Named period used when a job is not told which one to analyse.
PERIOD = "period2"

# Variable set of the discharge limits used by the quality profile.
VARIABLE_SET = "concentration"

# Number of value ranges a measure is cut into for the models.
BINS = 5

# Number of predictors kept per model target.
TOP_K = 4

# Number of water-quality regimes.
N_CLUSTERS = 4

# Maximum depth of the decision trees.
TREE_DEPTH = 4

# Months of forecast past the last observed month.
HORIZON = 6

# Months of data a period needs before it can be modelled.
MIN_SPAN_MONTHS = 8.5
