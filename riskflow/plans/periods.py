"""Fixed dates used by the named queries. The underlying jobs accept any date."""

from datetime import date

from riskflow.functions.dates import month_starts

# Training cutoffs of the first production model and of the latest monthly run.
FIRST_CUTOFF = date(2025, 5, 1)
LATEST_CUTOFF = date(2026, 4, 1)
MONTHLY_CUTOFFS = tuple(month_starts(FIRST_CUTOFF, LATEST_CUTOFF))

# Date range of the nightly drift checks during the first year in production.
FIRST_CHECK_DATE = date(2025, 5, 2)
LAST_CHECK_DATE = date(2026, 5, 1)
