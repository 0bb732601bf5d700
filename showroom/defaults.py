"""Default parameters shared by the jobs.

Reports take ``as_of`` ("today") as a parameter so every result can be
reproduced; these are the values used when the caller gives none.
"""

import datetime as _dt

# "Today" for reports: only sales strictly before this date count.
AS_OF = _dt.date(2026, 4, 20)
# "Now" for the gateway health view (UTC).
NOW = _dt.datetime(2026, 4, 20, 0, 0, 0, tzinfo=_dt.timezone.utc)
# Split point between the existing and the newly generated model outputs in
# the incremental refresh jobs (UTC).
REFRESH_CUTOFF = _dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Catalog namespace the lakehouse tables are registered in.
DATABASE = "showroom"

# Cost of one model token in US dollars, used by the operations views.
USD_PER_TOKEN = 0.000015

# Budget band bounds used when a customer gave no bound.
NO_UPPER_BUDGET = 99_999_999
