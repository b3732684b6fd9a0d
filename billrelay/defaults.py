"""Default arguments for the predefined queries. Jobs always receive these values from their caller."""

from datetime import date, datetime

from billrelay.parameters import DayWindow, Institution

WINDOW = DayWindow(date(2025, 1, 1), date(2025, 6, 30))
BACKFILL_WINDOWS = (
    DayWindow(date(2025, 1, 1), date(2025, 3, 31)),
    DayWindow(date(2025, 4, 1), date(2025, 6, 30)),
)
LAST_MONTH = DayWindow(date(2025, 6, 1), date(2025, 6, 30))
LAST_DAY = DayWindow(date(2025, 6, 30), date(2025, 6, 30))
RUN_DATE = date(2025, 7, 1)
DAILY_RUN_DATES = (RUN_DATE, date(2025, 7, 2))
#: Run dates separated by three missed daily runs.
CATCH_UP_DATES = (date(2025, 6, 29), date(2025, 7, 3))
#: Exclusive arrival-date cutoffs for replaying the billing systems in batches. A final batch holds the remaining rows.
DELIVERY_DATES = (date(2025, 4, 1), date(2025, 7, 15))
RUN_TIME = datetime(2025, 7, 2, 2, 0, 0)
INSTITUTION = Institution(
    code="H0001", name="Example Hospital", region_code="990100", supervisor_code="S0001"
)
SECOND_INSTITUTION = Institution(
    code="H0002",
    name="Second Example Hospital",
    region_code="990100",
    supervisor_code="S0001",
)
