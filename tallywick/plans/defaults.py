"""Default dates and experiment arms for the predefined queries."""

from datetime import date, datetime

from tallywick.functions.clock import BUCKET, Period, floor_to_bucket

NOW = datetime(2022, 7, 5, 18, 7)
RUN_DATE = NOW.date()
LAST_BUCKET = floor_to_bucket(NOW) - BUCKET

# The A/A week, when all arms received the same treatment, and the A/B test week that followed.
AA_WEEK = Period.days(date(2022, 6, 6), date(2022, 6, 12))
AA_ARMS = (2, 3)
AB_WEEK = Period.days(date(2022, 6, 13), date(2022, 6, 19))
AB_ARMS = (1, 2)
AB_PAIRS = ((0, 3), (1, 2))
