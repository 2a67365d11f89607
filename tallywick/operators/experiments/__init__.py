"""Analysis of click-through experiments.

The feed is aggregated in two stages. *Units* hold each user's likes and views. A *profile* is a
frequency table of units by (likes, views), with the count in ``weight``. Every user metric derives
from these two values, so tests on the profile are exact. The profile also stays small: N events
produce at most about N^(2/3) distinct pairs.
"""
