"""Anomaly monitoring on 15-minute metrics.

A *bucket* is a clock-aligned 15-minute window identified by its start time, and a *slot* is its
time of day. Events are aggregated into buckets first, so downstream steps process at most 96 rows
per series and day.
"""
