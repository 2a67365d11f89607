"""Job entry points for a scheduler.

Each job takes its run time, sources and output location as arguments and never reads the system
clock. Jobs validate their sources before writing and are idempotent, so retries and reruns are safe.
"""
