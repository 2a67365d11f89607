"""Schema-validated readers and idempotent table writers."""
