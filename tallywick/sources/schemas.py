"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Narrower source types accepted for each declared type, because they can be upcast losslessly.
_UPCASTABLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
}


class SchemaError(ValueError):
    """Raised when a required column is missing from a source or has an incompatible type."""


@dataclass(frozen=True)
class Schema:
    """A table's name and its required columns with their data types."""

    table: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def plus(self, **columns: str) -> Schema:
        """Return a copy of this schema with additional required columns."""
        return Schema(self.table, {**self.columns, **columns})

    def only(self, *columns: str) -> Schema:
        """Return a copy of this schema restricted to ``columns``."""
        return Schema(
            self.table,
            {name: dtype for name, dtype in self.columns.items() if name in columns},
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, or raise a ``SchemaError`` listing all mismatches."""
        actual_types = dict(df.dtypes)
        errors = []
        for name, dtype in self.columns.items():
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif actual_types[name] not in (dtype, *_UPCASTABLE_TYPES.get(dtype, ())):
                errors.append(
                    f"column {name} is {actual_types[name]}, expected {dtype}"
                )
        if errors:
            raise SchemaError(f"{self.table}: {'; '.join(errors)}")
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


FEED = Schema(
    "feed_actions",
    {
        "user_id": "bigint",
        "post_id": "bigint",
        "action": "string",
        "time": "timestamp_ntz",
        "gender": "int",
        "age": "int",
        "os": "string",
        "exp_group": "int",
    },
)

MESSAGES = Schema(
    "message_actions",
    {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp_ntz",
        "gender": "int",
        "age": "int",
        "os": "string",
    },
)

# Feed columns required to count views and likes: overall, per post and per experiment arm.
ACTIONS = FEED.only("user_id", "action", "time")
POST_ACTIONS = FEED.only(*ACTIONS.columns, "post_id")
ARM_ACTIONS = FEED.only(*ACTIONS.columns, "exp_group")

# Only jobs that handle late-arriving data require the ingestion timestamp.
FEED_ARRIVALS = FEED.plus(ingested_at="timestamp_ntz")
MESSAGE_ARRIVALS = MESSAGES.plus(ingested_at="timestamp_ntz")

EXPERIMENTS = Schema(
    "experiments",
    {
        "experiment_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "control_group": "int",
        "test_group": "int",
    },
)

ALERT_CANDIDATES = Schema(
    "alert_candidates",
    {
        "time": "timestamp_ntz",
        "slice": "string",
        "group_level": "string",
        "metric": "string",
    },
)

ALERTS_LOG = Schema(
    "alerts_log",
    {
        "time": "timestamp_ntz",
        "day_0_value": "double",
        "day_1_value": "double",
        "day_7_value": "double",
        "day_1_diff": "double",
        "day_7_diff": "double",
        "slice": "string",
        "group_level": "string",
        "metric": "string",
        "metric_name": "string",
        "is_alert": "int",
    },
)

METRIC_CATALOG = Schema(
    "metric_catalog",
    dict.fromkeys(
        ["metric", "metric_name", "source_table", "numerator", "denominator"], "string"
    ),
)

ALERT_ROUTES = Schema(
    "alert_routes",
    dict.fromkeys(
        ["slice", "metric", "channel", "chart_url", "dashboard_url"], "string"
    ),
)

ALERT_OWNERS = Schema(
    "alert_owners", dict.fromkeys(["subject_kind", "subject", "owner_handle"], "string")
)
