"""Helpers for capturing the query plans of the tables a job writes as it runs."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def plan_text(df, mode="formatted"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def recorded_queries(mode="formatted"):
    """Like :func:`recorded_plans`, but also capture plans for ``count`` and ``collect`` calls."""

    def wrap_action(action):
        def wrapper(df):
            plans.append(plan_text(df, mode))
            return action(df)

        return wrapper

    with (
        recorded_plans(mode) as plans,
        patch.object(DataFrame, "count", wrap_action(DataFrame.count)),
        patch.object(DataFrame, "collect", wrap_action(DataFrame.collect)),
    ):
        yield plans


@contextmanager
def recorded_plans(mode="formatted"):
    """Capture the query plan of every DataFrame written or checkpointed within the block."""
    plans = []
    original_init = DataFrameWriter.__init__
    original_checkpoint = DataFrame.checkpoint

    def record_write(writer, df):
        plans.append(plan_text(df, mode))
        original_init(writer, df)

    def record_checkpoint(df):
        plans.append(plan_text(df, mode))
        return original_checkpoint(df)

    with (
        patch.object(DataFrameWriter, "__init__", record_write),
        patch.object(DataFrame, "checkpoint", record_checkpoint),
    ):
        yield plans
