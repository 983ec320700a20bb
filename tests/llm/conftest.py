from collections.abc import Callable

import pytest

from tests.test_lost_executors import simulate_executor_loss


@pytest.fixture
def start_losing_the_executor(spark, monkeypatch) -> Callable[[], list]:
    """Provide a function that enables simulated executor loss after each checkpoint and returns a log of the losses."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    loss_events = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        loss_events.append(df.columns)
        return checkpointed_df

    def enable_executor_loss() -> list:
        monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
        return loss_events

    return enable_executor_loss
