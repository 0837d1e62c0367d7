"""Fault injection for failing a job at a specific call."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(owner, name, after=False):
    """Inject a failure just before or ``after`` a call to ``owner.name`` and expect the block to raise."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
