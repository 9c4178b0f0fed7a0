"""Inject a failure at a chosen point in a job to simulate node loss."""

import itertools
from contextlib import contextmanager
from types import SimpleNamespace
from unittest import mock

from pyspark.errors import StreamingQueryException


class Stopped(Exception):
    """Raised to deliberately abort a job in a test."""


@contextmanager
def stopped_before(target, method_name: str, call: int = 1):
    """Abort the `with` block just before invocation number `call` of the given method.

    Yields an object whose `happened` attribute indicates whether the failure was injected.
    """
    original = getattr(target, method_name)
    call_counter = itertools.count(1)
    failure = SimpleNamespace(happened=False)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            failure.happened = True
            raise Stopped
        return original(*args, **kwargs)

    with mock.patch.object(target, method_name, fail_on_nth_call):
        try:
            yield failure
        except (Stopped, StreamingQueryException):
            if not failure.happened:
                raise
