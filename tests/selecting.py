"""Help fixtures precompute test cases in threads, since a small query leaves most cores idle."""

from collections.abc import Callable

import pytest


def selected_cases(request: pytest.FixtureRequest, test_func: Callable) -> list[dict]:
    """Return the parameters of each case of `test_func` selected for this pytest session."""
    return [
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    ]
