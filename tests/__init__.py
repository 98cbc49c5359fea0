"""Test suite. Enables pytest assertion rewriting so failures in shared helpers show values."""

import pytest

pytest.register_assert_rewrite("tests.support")
