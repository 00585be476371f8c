"""Library tests. All orders, names, email addresses and phone numbers are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
