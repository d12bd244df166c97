"""Library tests. All shops, products, people and files used in them are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.compare")
