"""A result that is made again takes the place of the one before."""

from __future__ import annotations

import pytest
from ledgerloom.sinks.tables import current_report


def test_a_report_that_never_ran(spark):
    assert current_report(spark, "never_ran") is None
