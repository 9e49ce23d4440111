"""Cross-validation of model settings on the smallest tables."""

import pytest
from shelfwise.session import side_by_side


def test_work_side_by_side_keeps_its_order_and_reports_errors(spark):
    assert side_by_side(spark, lambda n: spark.range(n).count(), [5, 0, 3, 9, 1], at_once=2) == [5, 0, 3, 9, 1]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda n: 1 / n, [1, 0])
