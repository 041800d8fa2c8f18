"""Exports that go on from a returned mark, and streams from another source than the landed feed."""

import pytest

from gensight.plans import faults, reports
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


@pytest.mark.parametrize("export", [faults.export_faults_since, reports.export_reports_since])
def test_returned_mark_repeats_no_row(spark, out, export):
    rows, mark = export(spark, SMALL, 0, out)
    assert rows.count() > 0 and mark == rows.agg({"time": "max"}).first()[0]
    again, same = export(spark, SMALL, mark, out)
    assert again.count() == 0 and same == mark
