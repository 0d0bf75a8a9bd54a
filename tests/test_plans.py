"""Plan shape of the main jobs: no cross products, no single-partition
exchanges (an unpartitioned window or global sort), Python only where
intended, and column pruning at the cell scan."""

import contextlib
import io

import pytest

from plantflow.plans import daily_jobs as DJ
from plantflow.plans import instrument_jobs as IJ
from plantflow.plans import model_jobs as MJ
from plantflow.plans import profile_jobs as PJ
from plantflow.plans import sheet_jobs as SJ


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


JOBS = [DJ.daily_plant_table, DJ.filter_period, SJ.align_sheets, SJ.audit_all_null,
        PJ.cluster_profile, PJ.forecast_clusters, PJ.outlier_scores, PJ.indicator_shares,
        IJ.instrument_daily_values, IJ.equal_frequency_bins, MJ.confusion_matrix,
        MJ.select_predictors]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_products_or_single_partition(spark, root_small, job):
    plan = _plan(job(spark, root_small))
    assert "CartesianProduct" not in plan
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_cell_scan_reads_only_needed_columns(spark, root_small):
    plan = _plan(DJ.filter_period(spark, root_small))
    scans = [line for line in plan.splitlines() if "sheet_cells" in line and "ReadSchema" in line]
    assert scans
    assert all("file_path" not in line for line in scans)


def test_daily_table_runs_without_python(spark, root_small):
    plan = _plan(DJ.daily_plant_table(spark, root_small))
    for node in ("ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
