"""Physical plans: filters and column pruning reach the scan, crosswalk joins are
broadcast, aggregations combine map-side, and windows share exchanges."""

from __future__ import annotations

from mobiflux.datasets import COLOCATION, POPULATION_TILE
from mobiflux.operators import dimensions
from mobiflux.plans import jobs
from mobiflux.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_movement_prov_pushes_filters_prunes_columns_and_broadcasts(spark, sf_small):
    text = _formatted(jobs.movement_prov_frame(spark, sf_small))
    assert "EqualTo(country,IT)" in text
    assert "StringStartsWith(source_path" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<source_path")][0]
    assert "start_polygon_name" not in scan and "length_km" not in scan
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    assert "partial_sum" in text


def test_weekly_matrix_windows_share_one_exchange(spark, sf_small):
    text = _formatted(jobs.movement_weekly_transition_matrix(spark, sf_small))
    # slot aggregation, day aggregation, and a single exchange by origin for both windows
    shuffles = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert len(shuffles) == 3
    assert shuffles[-1].startswith("Arguments: hashpartitioning(start_id")
    assert "Window" in text


def test_every_window_is_partitioned(spark, sf_small):
    for job in (
        jobs.movement_daily_probabilities,
        jobs.movement_total_probabilities,
        jobs.movement_weekra_probabilities,
        jobs.top_destinations_daily,
        jobs.outflow_anomalies,
        jobs.tile_daily_probabilities,
    ):
        text = _formatted(job(spark, sf_small))
        for line in text.splitlines():
            if line.startswith("Arguments:") and "windowspecdefinition" in line:
                assert "windowspecdefinition(" in line and "specifiedwindowframe" in line
                assert "windowspecdefinition(specifiedwindowframe" not in line, job.__name__


def test_dimensions_combine_raw_lines_by_hashing(spark, sf_small):
    source = RawTables(spark, str(sf_small))
    for found in (dimensions.ref_adm(source.lines(COLOCATION)), dimensions.ref_tile(source.lines(POPULATION_TILE))):
        steps = [line.strip(" +-:*()0123456789") for line in _plan(found).splitlines()]
        scan = next(i for i, s in enumerate(steps) if s.startswith("FileScan"))
        first_shuffle = max(i for i, s in enumerate(steps[:scan]) if s.startswith("Exchange"))
        assert any(s.startswith("HashAggregate") for s in steps[first_shuffle:scan])
        assert not any(s.startswith("Sort") for s in steps[first_shuffle:scan])
