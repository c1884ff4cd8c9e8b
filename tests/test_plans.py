"""Plan checks: no Python evaluation in the analysis, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from blocklens.plans import study as S


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["smell_prevalence", "smell_risk", "dataset_summary", "weighted_histogram", "segment_risk", "purity_percentiles"])
def test_no_python_in_analysis(spark, tiny, name):
    fn = getattr(S, name if name != "weighted_histogram" else "weighted_histogram_query")
    text = plan_text(fn(spark, tiny))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_scan_reads_only_needed_columns(spark, tiny):
    text = plan_text(S.low_purity_share(spark, tiny))
    # The reports scan needs only the key columns here, never the smell detail fields.
    assert "groupSize" not in text
    assert "title" not in text


def test_windows_are_partitioned(spark, tiny):
    for name in ("smell_thresholds", "top_smelly_originals", "thresholds_by_mastery_level"):
        text = plan_text(getattr(S, name)(spark, tiny))
        for line in text.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "specifiedwindowframe" in line.lower()
                assert "windowspecdefinition(ROWS" not in line  # no window over the whole input
