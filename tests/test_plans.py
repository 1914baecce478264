"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import os

from linkstats.operators import links, reports
from linkstats.plans import capture as capture_jobs
from linkstats.plans import inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_click_log_filters_prune_dates_and_reach_the_scan(spark, small):
    log = capture_jobs.capture_clicks(spark, small)
    text = plan(reports.top_countries(reports.filter_clicks(
        log, domain="go.shortbox.example", country="DE", start_ms=1793491200000, end_ms=1796083199999)))
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "EqualTo(domain,go.shortbox.example)" in text and "EqualTo(country,DE)" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "user_agent" not in read_schema and "target_url" not in read_schema
    assert "TakeOrderedAndProject" in text


def test_breakdown_sections_hash_aggregate(spark, small):
    text = plan(reports.link_breakdowns(inputs.clicks(spark, small)), mode="simple")
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_link_changes_stream_the_link_table_against_the_batch(spark, small):
    text = plan(links.delete_outcomes(inputs.links(spark, small), inputs.table(spark, small, "link_deletes")))
    # The batch's keys are the build side; the link table is not shuffled for the lookup.
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
