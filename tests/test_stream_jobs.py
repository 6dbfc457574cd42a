"""Stream jobs over the stored tables against batch results.

The stored tables arrive as one micro-batch, then the end of input moves the
watermark, so a stream emits exactly the windows and sessions that the final
watermark closes, and live-clock results must add up to the batch totals.
"""

from __future__ import annotations

import os
from streamkit.plans import activity, streams


def test_dimension_refresh_lookup_matches_batch_enrichment(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    enriched, _ = activity.enrich_activities(activity.messages(spark, folder), activity.mapping(spark, folder))
    cols = ["partition", "offset", "user_id", "act_id", "act_name", "act_time"]
    expected = sorted(tuple(r) for r in enriched.select(cols).collect())
    got = sorted(tuple(r) for r in streams.dimension_refresh_lookup(spark, folder).select(cols).collect())
    assert got == expected
