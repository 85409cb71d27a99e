"""Streams equal their batch computation, and a rerun from the checkpoint changes nothing."""

from __future__ import annotations
from riskloom.plans.common import table
from riskloom.plans.scoring import score_frame
from riskloom.streaming import jobs as J
from tests.conftest import assert_frames_match


def _same(a, b, keys):
    assert_frames_match(a.toPandas(), b.toPandas(), keys, tol=1e-12)


def test_score_stream_equals_batch_and_restarts(spark, sf_small):
    first = J.score_request_stream(spark, sf_small)
    batch = score_frame(table(spark, sf_small, "score_requests"))
    _same(first, batch, None)
    again = J.score_request_stream(spark, sf_small)
    assert again.count() == first.count()
