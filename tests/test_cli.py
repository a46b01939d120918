"""The command-line runner stores a job's result and never overwrites."""

from __future__ import annotations

import pytest


def test_broker_publishing_needs_a_broker_list(spark, sf0001):
    from ordertide.plans import drafts
    assert spark.conf.get(drafts.BROKERS_CONF, None) is None
    with pytest.raises(ValueError, match="broker"):
        drafts.publish_to_broker_topic(spark, sf0001)
