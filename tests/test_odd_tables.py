"""Jobs on the odd tables: nulls, repeated rows, repeated keys, a conflicting pin."""

from __future__ import annotations

import os

import pytest

from ordertide.operators.routing import RoutingTableError
from ordertide.plans import delivery, drafts, keys, routing


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


def test_conflicting_pins_stop_routing_jobs(spark, odd):
    problems = {(r.key, r.problem) for r in routing.routing_table_check(spark, odd).collect()}
    assert any(p == "conflicting_partitions" for _, p in problems)
    for job in (routing.route_keyed_messages, routing.routing_conformance, drafts.publish_order_drafts, delivery.repartition_topic):
        with pytest.raises(RoutingTableError):
            job(spark, odd).count()
