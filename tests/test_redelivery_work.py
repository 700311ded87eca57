"""Test that existing rows of redelivered files are removed without sorting the wide table."""

import re

from claimdock.plans import maintenance
from tests.plans import capture_write_plans


def test_anti_join_avoids_sort_when_file_names_cannot_be_broadcast(cramped, odd_dir):
    plan = capture_write_plans(maintenance.redelivery_replace, cramped, odd_dir)[
        "claim_details"
    ]
    assert "LeftAnti" in plan
    assert not re.search(r"\) Sort", plan)
