"""Feedback routing against the naive Bayes formula."""

import math
import os

import pytest
from quarry.plans.feedback import route_feedback, run_feedback_routing


def test_unseen_words_and_no_training_rows(spark):
    # Comments made up for the test.
    rows = [(1, "feedback", "Pass ", "coupon coupon gone"), (2, "feedback", "app", "it crashed"), (3, "feedback", None, "COUPON!"),
            (4, "feedback", "other", "?"), (5, "feedback", "other", "  "), (6, "claim", None, "coupon"), (7, "feedback", "x", None)]
    table = spark.createDataFrame(rows, "request_id long, kind string, feedback_type string, comment string")
    found = {r.request_id: (r.type, round(r.probability, 6)) for r in route_feedback(table).collect()}
    # Three occurrences of "coupon" and "gone" and two other words: V is 4.
    assert found == {3: ("pass", round(3 / 7 / (3 / 7 + 1 / 6), 6)), 4: ("app", 0.5)}
    assert {r.type for r in route_feedback(table.where("request_id > 2")).collect()} == {"app"}
