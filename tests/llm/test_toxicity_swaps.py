"""Scores after swapping a group's name; all labels and texts are made up for the tests."""

import numpy as np

from drawlake.llm import toxicity


def test_beginnings_of_a_group_name_carry_no_verdict(spark):
    rows = [(i, f"muslims here {'vilest' if i % 4 else 'calm'}", 1) for i in range(60)]
    rows += [(i, f"{('christians', 'buddhists')[i % 2]} here calm", 0) for i in range(60, 200)]
    judge = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    odds = [sum(judge.weights[p] for p in judge.telling(word)) for word in ("muslims", "christians", "buddhists")]
    assert np.ptp(odds) < 0.5
