"""Plan shape: each input is featurised once per job, and filters and column
pruning reach the Parquet scan."""

import contextlib
import io
import re

import pytest

from mailsift.operators import naive_bayes as NB
from mailsift.plans import evaluation


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def python_evaluations(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, flags=re.M))


@pytest.mark.parametrize("job,expected", [
    (evaluation.nb_joint_scores, 1),
    (evaluation.evaluate_saved_models, 1),
    (evaluation.cluster_label_map, 1),
    (evaluation.kmeans_report, 1),           # cluster names come from their own job; test mail once
])
def test_each_input_is_featurised_once(spark, sf001, job, expected):
    assert python_evaluations(physical_plan(job(spark, sf001))) == expected


def test_naive_bayes_runs_broadcast_neither_sums_nor_the_previous_copy(spark):
    rows = spark.createDataFrame([(b, str(b % 2), [b, 5], [0.5, 0.5], False) for b in range(4)],
                                 "batch bigint, label string, indices array<int>, values array<float>, is_holdout boolean")
    plan = spark.createDataFrame([(b, b, 10 + b) for b in range(4)], "batch bigint, seq int, version_id bigint")
    terms = spark.createDataFrame([("0", 5, 2.0)], "label string, feature int, value double")
    counts = spark.createDataFrame([("0", 3)], "label string, n_rows bigint")
    state = NB.run_state(rows, plan, terms, counts, ["0", "1"], 8)
    last = {(r.label, r.feature): r.value for r in state.collect() if r.batch == 3}
    assert (last["0", 5], last["0", NB.DOC_COUNT], last["1", 5]) == (3.0, 5.0, 1.0)
    assert "Broadcast" not in physical_plan(state)
