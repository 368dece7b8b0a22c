"""Thresholds and explanations of the spam filter against plain versions."""

import numpy as np
import pytest

from brute_force import mail_features
from mailsift.operators import metrics as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def filtered(request, data_root):
    """The folder, its test mail with scores, and the weight of every bucket."""
    folder = f"{data_root}/{request.param}"
    mail = mail_features(folder)
    train, test = mail[mail.channel == "train"], mail[mail.channel == "test"].copy()
    prior, weights = 0.0, np.zeros(4096)
    for label, sign in (("1", 1), ("0", -1)):
        own = train[train.label == label]
        total = np.sum(own.x.to_numpy(), axis=0)
        prior += sign * np.log(len(own) / len(train))
        weights += sign * np.log((total + 1) / (total.sum() + 4096))
    test["score"] = [round(prior + x @ weights, 9) for x in test.x]
    return folder, test, prior, weights


def plain_threshold(scores, spam, limit):
    best = None
    for at in sorted(set(scores), reverse=True):
        if 1000 * sum(s >= at and not y for s, y in zip(scores, spam)) <= limit * sum(not y for y in spam):
            best = at
    ham, caught = (sum(best is not None and s >= best and y == kind for s, y in zip(scores, spam)) for kind in (False, True))
    return best, ham, caught, caught / max(1, ham + caught), caught / max(1, sum(spam))


def test_thresholds_never_part_equal_scores(spark):
    cases = [[(3.0, 0), (3.0, 1), (1.0, 1)], [(2.0, 1), (1.0, 0), (1.0, 1), (0.0, 1)], [(1.0, 1), (0.5, 1)], [(1.0, 0)],
             [(float(i % 7), i % 3 == 0) for i in range(50)]]
    for rows in cases:
        # several ranges of scores, as in a large table
        frame = spark.createDataFrame([(s, str(int(y))) for s, y in rows], "score double, label string")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = M.thresholds(M.flagged_from(frame, "1"), (0, 300, 500)).collect()
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        want = [plain_threshold([s for s, _ in rows], [bool(y) for _, y in rows], k) for k in (0, 300, 500)]
        assert [r[1:] for r in got] == want
    assert M.thresholds(M.flagged_from(frame.limit(0), "1"), (0, 1)).count() == 0
