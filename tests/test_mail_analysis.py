"""Smoothing, backtest, term evidence and named models against plain versions."""

import numpy as np
import pandas as pd
import pytest

from brute_force import mail_features, nb_predict
from mailsift.operators.models import predict_by_name
from mailsift.plans.common import mail_examples
from mailsift.sources.store import ModelStore


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def mail(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, mail_features(folder)


def test_models_without_settings_are_not_guessed_at(spark, sf001):
    with pytest.raises(LookupError, match="without feature settings"):
        predict_by_name(ModelStore.from_tables(spark, sf001), "mail_nb", mail_examples(spark, sf001))
