"""Rating models: SQL statements where the output is fixed, laws elsewhere."""

import numpy as np
import pytest
from reelstats.sources import tables

from .conftest import data_dir


def test_joint_biases_that_do_not_converge_raise(spark):
    from reelstats.operators.biases import fit_joint_biases
    train = tables.ratings(spark, data_dir("sf0.001")).where("rating between 1 and 5").select("user_id", "movie_id", "rating")
    with pytest.raises(RuntimeError):
        fit_joint_biases(train, max_iter=1)
