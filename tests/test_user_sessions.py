"""Sessions of the activity stream: arrivals with restarts, open sessions included, against SQL."""

from __future__ import annotations

import os

import numpy as np

from compare import assert_same, duck
from helpers import id_cuts, write_part
from stockline.sources.tables import Tables
from stockline.streaming import user_sessions


def test_sessions_across_restarts_equal_sql(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    audit = Tables(spark, folder).audit_log
    for i, (low, high) in enumerate(id_cuts(audit, 5)):
        write_part(audit, low, high, f"{tmp_path}/source/part-{i}")
        if i in (1, 2, 4):  # the job stops after each run and starts again
            got = user_sessions.run_sessions(spark, f"{tmp_path}/source/*", f"{tmp_path}/job", files_per_batch=1)
    assert_same(got, duck(folder), user_sessions.SESSION_STREAM_SQL)


def test_joined():
    rows = np.array([[100, 100, 1], [0, 10, 4], [15, 15, 1], [21, 21, 2], [5, 6, 1]])
    assert user_sessions.joined(rows, 5).tolist() == [[0, 15, 6], [21, 21, 2], [100, 100, 1]]
