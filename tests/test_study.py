"""The merged study: spine, fan-out of logs, and reconciled logs."""

import os


def test_scale_conf_sizes_partitions():
    from cohortlake.session import scale_conf

    conf = scale_conf(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 102400
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"
