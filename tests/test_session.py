"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

import os

from ticklake.session import checkpoint_root, table_name, work_dir


def test_work_folders_live_under_the_checkpoint_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second and first.startswith(root) and os.path.isdir(first)


def test_table_names_are_identifiers():
    assert table_name("/x/quotes_to_table-0a1b2c") == "ticks_quotes_to_table_0a1b2c"
