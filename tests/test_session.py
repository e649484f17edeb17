"""The shared work folder comes from the session and run folders never collide."""

from __future__ import annotations

import subprocess
import sys
import time
from pathlib import Path

from shoplens.session import RECOMMENDED_CONF, checkpoint_root, run_folder


def test_checkpoint_root_is_read_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root and spark.sparkContext.getCheckpointDir().rstrip("/") == root
    assert checkpoint_root(spark) == root


def test_run_folders_are_unique_and_under_the_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


APPLICATION = """
import sys
from shoplens.session import build_session, run_folder, scratch_folder

spark = build_session("local[1]", **{"spark.checkpoint.dir": sys.argv[1]})
kept, scratch = run_folder(spark, "kept"), scratch_folder(spark, "scratch")
for folder in kept, scratch:
    spark.range(3).write.parquet(folder)
assert spark.read.parquet(scratch).count() == 3
"""


def test_only_scratch_folders_go_when_the_application_ends(tmp_path):
    subprocess.run([sys.executable, "-c", APPLICATION, str(tmp_path)], check=True, cwd=Path(__file__).parents[1])
    until = time.monotonic() + 60  # the JVM ends a little after Python
    while (names := [p.name.split("-")[0] for p in tmp_path.glob("*/*")]) != ["kept"] and time.monotonic() < until:
        time.sleep(0.2)
    assert names == ["kept"]


def test_recommended_settings_keep_the_web_ui_off():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
