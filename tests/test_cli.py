"""The spark-submit entry runs the processing job and stops its session."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile


def test_process_data_command(small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    cmd = [
        sys.executable,
        "-m",
        "buyerlens",
        "process-data",
        "--reviews",
        os.path.join(small, "movie_review_raw.parquet"),
        "--purchases",
        os.path.join(small, "user_purchase.parquet"),
        "--database",
        "cli_process",
        "--root",
        root + "/files",
        "--run-id",
        "2024-01-01",
    ]
    out = subprocess.run(cmd, capture_output=True, text=True, timeout=600, cwd=root, env=env)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "Movie reviews count:" in out.stdout and "User purchases count:" in out.stdout
    assert "2024-01-01" in out.stdout
    assert os.path.isdir(os.path.join(root, "files", "tables", "user_purchase"))


def test_failing_command_exits_non_zero():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    cmd = [
        sys.executable, "-m", "buyerlens", "process-data",
        "--reviews", os.path.join(root, "missing"), "--purchases", os.path.join(root, "missing"),
        "--database", "cli_fail", "--run-id", "x",
    ]
    out = subprocess.run(cmd, capture_output=True, text=True, timeout=600, cwd=root, env=env)
    assert out.returncode != 0
