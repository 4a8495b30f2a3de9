"""The command line writes a job's result into a new folder and never replaces one."""

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_cli_writes_once(data_root, tmp_path):
    out = str(tmp_path / "out")
    cmd = [sys.executable, "-m", "cairn.jobs", "org_hierarchy", os.path.join(data_root, "sf0.001"), out]
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    first = subprocess.run(cmd, cwd=repo, capture_output=True, text=True, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    assert pq.read_table(os.path.join(out, "org_hierarchy")).num_rows > 0
    second = subprocess.run(cmd, cwd=repo, capture_output=True, text=True, timeout=600)
    assert second.returncode != 0 and "already exists" in second.stderr
