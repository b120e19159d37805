"""Session fallbacks, each in a fresh process that has no checkpoint folder set."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

SCRIPT = """
from credence.session import build_session, checkpoint_root, staged

spark = build_session(master="local[2]", conf={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"})
first = checkpoint_root(spark)
assert first == checkpoint_root(spark)
assert staged(spark.range(5), "numbers").count() == 5
print("folder kept")
"""


def test_local_session_without_checkpoint_folder():
    repo = Path(__file__).resolve().parent.parent
    run = subprocess.run([sys.executable, "-c", SCRIPT], cwd=repo, capture_output=True, text=True, timeout=300)
    assert "folder kept" in run.stdout, run.stderr[-2000:]
