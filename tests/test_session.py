"""A session starts without a preset checkpoint folder and can write."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
from freightledger.session import get_session, stored
spark = get_session(master="local[1]")
print("rows", stored(spark.range(3), "numbers").count())
"""


def test_session_without_configuration():
    settings = {**os.environ, "SPARK_CONF_DIR": tempfile.mkdtemp(prefix="fl-conf-")}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=settings, capture_output=True, text=True, timeout=120)
    assert "rows 3" in done.stdout, done.stderr[-2000:]
