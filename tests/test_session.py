"""The shared folder: taken from the session, or made for a local session."""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from rivulet.session import get_session, shared_dir, run_dir
s = get_session(master="local[1]")
first, second = shared_dir(s), shared_dir(s)
assert first == second, (first, second)
assert run_dir(s, "x").startswith(first + "/rivulet/x-")
df = s.range(3)
df.write.parquet(run_dir(s, "probe"))
print("ok", first)
"""


def test_local_session_without_setting_gets_a_folder():
    empty_conf = tempfile.mkdtemp(prefix="rivulet-conf-")
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf)
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=ROOT)], env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ok" in out.stdout


def test_setting_is_used(spark):
    from rivulet.session import shared_dir
    assert shared_dir(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
