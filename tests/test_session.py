"""Tables can be stored, reused and deleted also where Spark's settings name no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import os
from basketlab.plans import context
from basketlab.session import checkpoint_dir, discard, local_session, materialize
spark = local_session(2, 2)
assert not spark.conf.get("spark.checkpoint.dir", None)
table = materialize(spark.range(9))
again = materialize(table)
assert checkpoint_dir(spark) == checkpoint_dir(spark) and again.count() == 9
discard(table)
assert again.count() == 9 and len(os.listdir(checkpoint_dir(spark))) >= 1
kept = context.shared(spark, "folder", "numbers", lambda: spark.range(3))
context.release(spark)
assert sum(name.startswith("table-") for name in os.listdir(checkpoint_dir(spark))) == 1
"""


def test_a_plain_set_up_needs_no_settings(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"} | {
        "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")]), "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
