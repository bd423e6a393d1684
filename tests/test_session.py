"""The shared working folder on a plain Spark install."""

import os
import subprocess
import sys

PLAIN_SESSION = """
from tillroll.session import build_session, materialize, shared_dir
spark = build_session(master="local[1]", shuffle_partitions=1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert shared_dir(spark) == shared_dir(spark)
assert materialize(spark.range(3)).count() == spark.range(3).checkpoint().count() == 3
assert materialize(spark.range(0)).count() == 0
"""


def test_without_a_checkpoint_setting(tmp_path):
    """In a process of its own, without any default settings."""
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"}
    subprocess.run([sys.executable, "-c", PLAIN_SESSION], check=True, timeout=300,
                   env=env | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)})
