"""Python workers import the library even if the session started without it."""

import os
import subprocess
import sys

from slicewise.llm import common

SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.range(2).mapInArrow(lambda batches: batches, "id long").count()  # workers run before the import
sys.path.insert(0, sys.argv[1])
from slicewise.llm import queries
print("rows", queries.quality_rules(spark, sys.argv[2]).count())
"""


def test_session_starts_before_the_library_is_imported(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, root, small_dir], env=env, cwd=tmp_path, capture_output=True, text=True)
    assert "rows 2" in run.stdout, run.stderr[-2000:]


def test_tasks_turn_few_rows_into_objects_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield len(batch["id"]), sum(batch["id"])

    found = common.map_rows(spark.range(0, 3000, 1, 2), sizes, "n long, total long").collect()
    assert max(r.n for r in found) <= common.READ_ROWS
    assert sum(r.n for r in found) == 3000 and sum(r.total for r in found) == sum(range(3000))
