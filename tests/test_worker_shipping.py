"""The Python parse stage must work when executors cannot import the package."""

import os
import subprocess
import sys
import tempfile

import pyarrow as pa

import linnet

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from linnet.plans import graph
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
print("rows", graph.page_adjacency(spark, {data!r}).count())
"""


def test_parse_stage_runs_from_a_foreign_working_directory(data_root):
    root = os.path.dirname(os.path.dirname(os.path.abspath(linnet.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = SCRIPT.format(root=root, data=os.path.join(data_root, "sf0.001"))
    done = subprocess.run(
        [sys.executable, "-c", code], cwd=tempfile.mkdtemp(prefix="linnet-elsewhere-"), env=env,
        capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows " in done.stdout


def test_batches_are_cut_in_a_worker_that_has_only_received_them():
    part = pa.RecordBatch.from_pydict({"text": ["a", None, "b"]})
    sent = pa.BufferOutputStream()
    with pa.ipc.new_stream(sent, part.schema) as stream:
        stream.write_batch(part)
    root = os.path.dirname(os.path.dirname(os.path.abspath(linnet.__file__)))
    code = f"""
import sys
sys.path.insert(0, {root!r})
import pyarrow as pa
from linnet.functions.batches import steps
print([part.num_rows for part in steps(pa.ipc.open_stream(sys.stdin.buffer.read()), "text", 1)])
"""
    done = subprocess.run([sys.executable, "-c", code], input=sent.getvalue().to_pybytes(), capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:].decode()
    assert done.stdout == b"[2, 1]\n"
