"""Test that jobs run when the package is importable on the driver but not on the executors."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import hearthledger
from tests.llm.corpora import random_text

APPLICATION_SCRIPT = """
import inspect, sys
from functools import partial

sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from hearthledger import build_session
from hearthledger.llm import queries
from hearthledger.parallel import run_together

settings = {"spark.sql.shuffle.partitions": "2", "spark.default.parallelism": "2"}
spark = build_session("local[4]", settings | {"spark.driver.memory": "3g"})
jobs = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and "data_dir" in inspect.signature(job).parameters
}
jobs["pipeline"] = corpus_pipeline.run
count = lambda job: job(spark, sys.argv[2]).toArrow().num_rows
print(*run_together(spark, {name: partial(count, job) for name, job in jobs.items()}).values())
"""


def test_jobs_run_without_package_on_executors(tmp_path):
    # Generate enough documents from one template to trigger the near-duplicate search's exact pass.
    texts = [
        f"{random_text('template', 80)}\n{random_text(i, 5 + i % 20)}"
        for i in range(400)
    ]
    ids = list(range(len(texts)))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": ["xx"] * 400,
            "source": ["s"] * 400,
        },
        "benchmark": {"item_id": [1], "text": [random_text(19, 24)]},
        "embeddings": {
            "vec_id": ids,
            "embedding": [[i / 400] * 4 for i in ids],
            "label": ids,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        Path(hearthledger.__file__).parents[1],
        tmp_path,
    ]
    row_counts = subprocess.check_output(
        command, cwd=tmp_path, env=environment, timeout=900
    ).split()
    assert len(row_counts) == 13 and all(int(count) > 0 for count in row_counts)
