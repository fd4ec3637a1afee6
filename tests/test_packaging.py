"""Tests that task code runs on executors without the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tests.support.documents import workbook
from wagemill.sources.xlsx import first_tab


def test_pickled_task_runs_without_package_on_path(tmp_path):
    pickled_task = cloudpickle.dumps((first_tab, workbook(["Title"])))
    script = "import pickle, sys; function, argument = pickle.load(sys.stdin.buffer); print(*function(argument))"
    worker = subprocess.run(
        [sys.executable, "-IB", "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
    )
    assert worker.stdout.decode().strip() == "(1, ['Title'])", worker.stderr
