"""Test that task code is pickled by value, so executors do not need the package installed."""

import importlib
import inspect
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import railclock.llm


def test_task_code_unpickles_without_package_installed(tmp_path):
    modules = [
        importlib.import_module(f"railclock.llm.{m.name}")
        for m in pkgutil.iter_modules(railclock.llm.__path__)
    ]
    task_code = [
        member
        for module in modules
        for member in vars(module).values()
        if getattr(member, "__module__", None) == module.__name__
        and (inspect.isfunction(member) or inspect.isclass(member))
        and not any(
            name in inspect.getsource(member) for name in ("DataFrame", "SparkSession")
        )
    ]
    assert len(task_code) > 50
    loader_script = "import pickle, sys; sys.modules['railclock'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps(task_code),
        cwd=tmp_path,
        check=True,
    )
