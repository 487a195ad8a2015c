"""Task code is pickled by value, so executors do not need the package installed."""

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from shelfwise import llm


def test_all_functions_unpickle_without_package_installed(tmp_path):
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(llm.__path__, f"{llm.__name__}.")
    )
    functions = [
        value
        for module in modules
        for value in vars(module).values()
        if callable(value)
    ]
    script = "import pickle, sys; sys.modules['shelfwise'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(functions),
        cwd=tmp_path,
        check=True,
    )
