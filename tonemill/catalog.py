"""Discover named queries and jobs by inspecting their modules."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame

from tonemill import jobs, plans, streaming


@dataclass(frozen=True)
class Task:
    """A query or job: a public function whose first parameters are ``spark`` and ``input_dir``."""

    run: Callable[..., DataFrame]

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def writes_output(self) -> bool:
        return "output_dir" in inspect.signature(self.run).parameters


def discover_tasks() -> dict[str, Task]:
    tasks = {}
    for package in (plans, jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            tasks |= get_module_tasks(importlib.import_module(module_info.name))
    return tasks


def get_module_tasks(module: ModuleType) -> dict[str, Task]:
    return {
        name: Task(func)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "input_dir"]
    }
