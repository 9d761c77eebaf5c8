"""Shared utilities for classifier recipes: flattened settings and the saved model manifest."""

from __future__ import annotations

import json
from dataclasses import fields, is_dataclass, replace
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tonemill.storage import StoragePath

R = TypeVar("R", bound="Tunable")


class TextModel(Protocol):
    """A trained classifier bundled with its text preprocessing."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score`` (the probability of label 1) and ``prediction``."""

    def save(self, path: str) -> None:
        """Save all artifacts required for scoring."""


class Tunable:
    """Mixin that exposes a dataclass's fields, including nested ones, as flat settings."""

    def settings(self) -> dict:
        return _flatten_fields(self)

    def adjusted(self: R, **changes) -> R:
        """Return a copy with the given settings overridden at every nesting level."""
        if unknown_keys := sorted(changes.keys() - self.settings()):
            raise ValueError(
                f"Unknown settings {unknown_keys}; there are {sorted(self.settings())}."
            )
        return _replace_fields(self, changes)


def write_manifest(spark: SparkSession, path: str, family: str, **metadata) -> None:
    """Write the model family and metadata. Call this last: the file is also the success marker."""
    content = json.dumps({"family": family, **metadata}, indent=2)
    StoragePath(spark, f"{path}/model.json").write_bytes(content.encode())


def read_manifest(spark: SparkSession, path: str) -> dict:
    manifest_file = StoragePath(spark, f"{path}/model.json")
    if not manifest_file.exists():
        raise FileNotFoundError(f"{path} holds no saved model.")
    return json.loads(manifest_file.read_bytes())


def _flatten_fields(config) -> dict:
    flattened = {}
    for name, value in _fields_to_dict(config).items():
        flattened |= _flatten_fields(value) if is_dataclass(value) else {name: value}
    return flattened


def _replace_fields(config, changes: dict):
    updated_fields = {
        name: (
            _replace_fields(value, changes)
            if is_dataclass(value)
            else changes.get(name, value)
        )
        for name, value in _fields_to_dict(config).items()
    }
    return replace(config, **updated_fields)


def _fields_to_dict(config) -> dict:
    return {field.name: getattr(config, field.name) for field in fields(config)}
