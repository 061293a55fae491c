"""Crash-safe storage for a small JSON object with a monotonically increasing ``version``.

Odd and even versions alternate between two files, so a write never overwrites the current version.
This avoids relying on atomic renames, which object stores lack.
"""

from __future__ import annotations

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from reelrank.sources import files

# Exceptions Hadoop raises for a truncated file. Other errors do not imply the file is incomplete.
_TRUNCATION_EXCEPTIONS = ("ChecksumException", "EOFException")


def _read_json_if_complete(spark: SparkSession, path: str) -> dict[str, Any] | None:
    try:
        return json.loads(files.read_text(spark, path))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _TRUNCATION_EXCEPTIONS:
            return None
        raise


def read(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the latest fully written state, or an empty dict if there is none."""
    paths = [
        path for slot in (0, 1) if files.exists(spark, path := f"{folder}/{slot}.json")
    ]
    valid_states = [
        state for path in paths if (state := _read_json_if_complete(spark, path))
    ]
    if len(paths) == 2 and not valid_states:
        raise OSError(f"neither file in {folder} can be read")
    return max(valid_states, key=lambda state: state["version"], default={})


def write(spark: SparkSession, folder: str, state: dict[str, Any]) -> None:
    """Publish ``state``, whose version must be the current version plus one."""
    files.write_text(spark, f"{folder}/{state['version'] % 2}.json", json.dumps(state))
