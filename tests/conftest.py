"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; the folder of small dirty tables (``odd``) sits beside them.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from pathlib import Path

import pytest

from rillet.session import local_session


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    return local_session("rillet-tests", cores="4", shuffle_partitions=4)


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_dir().parent / "odd" if not (data_dir() / "odd").exists() else data_dir() / "odd"
    if not path.exists():
        pytest.skip("no odd tables beside the test data")
    return str(path)


JSON_COLUMNS = {"value_json", "item_json", "value"}


def normalize(value, column: str = ""):
    """Comparable form of a result cell: UTC-naive datetimes, rounded floats,
    parsed JSON for JSON text columns."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def normalized_rows(rows, columns):
    out = [tuple(normalize(v, c) for v, c in zip(r, columns)) for r in rows]
    return sorted(out, key=_sort_key)


def rows_match(got, want) -> bool:
    """Equal row lists, floats equal up to a small tolerance."""
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True
