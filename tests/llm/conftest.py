"""Shared steps of the corpus tests. All texts here are made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from odd_texts import ODD_TEXTS

# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under ids 0 to 9, with null sources and columns whose names the jobs use themselves."""
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 3}", i, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, key string").repartition(3)
