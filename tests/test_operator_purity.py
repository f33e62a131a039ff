"""Operators and column functions stay lazy and JVM-side: no actions that pull
data to the driver, no Python UDFs, no RDD code (checked in their source)."""

from __future__ import annotations

import pathlib
import re

import authlens

ROOT = pathlib.Path(authlens.__file__).parent
BANNED = [r"\.collect\(", r"\.toPandas\(", r"\.count\(\)", r"\.first\(", r"\.take\(",
          r"\.head\(", r"\budf\b", r"pandas_udf", r"\.rdd\b", r"localCheckpoint",
          r"applyInPandas", r"mapInPandas"]


def test_operators_and_functions_are_lazy():
    offenders = []
    for folder in ("operators", "functions"):
        for path in sorted((ROOT / folder).glob("*.py")):
            text = path.read_text()
            for pattern in BANNED:
                for match in re.finditer(pattern, text):
                    line = text.count("\n", 0, match.start()) + 1
                    offenders.append(f"{path.name}:{line}: {pattern}")
    assert not offenders, offenders
