"""Reading posted timestamp text agrees with Python's ISO-8601 reader on
generated texts in the accepted notations and on corrupted ones (all made up
for the test)."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta, timezone

from authlens.functions.validation import parse_instant

ACCEPTED = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$")


def python_instant(text: str):
    if not ACCEPTED.match(text):
        return None
    try:
        value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc).replace(tzinfo=None)


def texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    base = datetime(2025, 3, 1, tzinfo=timezone.utc)
    out = []
    for _ in range(n):
        moment = base + timedelta(seconds=rng.randint(0, 40 * 86400),
                                  microseconds=rng.choice([0, rng.randint(0, 999999)]))
        offset = rng.choice([None, 0, 60, -300, 330])
        local = moment if offset is None else moment.astimezone(
            timezone(timedelta(minutes=offset)))
        text = local.strftime(rng.choice(["%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S"]))
        if local.microsecond and rng.random() < 0.7:
            text += "." + f"{local.microsecond:06d}"[: rng.choice([3, 6])]
        if offset is not None:
            sign = "+" if offset >= 0 else "-"
            hh, mm = divmod(abs(offset), 60)
            text += rng.choice(["Z" if offset == 0 else f"{sign}{hh:02d}:{mm:02d}",
                                f"{sign}{hh:02d}:{mm:02d}", f"{sign}{hh:02d}{mm:02d}"])
        r = rng.random()
        if r < 0.05:
            text = text.replace("-03-", "-13-")
        elif r < 0.1:
            text = text[:-1]
        elif r < 0.13:
            text = "x" + text
        elif r < 0.16:
            text = text.replace(":", "", 1)
        out.append(text)
    return out + ["2025-02-29T10:00:00Z", "2025-03-07T24:00:00Z", "yesterday", "31/02/2025 10:00"]


def test_time_reading_matches_python(spark):
    items = texts(3, 1500)
    df = spark.createDataFrame([(t,) for t in items], "t string")
    got = {r.t: r.p for r in df.select("t", parse_instant("t").alias("p")).collect()}
    wrong = {t: (got[t], python_instant(t)) for t in items if got[t] != python_instant(t)}
    assert not wrong, list(wrong.items())[:10]
    assert sum(v is not None for v in got.values()) > 1000
