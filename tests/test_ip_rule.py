"""The address rule of request validation agrees with Python's ipaddress module
on generated addresses in their usual notations and on corrupted variants
(all made up for the test)."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from authlens.functions.validation import is_ip


def python_says_ip(text: str) -> bool:
    if "%" in text or text != text.strip():
        return False
    try:
        ipaddress.ip_address(text)
        return True
    except ValueError:
        return False


def candidates(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        if rng.random() < 0.5:
            addr = ipaddress.IPv4Address(rng.getrandbits(32))
            forms = [str(addr)]
        else:
            words = [rng.choice([0, 0, rng.getrandbits(16)]) for _ in range(8)]
            addr = ipaddress.IPv6Address(sum(w << (16 * (7 - i)) for i, w in enumerate(words)))
            forms = [addr.compressed, addr.exploded, addr.compressed.upper()]
            if rng.random() < 0.2:
                forms.append("::ffff:" + str(ipaddress.IPv4Address(rng.getrandbits(32))))
        text = rng.choice(forms)
        corruption = rng.random()
        if corruption < 0.15:
            text = text + " "
        elif corruption < 0.3:
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["z", ".", ":", "0", "g", "-"]) + text[i:]
        elif corruption < 0.4:
            text = text[: rng.randrange(len(text))]
        elif corruption < 0.45 and "." in text and ":" not in text:
            parts = text.split(".")
            parts[rng.randrange(4)] = "0" + parts[0]
            text = ".".join(parts)
        out.append(text)
    return out


def test_address_rule_matches_ipaddress(spark):
    texts = candidates(7, 3000) + ["", "0.0.0.0", "255.255.255.255", "256.1.1.1", "1.2.3",
                                   "::", "::1", "1::", "fe80::zz", "1:2:3:4:5:6:7:8:9",
                                   "1.2.3.04", "01.2.3.4", "::ffff:1.2.3.4", "1::2::3"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = {r.ip: r.ok for r in df.select("ip", is_ip("ip").alias("ok")).collect()}
    wrong = {t: got[t] for t in texts if got[t] != python_says_ip(t)}
    assert not wrong, list(wrong.items())[:10]
    assert sum(got.values()) > 1000
