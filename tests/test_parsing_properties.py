"""Brute force: Spark's guarded parsers agree with a plain-Python rule on random text."""

import datetime as dt
import math
import random
import re

from civiclake.functions import columns as C

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
DATETIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def expected_decimal(text):
    if text is None:
        return None
    if DECIMAL.fullmatch(text):
        return float(text) + 0.0
    if text.lower() == "nan":
        return math.nan
    return None


def expected_datetime(text):
    if text is None or not DATETIME.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def random_texts(n, seed):
    rng = random.Random(seed)
    alphabet = "0123456789.-,eEnNaA +\n\t"
    out = [None, "", "NaN", "-0", "00.50", "1.", ".1", "--1", "1e5", "1.5d"]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 7))))
        out.append(f"{rng.randint(1999, 2030)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d} "
                   f"{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}")
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, float) and isinstance(b, float):
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


def test_parsers_match_plain_python(spark):
    texts = random_texts(1500, seed=41)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", C.parse_decimal("s").alias("d"), C.parse_local_datetime("s").alias("t")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert same(r.d, expected_decimal(r.s)), r.s
        assert r.t == expected_datetime(r.s), r.s
