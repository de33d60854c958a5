"""Property tests: the Column expressions against plain-Python readings of
the same rules, over generated texts (each example is one Spark job over a
batch of texts)."""

import re
from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedsmith.functions import follower_count_scaled, follower_count_to_int, parse_local_timestamp

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
WS = " \t\n\r\f\v"


def py_lenient_int(text):
    if text is None:
        return None
    core = text.strip(WS)
    if re.fullmatch(r"[+-]?[0-9]+", core):
        v = int(core)
    elif re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)", core):
        sign = -1 if core.startswith("-") else 1
        digits = core.lstrip("+-").split(".")[0]
        v = sign * int(digits or "0")
    else:
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def py_to_int(text):
    if text is None:
        return None
    return py_lenient_int(text.replace("k", "000").replace("M", "000000"))


def py_scaled(text):
    m = re.fullmatch(r"[" + WS + r"]*([0-9]+(\.[0-9]+)?)([kM]?)[" + WS + r"]*", text or "")
    if text is None or not m:
        return None
    factor = {"k": 1000, "M": 1000000, "": 1}[m.group(3)]
    v = int(Decimal(m.group(1)) * factor)
    return v if v < 2**63 else None


def py_local_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?", text):
        return None
    if text.startswith("0000"):
        return None
    try:
        base = datetime.strptime(text[:19] if len(text) > 10 else text, "%Y-%m-%dT%H:%M:%S" if "T" in text else (
            "%Y-%m-%d %H:%M:%S" if len(text) > 10 else "%Y-%m-%d"))
    except ValueError:
        return None
    frac = text[20:] if len(text) > 19 else ""
    micros = int((frac + "000000")[:6]) if frac else 0
    return base.replace(microsecond=micros, tzinfo=timezone.utc)


count_texts = st.one_of(
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,12}(\.[0-9]{0,4})?[kKM]{0,2}[ ]?\Z"),
    st.text(alphabet="0123456789.kM+- ,eK", max_size=10),
)
time_texts = st.one_of(
    st.from_regex(r"\A[0-9]{4}-[0-1][0-9]-[0-3][0-9]([T ][0-2][0-9]:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\Z"),
    st.text(alphabet="0123456789-T :.", max_size=22),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(count_texts, min_size=1, max_size=60))
def test_follower_counts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", follower_count_to_int("v").alias("a"), follower_count_scaled("v").alias("b")).collect()
    for r in got:
        assert r.a == py_to_int(r.v), r.v
        assert r.b == py_scaled(r.v), r.v


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_texts, min_size=1, max_size=60))
def test_local_times_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for r in df.select("v", parse_local_timestamp("v").alias("t")).collect():
        want = py_local_time(r.v)
        got = None if r.t is None else r.t.replace(tzinfo=timezone.utc)
        assert got == want, r.v
