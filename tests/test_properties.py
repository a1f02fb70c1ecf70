"""Properties of the interval-to-hour closed forms against brute-force expansion."""

from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import given, settings, strategies as st

from carepanel.operators.intervals import overlap_hours, tick_hours

BASE = datetime(2150, 1, 1)

intervals = st.lists(
    st.tuples(st.integers(0, 3 * 24 * 3600), st.integers(-120, 5 * 3600),
              st.integers(0, 999_999)),
    min_size=1, max_size=25)


def _frame(spark, rows):
    data = []
    for i, (start_s, length_s, micros) in enumerate(rows):
        s = BASE + timedelta(seconds=start_s, microseconds=micros)
        data.append((i, s, s + timedelta(seconds=length_s)))
    return spark.createDataFrame(data, "id long, starttime timestamp_ntz, endtime timestamp_ntz"), data


@settings(max_examples=15, deadline=None)
@given(intervals)
def test_ticks_equal_minute_expansion(spark, rows):
    df, data = _frame(spark, rows)
    got = {(r.id, r.hour): r.ticks for r in tick_hours(df).collect()}
    want = defaultdict(int)
    for i, s, e in data:
        n = int((e - s).total_seconds() * 1_000_000 // 60_000_000) if e > s else 0
        for k in range(n):
            t = s + timedelta(minutes=k)
            want[(i, t.replace(minute=0, second=0, microsecond=0))] += 1
    assert got == dict(want)


@settings(max_examples=15, deadline=None)
@given(intervals)
def test_overlap_shares_add_up_to_length(spark, rows):
    df, data = _frame(spark, rows)
    total = defaultdict(float)
    for r in overlap_hours(df).collect():
        assert 0 < r.overlap_seconds <= 3600
        total[r.id] += r.overlap_seconds
    for i, s, e in data:
        if e > s:
            assert abs(total[i] - (e - s).total_seconds()) < 1e-6
        else:
            assert i not in total


def test_reading_gaps_on_a_skewed_stay_match_brute_force(spark):
    import random

    from carepanel.operators.cohort import reading_gaps

    rng = random.Random(3)
    start = datetime(2150, 1, 1)
    rows = []
    # One stay holds most rows, with repeated times; the others have a few or one.
    for _ in range(3000):
        rows.append((1, start + timedelta(seconds=rng.randrange(0, 72 * 3600, 7))))
    rows += [(1, start + timedelta(hours=30))] * 50
    rows += [(2, start + timedelta(hours=h)) for h in (1, 9, 9, 20)]
    rows += [(3, start + timedelta(hours=5))]
    readings = spark.createDataFrame(rows, "stay_id long, charttime timestamp_ntz")
    windows = spark.createDataFrame(
        [(s, start, start + timedelta(hours=72)) for s in (1, 2, 3)],
        "stay_id long, lo timestamp_ntz, hi timestamp_ntz")
    got = {r.stay_id: (r.readings, r.max_gap_seconds)
           for r in reading_gaps(readings, windows).collect()}
    want = {}
    for s in (1, 2, 3):
        times = sorted(t for k, t in rows if k == s)
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        want[s] = (len(times), max(gaps) if gaps else None)
    assert got == want
