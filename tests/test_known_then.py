"""Jobs over past states of the tables, against plain searches of every version."""

import datetime as dt
import math

import numpy as np
import pytest

from quillcast.plans import known_then, news
from quillcast.sources.market import ALL_MACRO, target_closes
from quillcast.sources.news import month_decisions
from quillcast.sources.published import publish, read_published
from quillcast.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_macro_values_are_those_published_by_the_day(spark, tables):
    rows = known_then.point_in_time_macro(spark, tables).collect()
    closes = target_closes(read_table(spark, tables, "bars"), read_table(spark, tables, "instruments"), "2023-01-01")
    assert len(rows) == len({(r.area, r.date, r.series) for r in rows}) == 7 * closes.select("area", "date").distinct().count()
    versions = {}
    for o in read_table(spark, tables, "observations").filter(f"series IN {ALL_MACRO}").collect():
        versions.setdefault((o.area, o.series), []).append(o)

    def newest(observations, day, known):
        last = {}
        for o in sorted(observations, key=lambda o: (o.published_at, o.obs_id)):
            if o.date <= day and (not known or o.published_at.date() <= day):
                last[o.date] = o.value
        return max(((d, v) for d, v in last.items() if v is not None and not math.isnan(v)), default=(None, None))

    for r in sorted(rows)[::43]:
        observations = versions.get((r.area, r.series), [])
        assert (r.observed_on, r.value) == newest(observations, r.date, True)
        assert r.hindsight == newest(observations, r.date, False)[1]


def test_missed_runs_are_replayed_from_what_was_known(spark, tables, scratch):
    store = f"{scratch}/replayed"
    rows = known_then.missed_run_backfill(spark, tables, store).collect()
    log = read_table(spark, tables, "forecast_log").select("symbol", "run_date", "model").collect()
    published = {(r.symbol, r.run_date) for r in log if r.model == "trend"}
    runs = {}
    for r in rows:
        assert (r.symbol, r.run_date) not in published and r.run_date.weekday() < 5 and r.model == "trend"
        runs.setdefault((r.symbol, r.run_date), {})[r.target_date] = r.prediction
    assert all(len(r) == 11 for r in runs.values()) and len(rows) == 11 * len(runs)
    bars = read_table(spark, tables, "bars").filter("date >= '2023-01-01'").collect()

    def closes(symbol, day):
        last = {}
        for b in sorted((b for b in bars if b.symbol == symbol), key=lambda b: (b.ingested_at, b.bar_id)):
            if b.date < day and b.ingested_at.date() <= day:
                last[b.date] = b.close
        return sorted((d, c) for d, c in last.items() if c is not None and c > 0)

    for symbol, day in sorted(runs)[::max(1, len(runs) // 6)]:
        series = closes(symbol, day)
        y = np.log([c for _, c in series])[-504:]
        expected = np.exp(np.polynomial.Polynomial.fit(np.arange(504), y, 3)(504))
        assert runs[symbol, day][max(runs[symbol, day])] == pytest.approx(expected, rel=1e-9)
        assert {d for d, _ in series[-10:]} == set(sorted(runs[symbol, day])[:-1])
    first, last = min(r.run_date for r in log), max(r.run_date for r in log)
    targets = [r.symbol for r in read_table(spark, tables, "instruments").filter("role = 'target'").collect()]
    due = [(s, first + dt.timedelta(d)) for s in targets for d in range((last - first).days + 1)]
    missed = sorted(r for r in due if r[1].weekday() < 5 and r not in published)
    for symbol, day in missed[::max(1, len(missed) // 20)]:
        assert ((symbol, day) in runs) == (len(closes(symbol, day)) >= 514)
    assert sorted(known_then.missed_run_backfill(spark, tables, store).collect()) == sorted(rows)
    assert sorted(read_published(spark, store).collect()) == sorted(rows)
    publish(spark.createDataFrame(rows[11:]), store)
    assert sorted(known_then.missed_run_backfill(spark, tables, store).collect()) == sorted(rows)


def test_fetch_gaps_are_the_days_no_complete_month_covers(spark, tables):
    log = read_table(spark, tables, "page_log")
    first, last = dt.date(2023, 1, 1), dt.date(2026, 8, 21)
    days = lambda a, b: {a + dt.timedelta(i) for i in range((b - a).days + 1)}
    missing = {r.topic: days(first, last) for r in log.select("topic").distinct().collect()}
    for m in month_decisions(log).filter("state = 'complete'").collect():
        missing[m.topic] -= days(m.begin_date, m.end_date)
    found = {topic: set() for topic in missing}
    rows = news.topic_fetch_gaps(spark, tables).collect()
    for r in rows:
        own = days(r.begin_date, r.end_date)
        assert r.days == len(own) and r.begin_date.month == r.end_date.month and not own & found[r.topic]
        before = r.begin_date - dt.timedelta(1)
        assert r.begin_date.day == 1 or before not in missing[r.topic]
        found[r.topic] |= own
    assert found == missing
