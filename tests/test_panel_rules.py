"""Panel order rules and forecast-window boundaries on small tables built by the tests."""

import datetime as dt
from quillcast.plans import panel
from quillcast.sources.tables import SCHEMAS

FRI, SAT, MON = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 4)
TS = dt.datetime(2024, 3, 5, 12, 0)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_saturday_value_is_lost_and_monthly_carries_over_the_cut(spark, scratch):
    _write(spark, scratch, "instruments", [
        ("AU1", "A1", "target", "commodity_future", None, dt.date(2019, 1, 1), "t1"),
        ("EQ1", "A1", "equity", "equity_index", None, dt.date(2019, 1, 1), "t1"),
        ("VX1", "A1", "volatility", "volatility_index", None, dt.date(2019, 1, 1), "t1")])
    _write(spark, scratch, "bars", [
        (1, "AU1", FRI, 1.0, 1.0, 1.0, 10.0, 5, TS), (2, "AU1", MON, 1.0, 1.0, 1.0, 11.0, 5, TS),
        (3, "EQ1", SAT, 1.0, 1.0, 1.0, 50.0, 5, TS)])
    monthly = []
    for i in range(14):
        d = dt.date(2022 + (i // 12), i % 12 + 1, 1)
        monthly.append((100 + i, "cpi_index", "A1", d, 110.0 if i == 12 else 100.0, TS))
    _write(spark, scratch, "observations", [
        (1, "usd_index", "A1", FRI, 1.0, TS), (2, "usd_index", "A1", SAT, 2.0, TS), *monthly])
    pnl = {r.date: r for r in panel.build_panel(spark, scratch, "2024-03-01", sentiment=False).collect()}
    assert sorted(pnl) == [FRI, MON]
    assert pnl[MON].usd_index == 1.0
    assert pnl[MON].equity is None
    # January 2023 over January 2022 is +10 %; it appears at the end of February 2023 and carries on
    assert abs(pnl[FRI].cpi_yoy - 10.0) < 1e-9 and abs(pnl[MON].cpi_yoy - 10.0) < 1e-9
