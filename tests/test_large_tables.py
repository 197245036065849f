"""What large tables need: bounded tasks and little to shuffle, with the same rows."""

import pyarrow.parquet as pq

from tests.helpers import TICKS, log_frame, tick_json, tick_log
from tickforge.operators import forecast, ingest, series
from tickforge.plans import feed
from tickforge.plans.forecast import forecast_points_of


def test_points_of_a_large_table_are_dealt_before_they_are_aggregated(spark, tmp_path, monkeypatch):
    tick_log(spark).write.parquet(str(tmp_path / "log"))
    ticks = ingest.valid_ticks(ingest.decode_ticks(spark.read.parquet(str(tmp_path / "log"))))
    for points in (lambda: series.dedup_points(ticks), lambda: forecast_points_of(forecast.score(ticks))):
        small = points()
        monkeypatch.setattr(series, "POINT_BYTES", 100)
        large = points()
        monkeypatch.undo()
        assert sorted(map(repr, small.collect())) == sorted(map(repr, large.collect()))
        plan = large._jdf.queryExecution().sparkPlan().toString()
        assert "REPARTITION_BY_NUM" in plan and plan.rindex("Aggregate") < plan.index("REPARTITION_BY_NUM")


def test_an_audit_shuffles_and_writes_little(spark, tmp_path):
    records = log_frame(spark, [tick_json(*tick[1:]) for tick in TICKS] + [tick_json(*TICKS[0][1:])])
    _, quarantined, _ = feed.audit_log(spark, records, str(tmp_path))
    assert sorted((r.offset, r.reason) for r in quarantined.collect()) == [(10, "no_symbol"), (11, "bad_price"), (12, "repeat")]
    for file in [*(tmp_path / "decoded").glob("*.parquet"), *(tmp_path / "checked").rglob("*.parquet")]:
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
    digests = feed.feed.find_repeats(feed.feed.find_defects(ingest.decode_ticks(records, "value")))
    assert "unhex" in digests._jdf.queryExecution().optimizedPlan().toString()
