"""Each query with reference SQL: name -> (library function, SQL)."""

from tickforge.plans import alerts, analysis, bars, batch, feed, forecast, ingest, live, market, publish, replay, series, storage

CASES = {
    "tick_decode": (ingest.tick_decode, ingest.TICK_DECODE_SQL),
    "tick_event_time": (ingest.tick_event_time, ingest.TICK_EVENT_TIME_SQL),
    "tick_valid": (ingest.tick_valid, ingest.TICK_VALID_SQL),
    "tick_lookback": (ingest.tick_lookback, ingest.TICK_LOOKBACK_SQL),
    "time_bucket": (ingest.time_bucket, ingest.TIME_BUCKET_SQL),
    "watchlist_filter": (ingest.watchlist_filter, ingest.WATCHLIST_FILTER_SQL),
    "trade_normalize": (ingest.trade_normalize, ingest.TRADE_NORMALIZE_SQL),
    "ohlcv_1h": (bars.ohlcv_1h, bars.OHLCV_1H_SQL),
    "ohlcv_4h": (bars.ohlcv_4h, bars.OHLCV_4H_SQL),
    "candle_changes": (bars.candle_changes, bars.CANDLE_CHANGES_SQL),
    "market_stats_1h": (bars.market_stats_1h, bars.MARKET_STATS_1H_SQL),
    "market_stats_4h": (bars.market_stats_4h, bars.MARKET_STATS_4H_SQL),
    "vwap": (bars.vwap, bars.VWAP_SQL),
    "volatility": (bars.volatility, bars.VOLATILITY_SQL),
    "bars_multi_interval": (bars.bars_multi_interval, bars.BARS_MULTI_INTERVAL_SQL),
    "stats_multi_interval": (bars.stats_multi_interval, bars.STATS_MULTI_INTERVAL_SQL),
    "bars_sorted": (bars.bars_sorted, bars.BARS_SORTED_SQL),
    "symbol_profiles": (bars.symbol_profiles, bars.SYMBOL_PROFILES_SQL),
    "profile_change": (bars.profile_change, bars.PROFILE_CHANGE_SQL),
    "symbol_report": (bars.symbol_report, bars.SYMBOL_REPORT_SQL),
    "top_symbols": (bars.top_symbols, bars.TOP_SYMBOLS_SQL),
    "rules_scan": (alerts.rules_scan, alerts.RULES_SCAN_SQL),
    "alerts_match": (alerts.alerts_match, alerts.ALERTS_MATCH_SQL),
    "alerts_price_up": (alerts.alerts_price_up, alerts.ALERTS_PRICE_UP_SQL),
    "alerts_price_down": (alerts.alerts_price_down, alerts.ALERTS_PRICE_DOWN_SQL),
    "alerts_volume_up": (alerts.alerts_volume_up, alerts.ALERTS_VOLUME_UP_SQL),
    "forecast_ticks": (forecast.forecast_ticks, forecast.FORECAST_TICKS_SQL),
    "forecast_fallback": (forecast.forecast_fallback, forecast.FORECAST_FALLBACK_SQL),
    "forecast_points": (forecast.forecast_points, forecast.FORECAST_POINTS_SQL),
    "forecast_series": (forecast.forecast_series, series.FORECAST_SERIES_SQL),
    "points_dedup": (series.points_dedup, series.POINTS_DEDUP_SQL),
    "market_points": (series.market_points, series.MARKET_POINTS_SQL),
    "series_scan": (series.series_scan, series.SERIES_SCAN_SQL),
    "downsample_last": (series.downsample_last, series.DOWNSAMPLE_LAST_SQL),
    "price_history": (series.price_history, series.PRICE_HISTORY_SQL),
    "sparkline": (series.sparkline, series.SPARKLINE_SQL),
    "latest_price": (series.latest_price, series.LATEST_PRICE_SQL),
    "active_symbols": (series.active_symbols, series.ACTIVE_SYMBOLS_SQL),
    "series_index": (series.series_index, series.SERIES_INDEX_SQL),
    "series_tail": (series.series_tail, series.SERIES_TAIL_SQL),
    "series_scrub": (series.series_scrub, series.SERIES_SCRUB_SQL),
    "range_stats": (series.range_stats, series.RANGE_STATS_SQL),
    "market_summary": (market.market_summary, market.MARKET_SUMMARY_SQL),
    "market_overview": (market.market_overview, market.MARKET_OVERVIEW_SQL),
    "market_breadth": (market.market_breadth, market.MARKET_BREADTH_SQL),
    "market_search": (market.market_search, market.MARKET_SEARCH_SQL),
    "market_sorted": (market.market_sorted, market.MARKET_SORTED_SQL),
    "market_page": (market.market_page, market.MARKET_PAGE_SQL),
    "table_conform": (storage.table_conform, storage.TABLE_CONFORM_SQL),
    "keyed_upsert": (storage.keyed_upsert, storage.KEYED_UPSERT_SQL),
    "serving_append": (storage.serving_append, storage.SERVING_APPEND_SQL),
    "profile_upsert": (storage.profile_upsert, storage.PROFILE_UPSERT_SQL),
    "lake_write": (storage.lake_write, storage.LAKE_WRITE_SQL),
    "batch_backfill": (batch.batch_backfill, batch.BATCH_BACKFILL_SQL),
    "batch_incremental": (batch.batch_incremental, batch.BATCH_INCREMENTAL_SQL),
    "run_counts": (batch.run_counts, batch.RUN_COUNTS_SQL),
    "stream_ticks": (live.stream_ticks, live.STREAM_TICKS_SQL),
    "stream_points": (live.stream_points, series.MARKET_POINTS_SQL),
    "stream_minutes": (live.stream_minutes, series.STREAM_MINUTES_SQL),
    "stream_forecasts": (live.stream_forecasts, forecast.FORECAST_POINTS_SQL),
    "stream_latest_price": (live.stream_latest_price, series.STREAM_LATEST_PRICE_SQL),
    "tick_quarantine": (feed.tick_quarantine, feed.TICK_QUARANTINE_SQL),
    "feed_health": (feed.feed_health, feed.FEED_HEALTH_SQL),
    "candle_indicators": (analysis.candle_indicators, analysis.CANDLE_INDICATORS_SQL),
    "return_correlation": (analysis.return_correlation, analysis.RETURN_CORRELATION_SQL),
    "alert_backtest": (analysis.alert_backtest, analysis.ALERT_BACKTEST_SQL),
    "forecast_backtest": (analysis.forecast_backtest, analysis.FORECAST_BACKTEST_SQL),
    "candle_publish": (publish.candle_publish, publish.CANDLE_PUBLISH_SQL),
    "definition_checks": (storage.definition_checks, storage.DEFINITION_CHECKS_SQL),
    "log_loss": (feed.log_loss, feed.LOG_LOSS_SQL),
    "live_counts": (live.live_counts, live.LIVE_COUNTS_SQL),
    "market_spikes": (analysis.market_spikes, analysis.MARKET_SPIKES_SQL),
    "order_flow": (analysis.order_flow, analysis.ORDER_FLOW_SQL),
    "rules_audit": (alerts.rules_audit, alerts.RULES_AUDIT_SQL),
    "live_replay": (replay.live_replay, replay.LIVE_REPLAY_SQL),
}
