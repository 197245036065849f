"""Row keys of each query's result (empty: compare as a multiset) and rounded columns."""

TICK = ["partition", "offset"]
CANDLE = ["symbol", "interval", "open_time"]
STATS = ["symbol", "window_label", "window_start"]
MATCH = ["partition", "offset", "rule_id"]

KEYS = {
    "tick_decode": TICK, "tick_event_time": TICK, "tick_valid": TICK, "tick_lookback": TICK,
    "time_bucket": TICK, "watchlist_filter": TICK, "trade_normalize": [],
    "ohlcv_1h": CANDLE, "ohlcv_4h": CANDLE, "candle_changes": CANDLE, "bars_multi_interval": CANDLE,
    "market_stats_1h": STATS, "market_stats_4h": STATS, "stats_multi_interval": STATS,
    "vwap": ["symbol", "bucket_start"], "volatility": ["symbol", "bucket_start"],
    "bars_sorted": ["symbol", "open_time"],
    "symbol_profiles": ["symbol"], "profile_change": ["symbol"], "symbol_report": ["symbol"],
    "top_symbols": ["position"], "rules_scan": ["id"],
    "alerts_match": MATCH, "alerts_price_up": MATCH, "alerts_price_down": MATCH, "alerts_volume_up": MATCH,
    "forecast_ticks": TICK, "forecast_fallback": TICK,
    "forecast_points": ["symbol", "trend_direction", "event_time"],
    "forecast_series": ["symbol", "bucket_time"],
    "points_dedup": ["symbol", "event_time"], "market_points": ["symbol", "event_time"],
    "series_scan": ["symbol", "event_time"], "downsample_last": ["symbol", "time"],
    "price_history": ["symbol", "bucket_time"], "sparkline": ["symbol"], "latest_price": ["symbol"],
    "active_symbols": ["symbol"], "series_index": ["symbol", "bucket_time"],
    "series_tail": ["symbol", "bucket_time"], "series_scrub": ["symbol", "idx"], "range_stats": ["symbol"],
    "market_summary": ["id"], "market_overview": ["id"], "market_breadth": [], "market_search": ["id"],
    "market_sorted": ["id"], "market_page": ["position"],
    "table_conform": ["id"], "keyed_upsert": CANDLE, "serving_append": [], "profile_upsert": ["symbol"],
    "lake_write": ["dataset"], "batch_backfill": CANDLE, "batch_incremental": CANDLE, "run_counts": [],
    "stream_ticks": TICK, "stream_points": ["symbol", "event_time"],
    "stream_forecasts": ["symbol", "trend_direction", "event_time"], "stream_latest_price": ["symbol"],
    "tick_quarantine": TICK, "feed_health": ["symbol", "log_date"], "candle_indicators": ["symbol", "open_time"],
    "return_correlation": ["symbol_a", "symbol_b"], "alert_backtest": ["rule_id"], "forecast_backtest": ["symbol", "trend"],
    "stream_minutes": ["symbol", "minute"],
    "definition_checks": ["table_name", "rule", "column_name"], "log_loss": ["partition", "first_offset"],
    "live_counts": ["job", "log_date"],
    "market_spikes": ["symbol", "open_time", "measure"], "order_flow": ["symbol", "hour"], "rules_audit": ["rule_id"],
    "candle_publish": ["version_time", "date"],
    "live_replay": ["output", "symbol"],
}

ROUNDED = {
    "high_low_pct": 4, "close_change_pct": 4, "vwap": 4, "volatility": 4, "price_change_pct": 4,
    "predicted_price": 4, "real_price": 2, "current_price": 2, "total_volume": 2,
}

# Series forecasts round to cents, tick forecasts to 4 decimals.
_CENTS = {"predicted_price": 2}
ROUNDED_BY_QUERY = {
    name: {**ROUNDED, **_CENTS}
    for name in ("price_history", "forecast_series", "latest_price", "stream_latest_price")
}


def rounded_for(name: str) -> dict:
    return ROUNDED_BY_QUERY.get(name, ROUNDED)
