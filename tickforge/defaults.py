"""Default parameters of the jobs (the values the dashboards and batch runs use)."""

AS_OF = "2026-03-31T00:00:00Z"   # end of the analysed span, replaces the wall clock
LOOKBACK_MINUTES = 120            # incremental batch refresh and summary window
SERIES_LOOKBACK_MS = 2 * 60 * 60 * 1000
SERIES_STEP_MS = 60 * 1000
LATEST_LOOKBACK_MS = 10 * 1000
POLL_MS = 2 * 1000
CHART_BUFFER = 2_000
CHART_RANGE_MINUTES = 60
POINTS_PER_MINUTE = 30
SCRUB_SPAN = 300
BOARD_PAGE_SIZE = 10
TOP_SYMBOLS = 20
BAR_WIDTHS = (60, 240)
