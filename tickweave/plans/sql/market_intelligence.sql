-- uses: bars_with_news, macro_snapshots
SELECT b.*, m.macro_snapshot
FROM bars_with_news b
LEFT JOIN macro_snapshots m ON m.window_start <= b.window_start AND b.window_start < m.window_end
