-- uses: macro_snapshots
SELECT * FROM macro_snapshots ORDER BY window_start DESC LIMIT 1
