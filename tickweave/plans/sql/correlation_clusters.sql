-- uses: clean_trades, return_correlations
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM return_correlations
    WHERE correlation >= 0.5
), reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM clean_trades
    UNION
    SELECT symbol, other FROM reachable JOIN links ON one = member
)
SELECT symbol, min(member) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE one = symbol) AS link_count
FROM reachable
GROUP BY symbol
