-- uses: decode_trades
SELECT symbol, price, quantity, trade_id, event_ts AS event_time,
       CASE WHEN regexp_full_match(ingestion_time, '[\d-]+T[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(ingestion_time AS TIMESTAMPTZ) END AS ingestion_time
FROM decode_trades
