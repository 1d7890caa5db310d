-- uses: inspected_frames
-- Leaves out msg_value, whose spacing is free.
SELECT symbol AS msg_key,
       symbol,
       try_cast(price_text AS DOUBLE) AS price,
       try_cast(quantity_text AS DOUBLE) AS quantity,
       try_cast(id_text AS BIGINT) AS trade_id,
       replace(strftime(epoch_ms(time_text::BIGINT), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
       replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingestion_time,
       'Binance' AS source
FROM inspected_frames
WHERE reason IS NULL
