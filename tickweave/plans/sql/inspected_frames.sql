WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS frame FROM trade_frames
), fields AS (
    SELECT *,
           frame->>'$.data.s' AS symbol,
           frame->>'$.data.p' AS price_text,
           frame->>'$.data.q' AS quantity_text,
           frame->>'$.data.t' AS id_text,
           frame->>'$.data.T' AS time_text,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS decimal_pattern
    FROM parsed
)
SELECT *,
       CASE WHEN json_type(frame) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(frame, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN symbol || price_text || quantity_text || id_text || time_text IS NULL THEN 'missing_field'
            WHEN json_type(frame, '$.data.s') = 'VARCHAR'
                AND regexp_full_match(price_text, decimal_pattern)
                AND regexp_full_match(quantity_text, decimal_pattern)
                AND isfinite(try_cast(price_text AS DOUBLE))
                AND isfinite(try_cast(quantity_text AS DOUBLE))
                AND regexp_full_match(id_text, '[+-]?\d+')
                AND try_cast(id_text AS BIGINT) IS NOT NULL
                AND json_type(frame, '$.data.T') IN ('BIGINT', 'UBIGINT')
                AND try_cast(time_text AS BIGINT) BETWEEN 0 AND 253402300799999 THEN NULL
            ELSE 'bad_value' END AS reason
FROM fields
