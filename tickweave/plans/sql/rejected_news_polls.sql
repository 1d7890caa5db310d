-- uses: inspected_polls
SELECT poll_id, received_at, payload, reason FROM inspected_polls WHERE reason IS NOT NULL
