-- uses: inspected_frames
SELECT frame_id, received_at, payload, reason FROM inspected_frames WHERE reason IS NOT NULL
