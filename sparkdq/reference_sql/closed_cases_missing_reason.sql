-- Closed cases without a reason.
SELECT case_id, status, closing_reason, opened_ts, closed_ts FROM cases
WHERE status = 'closed' AND (closing_reason IS NULL OR closing_reason = '')
