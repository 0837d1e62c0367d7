SELECT *, timezone('UTC', submitted_at)::DATE - 1 AS report_day FROM staged_batches
