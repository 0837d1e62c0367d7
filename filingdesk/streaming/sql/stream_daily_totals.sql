SELECT notification_day::TIMESTAMP AS window_start, (notification_day + 1)::TIMESTAMP AS window_end,
    transaction_type, transaction_count, total_value
FROM (${daily_type_totals})
