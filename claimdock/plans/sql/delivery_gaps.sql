SELECT processor_number, day AS last_day,
       lead(day) OVER (PARTITION BY processor_number ORDER BY day) AS next_day,
       (coalesce(next_day, max(day) OVER ()) - day)::INTEGER AS gap_days
FROM (SELECT DISTINCT processor_number, day
      FROM claim_headers JOIN calendar ON day_text = run_date
      WHERE processor_number != '')
QUALIFY gap_days > 3
