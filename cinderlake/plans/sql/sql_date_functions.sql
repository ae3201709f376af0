SELECT line_id, start_date, end_date,
    coalesce(array_to_string([start_date + n::INTEGER FOR n IN range(end_date - start_date + 1)], ','), '') AS day_list,
    greatest(end_date - start_date + 1, 0)::INTEGER AS day_count
FROM lines
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
