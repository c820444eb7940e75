SELECT
    strftime(full_date, '%Y%m%d') AS date_key,
    full_date,
    year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter,
    'Q' || quarter(full_date) AS quarter_name,
    month(full_date)::INT AS month,
    monthname(full_date) AS month_name,
    day(full_date)::INT AS day_of_month,
    isodow(full_date)::INT AS day_of_week,
    dayname(full_date) AS day_name,
    dayname(full_date) IN ('Saturday', 'Sunday') AS is_weekend
FROM (
    SELECT unnest(generate_series(
        make_date(year(min(created_at)), 1, 1),
        make_date(year(max(created_at)), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM chat_messages
)
