WITH span AS (
    SELECT coalesce(min(order_date), DATE '2024-01-01') AS lo,
           coalesce(max(order_date), DATE '2024-01-01') AS hi
    FROM order_headers
), days AS (
    SELECT unnest(generate_series(
        lo, if(hi - lo > 10000, lo + INTERVAL 10 YEAR, hi), INTERVAL 1 DAY))::DATE AS d
    FROM span
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date,
       year(d) AS year, month(d) AS month, day(d) AS day, quarter(d) AS quarter,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(d)] AS month_name,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado',
        'Domingo'][isodow(d)] AS day_name,
       isodow(d) >= 6 AS is_weekend
FROM days
