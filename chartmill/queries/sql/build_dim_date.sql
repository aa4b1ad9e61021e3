-- uses: clean_rows
SELECT DISTINCT strftime(snapshot_date, '%Y%m%d')::INT AS date_key, snapshot_date,
       year(snapshot_date)::INT AS year, quarter(snapshot_date)::INT AS quarter,
       month(snapshot_date)::INT AS month, week(snapshot_date)::INT AS week,
       isoyear(snapshot_date)::INT AS iso_year, isodow(snapshot_date)::INT AS day_of_week,
       CASE WHEN month(snapshot_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(snapshot_date) <= 5 THEN 'Spring'
            WHEN month(snapshot_date) <= 8 THEN 'Summer'
            ELSE 'Autumn' END AS season
FROM clean_rows
