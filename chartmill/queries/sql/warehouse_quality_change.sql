-- uses: layer_profiles
SELECT table_name, column_name, s.completeness_pct AS source_pct, w.completeness_pct AS warehouse_pct,
       s.n_rows - w.n_rows AS rows_lost,
       if(abs(warehouse_pct - source_pct)::DECIMAL(15, 12) > 0.05,
          round((warehouse_pct - source_pct)::DECIMAL(15, 12), 1), NULL)::DOUBLE AS delta_points,
       w.in_range_pct AS warehouse_in_range_pct
FROM layer_profiles s JOIN layer_profiles w USING (table_name, column_name)
WHERE s.layer = 'source' AND w.layer = 'warehouse'
