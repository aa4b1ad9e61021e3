-- uses: export_warehouse_parquet
SELECT * FROM export_warehouse_parquet
