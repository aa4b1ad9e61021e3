-- uses: reconcile_warehouses
-- A merge changes just what a full build with the delivered files would.
SELECT * FROM reconcile_warehouses
