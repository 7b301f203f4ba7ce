-- uses: merge_deliveries
SELECT * EXCLUDE (status) FROM merge_deliveries
