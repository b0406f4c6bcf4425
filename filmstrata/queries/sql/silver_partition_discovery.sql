SELECT * FROM silver_partitions
