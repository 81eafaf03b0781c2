-- Exact per-column counts of the source tables and their half-up rounded ratios (DuckDB).
WITH c AS (
  SELECT 'moves' AS table_name, 'move_id' AS column_name, count(*) AS row_count, count(*) - count("move_id") AS null_count, count(DISTINCT "move_id") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count("branch_id") AS null_count, count(DISTINCT "branch_id") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'custID' AS column_name, count(*) AS row_count, count(*) - count("custID") AS null_count, count(DISTINCT "custID") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'move_status' AS column_name, count(*) AS row_count, count(*) - count("move_status") AS null_count, count(DISTINCT "move_status") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'service_tier' AS column_name, count(*) AS row_count, count(*) - count("service_tier") AS null_count, count(DISTINCT "service_tier") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'crew_size' AS column_name, count(*) AS row_count, count(*) - count("crew_size") AS null_count, count(DISTINCT "crew_size") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'crew_totalHrs' AS column_name, count(*) AS row_count, count(*) - count("crew_totalHrs") AS null_count, count(DISTINCT "crew_totalHrs") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'estimate_amt' AS column_name, count(*) AS row_count, count(*) - count("estimate_amt") AS null_count, count(DISTINCT "estimate_amt") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'crew_cost' AS column_name, count(*) AS row_count, count(*) - count("crew_cost") AS null_count, count(DISTINCT "crew_cost") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'total_price' AS column_name, count(*) AS row_count, count(*) - count("total_price") AS null_count, count(DISTINCT "total_price") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'origin_state' AS column_name, count(*) AS row_count, count(*) - count("origin_state") AS null_count, count(DISTINCT "origin_state") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'origin_city' AS column_name, count(*) AS row_count, count(*) - count("origin_city") AS null_count, count(DISTINCT "origin_city") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'dest_zip' AS column_name, count(*) AS row_count, count(*) - count("dest_zip") AS null_count, count(DISTINCT "dest_zip") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'move_date' AS column_name, count(*) AS row_count, count(*) - count("move_date") AS null_count, count(DISTINCT "move_date") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'booked_at' AS column_name, count(*) AS row_count, count(*) - count("booked_at") AS null_count, count(DISTINCT "booked_at") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count("updated_at") AS null_count, count(DISTINCT "updated_at") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count("loaded_at") AS null_count, count(DISTINCT "loaded_at") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'notes' AS column_name, count(*) AS row_count, count(*) - count("notes") AS null_count, count(DISTINCT "notes") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'tags' AS column_name, count(*) AS row_count, count(*) - count("tags") AS null_count, count(DISTINCT "tags") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'customer' AS column_name, count(*) AS row_count, count(*) - count("customer") AS null_count, count(DISTINCT "customer") AS distinct_count FROM moves
  UNION ALL
  SELECT 'moves' AS table_name, 'is_commercial' AS column_name, count(*) AS row_count, count(*) - count("is_commercial") AS null_count, count(DISTINCT "is_commercial") AS distinct_count FROM moves
  UNION ALL
  SELECT 'branches' AS table_name, 'branch_id' AS column_name, count(*) AS row_count, count(*) - count("branch_id") AS null_count, count(DISTINCT "branch_id") AS distinct_count FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'branch_name' AS column_name, count(*) AS row_count, count(*) - count("branch_name") AS null_count, count(DISTINCT "branch_name") AS distinct_count FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count("state") AS null_count, count(DISTINCT "state") AS distinct_count FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count("city") AS null_count, count(DISTINCT "city") AS distinct_count FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count("is_active") AS null_count, count(DISTINCT "is_active") AS distinct_count FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'handles_leads' AS column_name, count(*) AS row_count, count(*) - count("handles_leads") AS null_count, count(DISTINCT "handles_leads") AS distinct_count FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'time_zone' AS column_name, count(*) AS row_count, count(*) - count("time_zone") AS null_count, count(DISTINCT "time_zone") AS distinct_count FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'opened_at' AS column_name, count(*) AS row_count, count(*) - count("opened_at") AS null_count, count(DISTINCT "opened_at") AS distinct_count FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'region_code' AS column_name, count(*) AS row_count, count(*) - count("region_code") AS null_count, count(DISTINCT "region_code") AS distinct_count FROM branches
)
SELECT table_name, column_name, row_count, null_count, row_count - null_count AS non_null_count, distinct_count,
       CASE WHEN row_count > 0 THEN ((null_count * 20000 + row_count) // (2 * row_count)) / 100.0 END AS null_percentage,
       CASE WHEN row_count > 0 THEN (((row_count - null_count) * 20000 + row_count) // (2 * row_count)) / 10000.0 END AS non_null_ratio,
       CASE WHEN row_count - null_count > 0
            THEN ((distinct_count * 20000 + (row_count - null_count)) // (2 * (row_count - null_count))) / 10000.0 END AS cardinality_ratio
FROM c
