-- The sizes of a relation named silver and of the gold tables that follow from it.
UNPIVOT (
    SELECT count(*) AS "silver.readings",
           count(DISTINCT (grid_id, datetime::DATE)) AS "gold.daily_generation_mix",
           count(DISTINCT (grid_id, last_day(datetime))) AS "gold.monthly_demand_summary",
           count(DISTINCT (grid_id, datetime::DATE)) AS "gold.daily_vs_monthly"
    FROM silver
) ON COLUMNS(*) INTO NAME tbl VALUE n
