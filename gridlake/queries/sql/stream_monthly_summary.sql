SELECT * FROM $monthly_demand_summary
