SELECT * EXCLUDE customer_key FROM ${scd2_merge_customers}
