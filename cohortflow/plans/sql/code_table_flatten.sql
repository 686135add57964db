SELECT code_id, table_name, status, CAST(g.i - 1 AS INTEGER) AS slot, field_values[g.i] AS field_value
FROM code_tables, LATERAL (SELECT unnest(range(1, len(field_values) + 1)) AS i) g
