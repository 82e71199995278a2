-- The usual severity of each status.
SELECT * FROM (VALUES ('PASS', 'LOW'), ('WARNING', 'MEDIUM'), ('FAIL', 'HIGH')) s(status, severity)
