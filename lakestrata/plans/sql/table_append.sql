-- The audit history, appended in two parts.
SELECT * FROM audit_history
