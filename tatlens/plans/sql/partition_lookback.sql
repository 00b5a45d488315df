-- Availability checks loaded on or after the cutoff.
SELECT * FROM note_logs WHERE dt >= DATE '2024-01-01'
