-- Landed records without exact re-deliveries.
SELECT DISTINCT * FROM flight_records
