-- Recent tasks flagged as their shipment's current task.
SELECT task_id, shipment_id, trip_id FROM trip_tasks WHERE latest_task_flag = 1 AND dt >= DATE '2024-01-01'
