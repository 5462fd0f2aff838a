SELECT account, epoch_time, steps_count, glucose_level, 'archive' AS origin
FROM usable ANTI JOIN backfill USING (account, epoch_time)
UNION ALL
SELECT *, 'updated' FROM backfill SEMI JOIN usable USING (account, epoch_time)
UNION ALL
SELECT *, 'inserted' FROM backfill ANTI JOIN usable USING (account, epoch_time)
