SELECT *, 'new' AS origin FROM live_recommendations
UNION ALL
SELECT * EXCLUDE (written_at), 'stored'
FROM stored_recommendations ANTI JOIN live_recommendations USING (account, window_end)
